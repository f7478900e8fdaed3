import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import ODD_TEXTS, documents, sentence
from wardline.llm.packing import TOKENIZER_FILE, SumOfSquaresPacker, load_encoder, pack_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_encoder_gives_the_tokenizer_files_ids(path):
    rng, own, known = random.Random(1), load_encoder(path), Tokenizer.from_file(path)
    signs = "ab  \n\t\r'sÉß漢字🙂12!?<|endoftext|>  \x00\x1fñ_ "
    texts = ["".join(rng.choices(signs, k=60)) for _ in range(3000)]
    texts += ["a<|endoftext|>b", "we'll DON'T they've 12 3a4 \n\n  x  ", " ", "", "\n" * 9, "x" * 5000]
    for text in texts:
        assert own.encode(text, allowed_special="all") == known.encode(text, add_special_tokens=False).ids


def test_every_id_lies_in_one_piece_and_little_is_padded(spark, path):
    rng = random.Random(2)
    texts = [sentence(rng, rng.choice([3, 40, 200, 700])) for _ in range(300)] + ODD_TEXTS
    for open_windows in (4096, 5):
        rows = pack_documents(documents(spark, texts), size=256, open_windows=open_windows).collect()
        pieces, sequences = defaultdict(list), defaultdict(list)
        for r in rows:
            pieces[r.doc_id].append(r)
            sequences[r.sequence_id].append((r.offset, r.length))
        known = Tokenizer.from_file(path)
        for doc_id, text in enumerate(texts):
            ids = np.array([*known.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
            at = 0
            for r in sorted(pieces[doc_id], key=lambda r: r.start):
                assert (r.start, r.doc_tokens) == (at, len(ids))
                assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
                at += r.length
            assert at == len(ids)
        for parts in sequences.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at and length > 0
                at += length
            assert at <= 256
        assert sum(sum(n for _, n in parts) < 256 for parts in sequences.values()) <= 3


def test_sum_of_squares_rule_prefers_the_smallest_sum():
    packer = SumOfSquaresPacker(10)
    rng = random.Random(4)
    for _ in range(500):
        length = rng.randrange(1, 10)
        before = packer.levels.copy()
        options = []
        for level in [0, *np.flatnonzero(before[1:10]) + 1]:
            if level + length <= 10:
                after = before.copy()
                after[level] -= bool(level)
                after[level + length] += level + length < 10
                options.append((after[1:10] ** 2).sum())
        packer.add((0, 0, np.zeros(length), length))
        assert (packer.levels[1:10] ** 2).sum() == min(options)


def test_empty_table_and_clashing_columns(spark):
    docs = documents(spark, ["a"]).selectExpr("*", "1 AS start", "'x' AS sequence_id")
    assert pack_documents(docs).first().length == 2
    assert pack_documents(docs.limit(0)).count() == 0
