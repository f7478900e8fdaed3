"""The report of each corpus operator over whole tables, against plain Python where its result is exact."""

import hashlib
import os
import zlib
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from tests.llm.test_repeats import brute_force
from tests.llm.test_simhash import plain_components, plain_fingerprint
from wardline.llm import language_id, licenses, line_dedup, packing, quality, repeats, simhash, sketches, warc

SPACE = " \t\n\v\f\r"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def digest(data):
    return hashlib.sha256(data).hexdigest()


def test_repeats(spark, root, texts):
    want = brute_force(texts.items(), 50)
    rows = {r.doc_id: r for r in repeats.repeat_report(spark, root).collect()}
    assert rows.keys() == want.keys()
    for i, (kept, spans) in want.items():
        assert (rows[i].n_spans, rows[i].kept_sha256) == (len(spans), digest(kept))
        assert rows[i].n_removed == rows[i].n_bytes - len(kept) == sum(b - a for a, b in spans)


def test_lines(spark, root, texts):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))

    holders = defaultdict(set)
    lines = {i: (text or "").split("\n") for i, text in texts.items()}
    for i, own in lines.items():
        for line in own:
            holders[key(line)].add(i)
    rows = {r.doc_id: r for r in line_dedup.line_dedup_report(spark, root).collect()}
    assert rows.keys() == lines.keys()
    for i, own in lines.items():
        kept = [line for line in own if len(key(line)) < 40 or len(holders[key(line)]) < 5 or i == max(holders[key(line)])]
        assert (rows[i].n_lines, rows[i].n_dropped, rows[i].kept_sha256) == (len(own), len(own) - len(kept), digest("\n".join(kept).encode()))


def test_archives(spark, root):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    largest = {}
    for i, body in sorted(pages.items()):
        largest[body] = i
    rows = {r.page_id: tuple(r)[1:] for r in warc.archive_report(spark, root).collect()}
    assert rows == {i: (len(body), hashlib.sha1(body).hexdigest(),
                        *(("revisit", largest[body]) if len(body) >= 1000 and largest[body] != i else ("response", None)))
                    for i, body in pages.items()}


def test_near_duplicates(spark, root, texts):
    prints = {i: plain_fingerprint(text, 3) for i, text in texts.items()}
    rows = simhash.near_duplicate_groups(spark, root).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == plain_components(prints, 3)


def test_fingerprints_of_edited_texts(spark, root, texts):
    ids, rows = sorted(texts), {r.doc_id: r for r in sketches.fingerprint_report(spark, root).collect()}
    assert sorted(rows) == ids
    alike = {}
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, following, row = texts[i] or "", texts[after] or "", rows[i]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), digest(edited.encode()))
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert row.near_edited == 1 or edited != text
        assert alike.setdefault(text, row.fingerprint) == row.fingerprint


@pytest.mark.parametrize(("report", "folds", "fold"), [(language_id.language_report, 3, 1), (quality.quality_report, 5, 0)])
def test_held_out_folds_and_scores(spark, root, texts, report, folds, fold):
    rows = report(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) and 0 <= r.score <= 1 for r in rows)
    if report is quality.quality_report:
        assert all(r.predicted == (r.score >= 0.3) for r in rows)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_packed_pieces_leave_no_gaps(spark, root, texts):
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_corpus(spark, root).collect():
        documents[r.doc_id, r.doc_tokens].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(i for i, _ in documents) == sorted(texts)
    for total, pieces in [*((n, p) for (_, n), p in documents.items()), *((None, p) for p in sequences.values())]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at and length > 0
            at += length
        assert at == total if total else at <= packing.SEQUENCE_TOKENS


def test_licences(spark, root, texts):
    assert {r.doc_id for r in licenses.license_report(spark, root).select("doc_id").distinct().collect()} <= set(texts)
