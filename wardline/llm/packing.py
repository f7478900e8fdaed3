"""Packs tokenised documents into training sequences of one length, by the sum-of-squares rule.

Every document becomes its token ids and an end-of-document id.  Whole windows
are cut off long documents first; what remains is placed online into a partially
filled window.  ``levels[f]`` counts the open windows filled to ``f``, and a
document goes to the fill level that leaves the sum of squared counts smallest,
which keeps fill levels spread out so that later documents find a fitting gap.

Windows still open at the end of a task, or when more than ``OPEN_WINDOWS`` are
open, are merged by cutting the pieces of the emptiest to fill the fullest.  So a
task leaves at most one padded window, and holds a bounded number of token ids.
Tasks work alone: nothing is shuffled, and a repeated task makes the same pieces.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from .tables import read_corpus

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
OPEN_WINDOWS = 4096
TOKENIZER_FILE = "byte_bpe_50k.json"

#: How byte-level BPE splits text before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")


def load_encoder(path: str):
    """A fast encoder giving the ids of the byte-level BPE tokenizer file at ``path``.

    In such a file every byte is written as a printable character: printable
    Latin-1 bytes as themselves, the others as code points from 256 on.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in spec.get("added_tokens") or []}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class SumOfSquaresPacker:
    """Places pieces ``(doc_id, start, ids, doc_tokens)`` into windows and returns the windows it closes."""

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, dtype=np.int64)
        self.open: list[deque] = [deque() for _ in range(size + 1)]

    def add(self, piece: tuple) -> list | None:
        """Places one piece of at most ``size`` ids; returns the window if that fills it."""
        length = len(piece[2])
        # Moving a window from level f to f + length changes the sum of squares by 2 (n[f + length] - n[f] + 1),
        # and by one less where the window was empty before or is full after, as those are not counted.
        cost = 2 * (self.levels[length:] - self.levels[:self.size + 1 - length] + 1)
        cost[0] -= 1
        cost[-1] -= 1
        cost[1:][self.levels[1:self.size + 1 - length] == 0] = np.iinfo(np.int64).max
        level = int(cost.argmin())
        window = self.open[level].popleft() if level else []
        self.levels[level] -= bool(level)
        window.append(piece)
        if level + length == self.size:
            return window
        self.open[level + length].append(window)
        self.levels[level + length] += 1
        return None

    def merge(self) -> Iterator[list]:
        """Fills the fullest open windows with cut pieces of the emptiest; one window at most stays open."""
        windows = deque((fill, w) for fill, ws in enumerate(self.open) for w in ws)
        self.__init__(self.size)
        while windows:
            fill, window = windows.pop()
            while fill < self.size and windows:
                least, source = windows.popleft()
                doc_id, start, ids, total = source.pop()
                taken = min(len(ids), self.size - fill)
                window.append((doc_id, start, ids[:taken], total))
                if taken < len(ids):
                    source.append((doc_id, start + taken, ids[taken:], total))
                if source:
                    windows.appendleft((least - taken, source))
                fill += taken
            if fill == self.size:
                yield window
            else:
                self.open[fill].append(window)
                self.levels[fill] += 1


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_DOCUMENT, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece of a document: where it lies in the document, and in which sequence.

    ``tokenizer`` is the path of a tokenizer file that every executor can open; by
    default ``TOKENIZER_DIR`` names its folder.  A NULL or empty text is only the
    end-of-document id.  Repeated rows are packed as often as they occur.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder = load_encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        packer = SumOfSquaresPacker(size)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def write(window: list) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, total in window:
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def taken() -> pd.DataFrame:
            columns = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
            out = pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
            rows.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids = encoder.encode_to_numpy(text or "", allowed_special="all")
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = (doc_id, start, ids[start:start + size].copy(), len(ids))
                    closed = [piece] if len(piece[2]) == size else packer.add(piece)
                    if closed:
                        write(closed)
                if packer.levels.sum() > open_windows:
                    for window in packer.merge():
                        write(window)
            if rows:
                yield taken()
        for window in [*packer.merge(), *(w for windows in packer.open for w in windows)]:
            write(window)
        yield taken()

    return docs.select("doc_id", "text").mapInPandas(pack, PIECE_SCHEMA)


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(read_corpus(spark, root, "documents"))
