"""Compact codes for embeddings: each part of a vector is replaced by its nearest codebook entry.

The nearest entry is found by slicing and intersecting.  Along each dimension of
a part, the entries are sorted, and a 64-bit mask for each place of that order
tells which entries come before it.  The distance to some entry near the part is
an initial radius: the nearest entry lies within it along every dimension.  Two
masks per dimension give the entries of that range, and the ranges' common
entries are the candidates, which are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read_corpus, stored
from .vectors import matrix, total, usable, whole_numbers

PARTS = 16
ENTRIES = 64
ROUNDS = 2


class SlicedEntries:
    """Up to 64 codebook entries of one part, with a mask for each place of their order along each dimension."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.order = np.argsort(entries.T, axis=1, kind="stable")
        self.sorted = np.take_along_axis(entries.T, self.order, axis=1)
        before = np.bitwise_or.accumulate(np.uint64(1) << self.order.astype(np.uint64), axis=1)
        self.before = np.pad(before, ((0, 0), (1, 0)))

    def distance(self, points: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((points - self.entries[entry]) ** 2).sum(axis=1)

    def radius(self, points: np.ndarray) -> np.ndarray:
        """No less than the distance to the nearest entry: that to the best of one neighbour along each dimension."""
        last = len(self.entries) - 1
        neighbours = [order[np.minimum(np.searchsorted(line, x), last)]
                      for order, line, x in zip(self.order, self.sorted, points.T, strict=True)]
        nearest = np.min([self.distance(points, entry) for entry in neighbours], axis=0)
        return np.sqrt(nearest).astype(np.int64) + 1

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Masks of the entries that are within the initial radius of each point along every dimension."""
        radius = self.radius(points)
        masks = np.full(len(points), ~np.uint64(0))
        for before, line, x in zip(self.before, self.sorted, points.T, strict=True):
            masks &= before[np.searchsorted(line, x - radius)] ^ before[np.searchsorted(line, x + radius, side="right")]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the first of equally near ones, and its squared distance."""
        masks = self.candidates(points)
        bits = np.unpackbits(masks.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        point, entry = np.nonzero(bits)
        ranked = self.distance(points[point], entry) * 64 + entry
        best = np.minimum.reduceat(ranked, np.searchsorted(point, np.arange(len(points))))
        return best % 64, best // 64


def assign(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part, the nearest entry and its squared distance."""
    cut = vectors.reshape(len(vectors), len(codebooks), -1)
    found = [SlicedEntries(entries).nearest(cut[:, part]) for part, entries in enumerate(codebooks)]
    return np.stack([entry for entry, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array of part, entry and position within the part, learned from all of ``vectors``.

    They start as the vectors with the smallest ids (fewer than ``entries`` in a
    smaller table).  Each round replaces an entry by the mean of the parts that it
    is nearest to, rounded down; an entry that is nearest to none stays.
    """
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    start = whole_numbers(np.array([row.embedding for row in first]))
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components cannot be cut into {parts} equal parts")
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    shape = (*codebooks.shape[:2], codebooks.shape[2] + 1)
    for _ in range(rounds):
        def sums(embeddings: np.ndarray, codebooks: np.ndarray = codebooks) -> np.ndarray:
            numbers, out = whole_numbers(embeddings), np.zeros(shape, np.int64)
            nearest, _ = assign(numbers, codebooks)
            counted = np.pad(numbers.reshape(len(numbers), parts, -1), ((0, 0), (0, 0), (0, 1)), constant_values=1)
            np.add.at(out, (np.arange(parts), nearest), counted)
            return out

        summed = total(vectors.select("embedding"), sums, shape, int)
        count = summed[:, :, -1:]
        codebooks = np.where(count > 0, summed[:, :, :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits for each part's entry) and ``error`` of every row.

    The error is the squared distance between the vector and what its code stands for, in units of 1/256.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                entry, distance = assign(whole_numbers(matrix(batch["embedding"])), codebooks)
                codes = [row.tobytes().hex() for row in entry.astype(np.uint8)]
                yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "label": batch["label"], "code": codes,
                                                  "error": distance.sum(axis=1)})

    rows = vectors.select("vec_id", "label", "embedding")
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return rows.mapInArrow(compute, schema)


def decode(codes: list[str], codebooks: np.ndarray) -> np.ndarray:
    """The vectors that ``codes`` stand for."""
    entry = np.array([list(bytes.fromhex(code)) for code in codes])
    return codebooks[np.arange(len(codebooks)), entry].reshape(len(codes), -1) / 256


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all usable vectors, learned from them, and how well they fit each label.

    Returns ``vec_id``, ``code``, ``error``, ``label_error`` (the errors of the
    row's label added up, rows without a label together; NULL if too large for a
    long) and ``codebooks_sha256``.  Unusable vectors (see ``vectors.usable``)
    are left out.  Repeated rows are each returned, and other columns are ignored.
    """
    kept = usable(vectors)
    if kept.isEmpty():
        return kept.selectExpr("vec_id", "'' AS code", "0L AS error", "0L AS label_error", "'' AS codebooks_sha256")
    codebooks = learn_codebooks(kept, parts, entries, rounds)
    coded = stored(encode(kept, codebooks), "vector-codes")
    labels = coded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.alias("c").join(labels.alias("l"), F.expr("c.label <=> l.label"))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def vector_code_report(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, its error, and the digest of the codebooks."""
    return compress(read_corpus(spark, root, "embeddings"))
