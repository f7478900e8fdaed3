"""Removes lines that many documents share, with an index that can also forget documents.

The index has two parts, both dealt out by line key:

* ``references``: which document holds which key, each pair once.  Counting a key's
  references tells exactly in how many documents its line occurs, and deleting a
  document takes its references away again.
* ``filters``: one cuckoo filter per shard, holding a short fingerprint of every key
  that has enough references for its lines to go.  When inserted or deleted
  documents carry a key over that limit, its fingerprint is put in or taken out.

Most lines of a corpus occur once.  The filters, two bytes a key, sort them out
without touching the exact table; the few keys that pass are then checked exactly,
so a false positive of a filter costs a look-up and never a line.

References of one very common line are dealt over ``SALTS`` tasks wherever they are
looked up, and counted with a partial aggregation before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_corpus, stored, text_bytes

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SHARDS = 64
SALTS = 16

_CONTINUATION = bytes(range(128, 192))
_SLOTS = 4


def line_keys(body: bytes, min_chars: int = MIN_CHARS) -> list[bytes | None]:
    """For each line a digest of it, stripped and lower-cased; None if it has under ``min_chars`` characters."""
    keys = []
    for line in body.split(b"\n"):
        line = line.strip(b" \t\n\v\f\r").lower()
        short = len(line) < min_chars or len(line.translate(None, _CONTINUATION)) < min_chars
        keys.append(None if short else hashlib.blake2b(line, digest_size=16).digest())
    return keys


class CuckooFilter:
    """A set of 16-bit fingerprints that supports deletion.

    A key may lie in two buckets of four slots; the second follows from the first
    and the fingerprint.  When no slot can be freed, another table of the same
    size is added.  Its state is an array of shape (tables, buckets, slots); 0 is free.
    """

    def __init__(self, state: bytes | None = None, buckets: int = 1 << 12):
        self.tables = (np.frombuffer(state[4:], dtype="<u2").reshape(-1, int.from_bytes(state[:4], "little"), _SLOTS).copy()
                       if state else np.zeros((1, buckets, _SLOTS), dtype="<u2"))

    def state(self) -> bytes:
        return self.tables.shape[1].to_bytes(4, "little") + self.tables.tobytes()

    def places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(keys), dtype="<u4").reshape(-1, 4)
        prints = (words[:, 1] % 65535 + 1).astype(np.int64)
        first = words[:, 2].astype(np.int64) & self.tables.shape[1] - 1
        return prints, first, self.other(first, prints)

    def other(self, bucket, prints):
        return bucket ^ (prints * 0x5BD1E995 >> 8 & self.tables.shape[1] - 1)

    def contains(self, keys: list[bytes]) -> np.ndarray:
        prints, first, second = self.places(keys)
        return ((self.tables[:, first] == prints[:, None]) | (self.tables[:, second] == prints[:, None])).any(axis=(0, 2))

    def insert(self, keys: list[bytes]) -> None:
        for print_, bucket, _ in zip(*map(np.ndarray.tolist, self.places(keys)), strict=True):
            for _ in range(200):
                table = self.tables[-1]
                buckets = (bucket, self.other(bucket, print_))
                if free := [(b, s) for b in buckets for s in range(_SLOTS) if not table[b, s]]:
                    table[free[0]] = print_
                    break
                bucket = buckets[1]  # push out a fingerprint, which then looks for its own other bucket
                slot = print_ % _SLOTS
                table[bucket, slot], print_ = print_, int(table[bucket, slot])
            else:
                self.tables = np.concatenate([self.tables, np.zeros_like(self.tables[:1])])
                self.tables[-1, bucket, 0] = print_

    def delete(self, keys: list[bytes]) -> None:
        for print_, first, second in zip(*map(np.ndarray.tolist, self.places(keys)), strict=True):
            for bucket in (first, second):
                at = np.argwhere(self.tables[:, bucket] == print_)
                if len(at):
                    self.tables[at[0][0], bucket, at[0][1]] = 0
                    break


def line_references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``key, doc_id`` for every key that a document holds; rows with a NULL ``doc_id`` have none."""
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(key, doc_id) for doc_id, body in zip(batch["doc_id"], batch["body"], strict=True)
                     for key in {*line_keys(body, min_chars)} - {None}]
            yield pd.DataFrame(found, columns=["key", "doc_id"])

    return text_bytes(docs).filter("doc_id IS NOT NULL").mapInPandas(collect, "key binary, doc_id long").distinct()


def _shard(key: str = "key"):
    return F.pmod(F.xxhash64(key), F.lit(SHARDS)).cast("int")


@dataclass(frozen=True)
class LineIndex:
    """Lines seen in a set of documents; ``insert`` and ``delete`` return the changed index."""

    references: DataFrame
    filters: DataFrame
    min_documents: int = MIN_DOCUMENTS
    min_chars: int = MIN_CHARS

    @classmethod
    def empty(cls, spark: SparkSession, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> LineIndex:
        return cls(spark.createDataFrame([], "key binary, doc_id long"),
                   spark.createDataFrame([], "shard int, state binary"), min_documents, min_chars)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Adds documents under new ids; a known ``doc_id`` must be deleted before it is added anew."""
        added = stored(line_references(docs, self.min_chars), "line-references")
        return self._changed(self.references.union(added), added, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Forgets all documents whose ``doc_id`` occurs in ``docs``."""
        gone = docs.select("doc_id").distinct()
        kept = self.references.join(gone, "doc_id", "left_anti").select("key", "doc_id")
        return self._changed(stored(kept, "line-references"), self.references.join(gone, "doc_id", "left_semi"), -1)

    def _changed(self, references: DataFrame, changed: DataFrame, sign: int) -> LineIndex:
        """Moves the keys that cross the limit, given the new references and those added or taken away."""
        delta = changed.groupBy("key").agg(F.count(F.lit(1)).alias("change"))
        counts = references.groupBy("key").agg(F.count(F.lit(1)).alias("now"))
        now, before = F.coalesce("now", F.lit(0)), F.coalesce("now", F.lit(0)) - sign * F.col("change")
        crossing = (delta.join(counts, "key", "left")
                    .filter((now >= self.min_documents) != (before >= self.min_documents))
                    .select(_shard().alias("shard"), "key"))

        def update(filters: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
            table = CuckooFilter(filters["state"].iloc[0] if len(filters) else None)
            (table.insert if sign > 0 else table.delete)(keys["key"].tolist())
            shard = (keys if len(keys) else filters)["shard"].iloc[0]
            return pd.DataFrame({"shard": [shard], "state": [table.state()]})

        filters = (self.filters.groupBy("shard").cogroup(crossing.groupBy("shard"))
                   .applyInPandas(update, "shard int, state binary"))
        return LineIndex(references, stored(filters, "line-filters"), self.min_documents, self.min_chars)

    def candidates(self) -> DataFrame:
        """References whose key may have to go, by the filter of its shard."""
        salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        filters = self.filters.select("shard", salts.alias("salt"), "state", F.lit(None).cast("binary").alias("key"),
                                      F.lit(None).cast("long").alias("doc_id"))
        rows = self.references.select(_shard().alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"),
                                      F.lit(None).cast("binary").alias("state"), "key", "doc_id")

        def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            shard, table = None, None
            for batch in batches:
                for at, rows in batch.groupby("shard", sort=False):
                    states = rows["state"].dropna()
                    if at != shard:
                        shard, table = at, CuckooFilter(states.iloc[0]) if len(states) else None
                    rows = rows.loc[rows["key"].notna(), ["key", "doc_id"]]
                    if table and len(rows):
                        yield rows[table.contains(rows["key"].tolist())].astype({"doc_id": "int64"})

        # Within a task each shard begins with its filter, so references stream past it.
        count = int(self.references.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (filters.union(rows).repartition(count, "shard", "salt")
                .sortWithinPartitions("shard", F.col("state").isNull())
                .mapInPandas(screen, "key binary, doc_id long"))

    def surplus(self) -> DataFrame:
        """``doc_id, keys``: the lines that each document loses, as all but the last holder of a frequent line do."""
        salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt")
        candidates = self.candidates().select("key", "doc_id", salt)
        frequent = (candidates.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
                    .filter(F.col("n") >= self.min_documents)
                    .select("key", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
        return (candidates.join(frequent, ["key", "salt"]).filter(F.col("doc_id") != F.col("keeper"))
                .groupBy("doc_id").agg(F.collect_list("key").alias("keys")))


def drop_lines(docs: DataFrame, surplus: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the lines of ``surplus`` taken out of ``text``, and ``n_lines`` and ``n_dropped`` in a last column ``lines``."""
    def cut(texts: pd.Series, surplus_keys: pd.Series) -> pd.DataFrame:
        left, lines, dropped = [], [], []
        for body, keys in zip(texts, surplus_keys, strict=True):
            if keys is None:
                left.append(body)
                lines.append(body.count(b"\n") + 1)
                dropped.append(0)
                continue
            gone = {bytes(key) for key in keys}
            stay = [key not in gone for key in line_keys(body, min_chars)]
            left.append(b"\n".join(line for line, keep in zip(body.split(b"\n"), stay, strict=True) if keep))
            lines.append(len(stay))
            dropped.append(len(stay) - sum(stay))
        return pd.DataFrame({"text": left, "n_lines": lines, "n_dropped": dropped})

    columns = [f"`{c}`" for c in docs.columns if c != "text"]
    packed = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("body"), F.struct(*columns).alias("others"))
    result = F.pandas_udf(cut, "text binary, n_lines long, n_dropped long")("body", "keys").alias("result")
    return (packed.join(surplus, "doc_id", "left").select("others", result)
            .select(*(F.col("result.text").cast("string").alias("text") if c == "text" else F.col(f"others.`{c}`") for c in docs.columns),
                    F.struct("result.n_lines", "result.n_dropped").alias("lines")))


def dedup_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Takes out lines found in at least ``min_documents`` documents, but for the largest ``doc_id`` holding each.

    Lines compare without white space around them and without regard to the case of
    A-Z; those of fewer than ``min_chars`` characters stay.  A NULL text counts as an
    empty one, of one line.  Rows that repeat a ``doc_id`` are one document, and each
    is returned; a row with a NULL id keeps its lines and does not count.
    """
    index = LineIndex.empty(docs.sparkSession, min_documents, min_chars).insert(docs)
    return drop_lines(docs, index.surplus(), min_chars)


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses to line de-duplication, and a digest of what is left."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "lines.*", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
