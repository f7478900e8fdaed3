"""Finds benchmark passages in documents by a prefix-filtered join of word windows.

A window is a run of consecutive words of one benchmark item, or the whole item
if it is shorter.  A document holds a window only if it holds each of its words,
so looking for one necessary word is enough to find every candidate: the word
that is rarest in the documents.  The word's place in the window then fixes
where the window would start and end in the document (the position and length
bounds), and only candidates inside the document are compared word by word.

The benchmark is the query set.  Its windows are cut, and their rarest words found, in
Spark tasks.  They are matched in blocks of about ``BLOCK_WINDOWS``, so that what the
driver and each task hold stays bounded however long the benchmark is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_corpus, stored, text_bytes

WINDOW_WORDS = 10
BLOCK_WINDOWS = 200_000

#: Lower-cases A-Z, keeps digits, letters and everything beyond ASCII, and turns the rest into spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: For each necessary word: (its place, the window's number of words) -> the windows and their items.
Index = dict[bytes, dict[tuple[int, int], dict[bytes, list[str]]]]


def words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``window, item``: each window of each item once, its words joined by spaces."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for item, text in zip(batch["item"], batch["text"], strict=True):
                tokens = words(text)
                for start in range(max(1, len(tokens) - size + 1) if tokens else 0):
                    found.append((b" ".join(tokens[start:start + size]), item))
                    if len(found) == BLOCK_WINDOWS:
                        yield pd.DataFrame(found, columns=["window", "item"])
                        found = []
            yield pd.DataFrame(found, columns=["window", "item"])

    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary"))
    return rows.filter("text IS NOT NULL").mapInPandas(cut, "window binary, item string").distinct()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs in all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for body in batch["body"]:
                seen.update(words(body))
                if len(seen) > 500_000:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return text_bytes(docs).mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def necessary_words(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds ``place``, where in its window the word lies that is rarest by ``counts``."""
    split = F.split(F.col("window").cast("string"), " ")
    placed = windows.select("window").distinct().select("window", F.posexplode(split).alias("place", "word"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)), "word", "place")).alias("rarest")
    return (placed.withColumn("word", F.col("word").cast("binary")).join(counts, "word", "left")
            .groupBy("window").agg(rarest).select("window", "rarest.place").join(windows, "window"))


def prefix_index(rows: Iterable[tuple[bytes, str, int]]) -> Index:
    index: Index = {}
    for window, item, place in rows:
        tokens = bytes(window).split(b" ")
        index.setdefault(tokens[place], {}).setdefault((place, len(tokens)), {}).setdefault(bytes(window), []).append(item)
    return index


def matches(tokens: list[bytes], index: Index) -> Iterator[tuple[int, int, list[str]]]:
    """Where windows of the index occur: the first word, the number of words, and the items."""
    for at in [i for i, word in enumerate(tokens) if word in index]:
        for (place, length), windows in index[tokens[at]].items():
            start = at - place
            if start >= 0 and start + length <= len(tokens):
                if (items := windows.get(b" ".join(tokens[start:start + length]))) is not None:
                    yield start, length, items


def _indexes(docs: DataFrame, benchmark: DataFrame, size: int, block_windows: int) -> Iterator[Broadcast]:
    """The prefix index of each block of windows; an empty benchmark has one empty block."""
    windows = stored(benchmark_windows(benchmark, size), "benchmark-windows")
    blocks = max(1, -(-windows.count() // block_windows))
    placed = stored(necessary_words(windows, word_counts(docs)), "benchmark-prefixes")
    for block in range(blocks):
        rows = placed.filter(F.pmod(F.xxhash64("window", "item"), F.lit(blocks)) == block).select("window", "item", "place")
        yield docs.sparkSession.sparkContext.broadcast(prefix_index(rows.toLocalIterator()))


def _add_matches(docs: DataFrame, index: Broadcast) -> DataFrame:
    """Adds one block's matches to ``hit`` (word positions) and ``items`` of each document."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, hits, found = [], [], []
            for body, hit, items in zip(batch["body"], batch["hit"], batch["items"], strict=True):
                tokens, hit, items = words(body), set(hit), set(items)
                for start, length, ids in matches(tokens, index.value):
                    hit.update(range(start, start + length))
                    items.update(ids)
                lengths.append(len(tokens))
                hits.append(sorted(hit))
                found.append(sorted(items))
            yield batch.assign(n_words=lengths, hit=hits, items=found)

    return docs.mapInPandas(find, "doc_id long, body binary, n_words long, hit array<int>, items array<string>")


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                       block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Per document row: ``doc_id``, ``n_words``, ``hit`` (positions of words inside a found window), ``items``.

    A NULL or empty text has no words and no hits.  Benchmark rows without words
    are never found; rows that repeat an ``item_id`` count as one item, and a NULL
    id is reported as an empty string.  Repeated document rows are each reported.
    """
    out = text_bytes(docs).select("doc_id", "body", F.lit(0).cast("long").alias("n_words"),
                                  F.array().cast("array<int>").alias("hit"),
                                  F.array().cast("array<string>").alias("items"))
    for number, index in enumerate(_indexes(docs, benchmark, size, block_windows)):
        out = _add_matches(stored(out, "benchmark-block") if number else out, index)
    return out.select("doc_id", "n_words", "hit", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``docs`` without the rows whose text holds any window of the benchmark; all columns stay as they are."""
    def clean(index: Broadcast):
        def check(texts: pd.Series) -> pd.Series:
            return pd.Series([next(matches(words(text), index.value), None) is None for text in texts], dtype=bool)
        return F.pandas_udf(check, "boolean")

    out = docs
    for index in _indexes(docs, benchmark, size, block_windows):
        out = out.filter(clean(index)(F.coalesce(F.col("text").cast("binary"), F.lit(b""))))
    return out


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark text, and which items it repeats."""
    found = find_contamination(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hit") > 0).alias("contaminated"))
