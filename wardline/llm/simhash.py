"""Near-duplicate documents by SimHash, found through per-segment bit counts.

A document's 64-bit fingerprint is cut into two-bit segments, and each segment is
replaced by its number of set bits.  One differing bit changes one count by one,
so the Manhattan distance of two such vectors never exceeds the number of
differing bits: it is a lower bound that can be searched on a grid.

The grid works on groups of segments.  With ``groups = max_distance // 2 + 1``, two
fingerprints within ``max_distance`` have a group in which their vectors are at
most one apart.  So each fingerprint enters the cell of each of its groups, and
visits the cells one step up; of two neighbours one step apart, one always visits
the other.  Fingerprints that meet in a cell are compared exactly.

Equal fingerprints are one node from the start, and a cell returns a spanning
forest of its links, not all pairs, so large groups of copies stay small.

Cells fill up as the table grows.  The bits of a crowded cell's fingerprints are
dealt into ``max_distance + 1`` sets.  Fingerprints within the distance agree in
all bits of some set, so only those that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .tables import read_corpus, stored, text_bytes

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
SEGMENTS = 32
SMALL_CELL = 8

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the XXH64 hashes of all word shingles; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    tokens = text.lower().split()
    if not tokens:
        return 0
    joined, ends = b" ".join(tokens), np.cumsum([len(t) + 1 for t in tokens])
    last = ends[min(shingle_words, len(ends)) - 1:] - 1
    first = np.concatenate([[0], ends])[:len(last)]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist(), strict=True)],
                      dtype="<u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row; a NULL text has no words."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(body, shingle_words) for body in batch["body"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints.view(np.int64)})

    named = text_bytes(docs).withColumn("doc_id", F.col("doc_id").cast("string"))  # pandas rounds large ids beside a NULL
    return named.mapInPandas(compute, "doc_id string, fingerprint long").withColumn("doc_id", F.col("doc_id").cast("long"))


def grid_cells(prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cells with the positions of the fingerprints that enter or visit them."""
    one, pair = np.uint64(1), np.uint64(0x5555555555555555)
    counts = prints - ((prints >> one) & pair)  # each two-bit field now holds its number of set bits
    everyone, groups = np.arange(len(prints)), max_distance // 2 + 1
    for group in range(groups):
        segments = range(group * SEGMENTS // groups, (group + 1) * SEGMENTS // groups)
        cell = counts & np.uint64(sum(3 << 2 * s for s in segments))
        yield cell, everyone
        for s in segments if max_distance else ():
            below = np.flatnonzero((cell >> np.uint64(2 * s)) & np.uint64(3) < 2)
            yield cell[below] + np.uint64(1 << 2 * s), below


def forest(prints: np.ndarray, nodes: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected within ``max_distance``, each node being reached once."""
    left = np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_distance
            yield from ((nodes[at], nodes[other]) for other in left[near])
            reached.extend(left[near])
            left = left[~near]


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys begins, and how long it is."""
    new = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(np.concatenate([[True], new])[:len(keys[0])])
    return starts, np.diff(np.append(starts, len(keys[0])))


def links_in_runs(prints: np.ndarray, nodes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_distance: int) -> np.ndarray:
    """Links within each run: all of a small one's, enough to connect what is connected of others."""
    found, run = [np.empty((0, 2), np.int64)], np.repeat(np.where(sizes <= SMALL_CELL, np.arange(len(sizes)), -1), sizes)
    for step in range(1, SMALL_CELL):
        at = np.flatnonzero((run[step:] >= 0) & (run[step:] == run[:-step]))
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_distance]
        found.append(np.stack([nodes[at], nodes[at + step]], axis=1))
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL], strict=True):
        links = list(forest(prints[start:start + size], nodes[start:start + size], max_distance))
        found.append(np.array(links, dtype=np.int64).reshape(-1, 2))
    return np.concatenate(found)


def links_in_cells(cell: np.ndarray, prints: np.ndarray, nodes: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Links within each cell; ``cell`` is sorted."""
    starts, sizes = runs(cell)
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    yield links_in_runs(prints[small], nodes[small], *runs(cell[small]), max_distance)
    cell, prints, nodes = cell[~small], prints[~small], nodes[~small]
    for first in range(max_distance + 1):
        own = prints & np.uint64(sum(1 << bit for bit in range(first, 64, max_distance + 1)))
        order = np.lexsort((own, cell))
        yield links_in_runs(prints[order], nodes[order], *runs(cell[order], own[order]), max_distance)


def near_links(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` between ``node``s, enough to connect all fingerprints within ``max_distance`` bits."""
    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy().view(np.uint64)
            for start in range(0, len(prints), 10_000):
                cells, places = zip(*grid_cells(prints[start:start + 10_000], max_distance), strict=True)
                place = np.concatenate(places) + start
                yield pd.DataFrame({"cell": np.concatenate(cells).view(np.int64),
                                    "fingerprint": prints[place].view(np.int64), "node": batch["node"].to_numpy()[place]})

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the last cell may go on in the next batch
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cut = int(rows["cell"].searchsorted(rows["cell"].iloc[-1])) if len(rows) else 0
            rest = rows.iloc[cut:]
            yield links_of(rows.iloc[:cut])
        if rest is not None:
            yield links_of(rest)

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        found = links_in_cells(rows["cell"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), rows["node"].to_numpy(), max_distance)
        return pd.DataFrame(np.concatenate(list(found)), columns=["a", "b"]).drop_duplicates()

    cells = nodes.select("fingerprint", "node").mapInPandas(enter, "cell long, fingerprint long, node long")
    count = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (cells.repartition(count, "cell").sortWithinPartitions("cell")
            .mapInPandas(meet, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id reachable over links) per row.

    Texts without words have fingerprint 0 and link like any other.  Rows that
    repeat a ``doc_id`` are each returned; their fingerprints are one node each.
    A row with a NULL id is returned too, in the component of its fingerprint.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    parts = connected_components(near_links(nodes.filter("node IS NOT NULL"), max_distance))
    found = (nodes.join(parts, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without the documents that are near copies, over any number of links, of one with a smaller ``doc_id``.

    All rows with one ``doc_id`` are the same document.  Rows with a NULL id stay.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    return docs.join(stored(found.filter("doc_id > component_id").select("doc_id").distinct(), "near-copies"), "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = near_duplicates(read_corpus(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
