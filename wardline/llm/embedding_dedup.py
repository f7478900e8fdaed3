"""Near-duplicate embeddings by cross-polytope hashing.

A hash rotates a vector at random (signs and fast Hadamard transforms) and names
the axis that it then lies closest to.  Several hashes make up a bucket.  A vector
enters its bucket in each table, and probes the bucket next to it, that of its
least certain hash's second choice.  Vectors that meet are compared exactly.

This yields the groups of vectors that are connected by links.  All links lie
within these groups, so each vector's links are then counted in its own group,
every pair once, whether the pair has met in a bucket or not.

Buckets and groups can hold any share of all vectors.  A large one is cut into
blocks.  Vectors that are within half the allowed angle of its centre are certain
to be linked with each other: they are counted, not compared.  Only the others
are compared, with every block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .tables import read_corpus, stored
from .vectors import matrix, usable

MIN_COSINE = 0.98
#: With these, two vectors at the least cosine miss each other in about 2 of 1,000 cases (64 components).
TABLES = 6
HASHES = 3
ROTATIONS = 3
#: Vectors compared with each other in one step.
BLOCK = 1024

Report = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; their length is a power of two."""
    step, shape = 1, rows.shape
    while step < shape[1]:
        halves = rows.reshape(shape[0], -1, 2, step)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(shape)
        step *= 2
    return rows


def buckets(vectors: np.ndarray) -> np.ndarray:
    """For each vector its bucket and the one it probes, in all tables."""
    width = 1 << max(1, math.ceil(math.log2(vectors.shape[1])))
    padded = np.pad(vectors.astype(np.float64), ((0, 0), (0, width - vectors.shape[1])))
    signs = np.random.default_rng(0).choice([-1.0, 1.0], (TABLES, HASHES, ROTATIONS, width))
    everyone, out = np.arange(len(vectors))[:, None], []
    for table, hashes in enumerate(signs):
        axes, doubt = [], []
        for rotations in hashes:
            turned = padded
            for sign in rotations:
                turned = hadamard(turned * sign)
            two = np.argpartition(-abs(turned), 1, axis=1)[:, :2]
            two = np.take_along_axis(two, np.argsort(-abs(turned[everyone, two]), axis=1, kind="stable"), axis=1)
            size = abs(turned[everyone, two])
            axes.append(2 * two + (turned[everyone, two] > 0))
            doubt.append(size[:, 1] / size[:, 0])
        chosen, second = np.stack(axes, axis=1).transpose(2, 0, 1)
        probed = np.where(np.arange(HASHES) == np.argmax(doubt, axis=0)[:, None], second, chosen)
        for names in (chosen, probed):
            out.append(np.ravel_multi_index((np.full(len(vectors), table), *names.T), (TABLES, *[2 * width] * HASHES)))
    return np.stack(out, axis=1)


def spanning_links(linked: np.ndarray, asking: np.ndarray, asked: np.ndarray, _core: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Enough of the links to connect all that ``linked`` (rows ``asking``, columns ``asked``) connects."""
    left, todo = [np.ones(size, bool) for size in linked.shape], []
    sides, names, found = (linked, linked.T), (asking, asked), []
    for start in np.flatnonzero(linked.any(axis=1)):
        if left[0][start]:
            left[0][start] = False
            todo.append((0, start))
        while todo:
            side, at = todo.pop()
            new = np.flatnonzero(sides[side][at] & left[1 - side])
            left[1 - side][new] = False
            found.append(np.stack([np.full(len(new), names[side][at]), names[1 - side][new]]))
            todo.extend((1 - side, other) for other in new)
    both = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return both[0], both[1]


def link_counts(linked: np.ndarray, asking: np.ndarray, asked: np.ndarray, core: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many links each vector has: those asking, and of those asked the ones that never ask."""
    return np.concatenate([asking, asked[core]]), np.concatenate([linked.sum(axis=1), linked[:, core].sum(axis=0)])


def compare_tiles(rows: DataFrame, report: Report, min_cosine: float) -> DataFrame:
    """``a, b`` as given by ``report`` for each ``tile``, whose ``asks`` rows are compared with its ``asked`` rows."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last tile may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            table = table.combine_chunks()
            names = table["tile"].to_numpy()
            cut = int(np.searchsorted(names, names[-1]))
            rest = table.slice(cut)
            yield from results(table.slice(0, cut))
        if rest is not None:
            yield from results(rest)

    def results(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        names, ids = table["tile"].to_numpy(), table["vec_id"].to_numpy()
        asks, asked, core = (table[c].to_numpy() for c in ("asks", "asked", "core"))
        unit = matrix(table["embedding"].combine_chunks()).astype(np.float64)
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        bounds = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(names)]
        found = []
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            q, m = start + np.flatnonzero(asks[start:end]), start + np.flatnonzero(asked[start:end])
            linked = (unit[q] @ unit[m].T >= min_cosine) & (ids[q][:, None] != ids[m])
            if linked.any():
                found.append(np.stack(report(linked, ids[q], ids[m], core[m])))
        if found:
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.select("tile", "vec_id", "asks", "asked", "core", "embedding").repartition(count, "tile")
            .sortWithinPartitions("tile").mapInArrow(compare, "a long, b long"))


def compare_within(groups: DataFrame, vectors: DataFrame, report: Report, min_cosine: float, block: int) -> DataFrame:
    """Compares all vectors that share a ``part`` in ``groups``, and gives ``a, b`` as ``report`` does.

    A part of more than ``block`` vectors is cut into blocks.  Its centre is the
    mean of one block; any centre would do, but a good one makes most of a dense
    part certain.  The certain ones link to the smallest of them.
    """
    sized = groups.join(groups.groupBy("part").agg(F.ceil(F.count("*") / block).alias("blocks")), "part")
    yes, no = F.lit(True), F.lit(False)
    whole = sized.filter("blocks = 1").select(F.concat("part", F.lit(":0:0")).alias("tile"), "vec_id", yes.alias("asks"),
                                              yes.alias("asked"), no.alias("core"))

    def centre(part: pd.DataFrame) -> pd.DataFrame:
        rows = np.stack(part["embedding"].to_numpy()).astype(np.float64)
        mean = (rows / np.linalg.norm(rows, axis=1)[:, None]).mean(axis=0)
        return pd.DataFrame({"part": part["part"].iloc[:1], "centre": [mean / max(np.linalg.norm(mean), 1e-300)]})

    crowded = (sized.filter("blocks > 1").withColumn("block", F.expr("pmod(xxhash64(vec_id), blocks)"))
               .join(vectors, "vec_id"))
    centres = crowded.filter("block = 0").select("part", "embedding").groupBy("part").applyInPandas(centre, "part string, centre array<double>")
    half_angle = math.sqrt((1 + min_cosine) / 2) + 1e-9
    certain = (f"aggregate(zip_with(embedding, centre, (x, c) -> x * c), 0D, (s, x) -> s + x) >= "
               f"{half_angle!r}D * sqrt(aggregate(embedding, 0D, (s, x) -> s + double(x) * x))")
    placed = stored(crowded.join(centres, "part").select("part", "vec_id", "blocks", "block", F.expr(certain).alias("core")), "blocks")
    parts = placed.groupBy("part").agg(F.count_if("core").alias("cores"), F.expr("min(vec_id) FILTER (WHERE core)").alias("first"),
                                       F.ceil(F.count_if(~F.col("core")) / block).alias("askers"))
    placed = placed.join(parts, "part")
    tile = "concat_ws(':', part, block, asker)"
    members = (placed.filter("askers > 0").withColumn("asker", F.explode(F.expr("sequence(0, askers - 1)")))
               .select(F.expr(tile).alias("tile"), "vec_id", no.alias("asks"), yes.alias("asked"), "core"))
    askers = (placed.filter("NOT core").withColumn("asker", F.expr("pmod(xxhash64(vec_id, 1), askers)"))
              .withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select(F.expr(tile).alias("tile"), "vec_id", yes.alias("asks"), no.alias("asked"), "core"))
    sure = placed.filter("core").select(F.col("vec_id").alias("a"), F.col("first" if report is spanning_links else "cores").alias("b"))
    if report is link_counts:
        sure = sure.withColumn("b", F.col("b") - 1)
    return compare_tiles(whole.union(members).union(askers).join(vectors, "vec_id"), report, min_cosine).union(sure)


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, block: int = BLOCK) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``min_cosine``.  ``n_links`` counts the other vectors
    linked, ``component_id`` is the smallest id reachable over links, and ``kept``
    marks the row that has this id.

    Rows with a NULL id or label, an unusable vector (see ``vectors.usable``) or
    one of zeros have no links.  Rows that repeat a ``vec_id`` are one vector, the
    smallest in order of label and components; each of them is returned.  Other
    columns are ignored.
    """
    rows = (usable(vectors).filter("vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)")
            .select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding"))

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = buckets(matrix(batch["embedding"]))
                row = pa.array(np.repeat(np.arange(len(batch)), found.shape[1]))
                yield pa.RecordBatch.from_pydict({"label": batch["label"].take(row), "bucket": found.ravel(),
                                                  "vec_id": batch["vec_id"].take(row)})

    entries = stored(rows.mapInArrow(enter, "label string, bucket long, vec_id long"), "buckets")
    # Buckets that hold the same vectors are searched once.
    shared = (entries.groupBy("label", "bucket")
              .agg(F.min("vec_id").alias("low"), F.max("vec_id").alias("high"), F.count("*").alias("size"),
                   F.bit_xor(F.xxhash64("vec_id")).alias("all")).filter("low < high")
              .groupBy("label", "low", "high", "size", "all").agg(F.min("bucket").alias("bucket")).select("label", "bucket"))
    meetings = stored(entries.join(shared, ["label", "bucket"]).select(F.concat_ws(":", "label", "bucket").alias("part"), "vec_id")
                      .distinct(), "meetings")
    met = (rows.join(meetings.select("vec_id").distinct(), "vec_id", "left_semi").groupBy("vec_id")
           .agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.embedding"))
    met = stored(met, "met-vectors")
    links = compare_within(meetings, met, spanning_links, min_cosine, block)
    found = connected_components(links)
    groups = found.union(found.select("component", "component").distinct()).toDF("vec_id", "component_id")
    counts = (compare_within(groups.select(F.col("component_id").cast("string").alias("part"), "vec_id"), met, link_counts, min_cosine, block)
              .groupBy("a").agg(F.sum("b").alias("n_links")).withColumnRenamed("a", "vec_id"))
    return (vectors.select("vec_id").join(groups.join(counts, "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id"))
            .withColumn("kept", F.expr("vec_id <=> component_id")))


def near_vector_report(spark: SparkSession, root: str) -> DataFrame:
    """The near copies of every embedding, and which one of each group to keep."""
    return near_vectors(read_corpus(spark, root, "embeddings"))
