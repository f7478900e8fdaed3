"""Order-dependent numbering and running sums that do not funnel rows into one task.

A window with an ``orderBy`` but no ``partitionBy`` runs in a single task, and a
window partitioned by a hot key runs that key in a single task.  Both operators
here split the total order into range slices instead:

1. ``repartitionByRange`` cuts the rows into slices of similar size, even when
   one key holds a large share of the rows, because the order columns make the
   sort keys (almost) unique.
2. The sliced rows are checkpointed to the shared checkpoint folder, so the
   sampled slice boundaries are fixed and every later read sees the same slices.
3. Work is done per slice; the only thing combined across slices is one small
   row per slice (or per slice and key at slice edges), whose size is bounded
   by the number of slices, not by the data, and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

SLICE = "_slice"


def _slices(df: DataFrame, sort_cols: Sequence[Column | str], num_slices: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn(SLICE, F.spark_partition_id()))
    return ranged.checkpoint(eager=True)


def global_index(df: DataFrame, order_cols: Sequence[Column | str], out: str, start: int = 1,
                 num_slices: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` without gaps in the order of ``order_cols``.

    The order should be total (unique sort keys); ties are numbered in an
    arbitrary but fixed order.  After the checkpoint, positions inside a slice
    come from ``monotonically_increasing_id`` (partition index in the upper bits,
    row position in the lower 33 bits), so no further shuffle is needed; the
    per-slice row counts (one row per slice) give each slice its offset.
    """
    spark = df.sparkSession
    fixed = _slices(df, order_cols, num_slices)
    positioned = fixed.withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.col(SLICE).cast("long"), 33))
    counts = sorted((r[SLICE], r["n"]) for r in fixed.groupBy(SLICE).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for slice_id, n in counts:
        offsets.append((slice_id, running))
        running += n
    if not offsets:
        return positioned.withColumn(out, F.lit(None).cast("long")).drop(SLICE, "_pos")
    offset_df = spark.createDataFrame(offsets, f"{SLICE} int, _offset long")
    return (positioned.join(F.broadcast(offset_df), SLICE)
            .withColumn(out, F.col("_offset") + F.col("_pos") + F.lit(start))
            .drop(SLICE, "_pos", "_offset"))


def running_sum(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], value: str, out: str,
                num_slices: int | None = None) -> DataFrame:
    """Per key, the sum of ``value`` over the rows up to and including this one in ``order_cols``.

    Rows should be unique in ``key_cols + order_cols``.  A key may span many
    slices; each slice sums its part, and a slice whose first key also occurs in
    earlier slices adds their totals.  Only the first key of a slice can do so,
    so the carried totals hold at most one row per slice.
    """
    fixed = _slices(df, [*key_cols, *order_cols], num_slices)
    within = Window.partitionBy(SLICE, *key_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = fixed.withColumn("_local", F.sum(value).over(within))
    totals = fixed.groupBy(SLICE, *key_cols).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*key_cols).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = (totals.withColumn("_earlier", F.count(F.lit(1)).over(before))
             .withColumn("_carry", F.sum("_total").over(before))
             .filter(F.col("_earlier") > 0)
             .select(SLICE, *key_cols, "_carry"))
    return (local.join(F.broadcast(carry), [SLICE, *key_cols], "left")
            .withColumn(out, F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0)))
            .drop(SLICE, "_local", "_carry"))
