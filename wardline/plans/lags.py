"""How late statements on bed stays arrive, to choose the lateness that the discharge stream allows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .common import read

#: Size of the stored quantile sketches; their rank error is below 0.1%.
SKETCH_SIZE = 4000
FIRST_DAY, LAST_DAY = dt.date(2021, 10, 1), dt.date(2021, 12, 31)


def bed_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per stay statement, when it ran, when the last of its rows arrived, and the whole seconds between, rounded up."""
    statements = (read(spark, root, "stay_change").groupBy("statement_id")
                  .agg(F.min("changed_at").alias("changed_at"), F.max("received_at").alias("arrived_at")))
    return statements.withColumn("lag_seconds", F.expr(
        "CAST(ceil(CAST(CAST(arrived_at - changed_at AS INTERVAL SECOND) AS DECIMAL(18, 6))) AS BIGINT)"))


BED_ARRIVAL_LAG_SQL = """
SELECT statement_id, min(changed_at) AS changed_at, max(received_at) AS arrived_at,
       CAST(ceil(date_diff('microsecond', min(changed_at), max(received_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM stay_change GROUP BY statement_id
"""


def store_daily_lags(lags: DataFrame, path: str) -> None:
    """Write one summary per day of ``changed_at``: the number of statements and a quantile sketch of their lags."""
    (lags.groupBy(F.to_date("changed_at").alias("day"))
     .agg(F.count(F.lit(1)).alias("statements"), F.expr(f"kll_sketch_agg_bigint(lag_seconds, {SKETCH_SIZE})").alias("lags"))
     .write.parquet(path))


def lag_percentiles(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Statements and the 50th, 90th and 99th percentile of their lags, for each ``first_day, last_day`` of ``ranges``.

    Only the daily summaries are read.  A range without statements has NULL percentiles.
    """
    days = ranges.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = (days.join(summaries, "day", "left").groupBy("first_day", "last_day")
              .agg(F.coalesce(F.sum("statements"), F.lit(0)).alias("statements"), F.expr("kll_merge_agg_bigint(lags)").alias("lags")))
    at = {name: F.expr(f"CASE WHEN statements > 0 THEN kll_sketch_get_quantile_bigint(lags, {share}D) END").alias(name)
          for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))}
    return merged.select("first_day", "last_day", "statements", *at.values())


def arrival_lag_percentiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Percentiles of the arrival lag over the seven days up to each day of the feed.

    Writes the daily summaries to ``out_dir``, from which ``lag_percentiles`` answers any other range.
    """
    path = f"{out_dir or work_dir(spark, 'arrival_lags')}/daily_lags"
    store_daily_lags(bed_arrival_lag(spark, root), path)
    weeks = spark.sql(f"SELECT explode(sequence(DATE'{FIRST_DAY}', DATE'{LAST_DAY}')) AS last_day")
    found = lag_percentiles(spark.read.parquet(path), weeks.select(F.date_sub("last_day", 6).alias("first_day"), "last_day"))
    return found.drop("first_day")
