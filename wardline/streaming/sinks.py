"""Idempotent micro-batch sinks and the helpers that run a stream to the end of its input.

Each micro-batch writes into folders named by its batch id, in overwrite mode,
so a batch that is run again after a failure replaces its own output instead
of adding to it.  Together with the query's checkpoint this gives
exactly-once results: the checkpoint records which input each batch id read,
and the batch-id folders make rewriting a batch harmless.

A change that is delivered twice is kept once.  The state store remembers changes
for some days after they arrive, and then forgets them, so it stops growing.  Copies that
come later are found in the log of all changes, which is divided by the day a
change was made: a copy has the same day, so only that day is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch_id"


#: How long the state store remembers a change, unless the caller says otherwise.
REMEMBERED = "7 days"
DAY = "day"


def write_batch(df: DataFrame, path: str, batch_id: int, by_day: bool = False) -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<id>``, replacing an earlier attempt.

    ``by_day`` divides them by the day of their ``changed_at``.
    """
    if by_day:
        df = df.withColumn(DAY, _day()).repartition(DAY)
    df.write.mode("overwrite").partitionBy(*[DAY] * by_day).parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def _day() -> Column:
    return F.coalesce(F.to_date("changed_at"), F.lit("1970-01-01").cast("date"))


def recent_copies_dropped(changes: DataFrame, remembered: str = REMEMBERED) -> DataFrame:
    """A stream of changes without repeats of a ``change_id`` that arrived within the time ``remembered``."""
    return (changes.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", remembered)
            .dropDuplicatesWithinWatermark(["change_id"]).drop("_arrived"))


def log_new_changes(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write the changes of a micro-batch that no earlier one logged to the log at ``path``, and return them.

    Reads the log of the days that the batch names only.
    """
    spark, schema = batch.sparkSession, batch.schema
    batch.persist()
    try:
        days = [row[0] for row in batch.select(_day()).distinct().collect()]
        logged = read_sink(spark, path, T.StructType([schema["change_id"], T.StructField(DAY, T.DateType())]), through=batch_id - 1)
        write_batch(batch.join(logged.filter(F.col(DAY).isin(days)), "change_id", "left_anti").select(*schema.names), path, batch_id, by_day=True)
    finally:
        batch.unpersist()
    return spark.read.schema(schema).parquet(f"{path}/{BATCH_COLUMN}={batch_id}").select(*schema.names)


def read_sink(spark: SparkSession, path: str, schema: T.StructType, through: int | None = None,
              keep_batch: bool = False) -> DataFrame:
    """All rows written to a batch-id sink (optionally only batches up to ``through``), with its columns."""
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        df = spark.read.schema(with_batch).parquet(path)
    except AnalysisException:
        df = spark.createDataFrame([], with_batch)
    if through is not None:
        df = df.filter(df[BATCH_COLUMN] <= through)
    return df.select(*with_batch.names) if keep_batch else df.select(*schema.names)


def run_to_end(writer, checkpoint: str):
    """Start a stream writer on everything available now and wait until it has processed it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
