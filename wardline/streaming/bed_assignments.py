"""New bed stays checked as the stay feed arrives; unknown beds go to a reject sink.

Unlike the statement-level guard of the batch replay, each new stay is judged
alone, so one bad row never holds up the stream.  A change delivered twice is
kept once, however late its copy comes (see ``sinks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_dir
from ..sources.tables import read_table, stream_table
from .sinks import REMEMBERED, log_new_changes, read_sink, recent_copies_dropped, run_to_end, write_batch

JUDGED = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("statement_id", T.LongType()),
    T.StructField("bed_id", T.LongType()), T.StructField("patient_id", T.LongType()),
    T.StructField("start_date", T.TimestampNTZType()), T.StructField("end_date", T.TimestampNTZType()),
    T.StructField("accepted", T.BooleanType()),
])


def judge_new_stays(inserts: DataFrame, bed: DataFrame) -> DataFrame:
    """New stays, each accepted when its bed is known."""
    known = bed.select("bed_id").filter(F.col("bed_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    return (inserts.join(known, "bed_id", "left")
            .select(*[c for c in JUDGED.names if c != "accepted"],
                    (F.col("bed_id").isNotNull() & F.col("_known").isNotNull()).alias("accepted")))


def stream_bed_assignments(spark: SparkSession, root: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None, remembered: str = REMEMBERED) -> DataFrame:
    """Run the check over the feed as a stream; returns accepted and rejected stays as written."""
    out_dir = out_dir or work_dir(spark, "stream_bed_assignments")
    changes, bed = stream_table(spark, root, "stay_change", max_files_per_trigger), read_table(spark, root, "bed")
    inserts = recent_copies_dropped(changes.filter(F.lower(F.trim("change_kind")) == "insert"), remembered)

    def sink(batch: DataFrame, batch_id: int) -> None:
        judged = judge_new_stays(log_new_changes(batch, f"{out_dir}/log", batch_id), bed).persist()
        try:
            write_batch(judged.filter("accepted"), f"{out_dir}/stays", batch_id)
            write_batch(judged.filter(~F.col("accepted")), f"{out_dir}/rejects", batch_id)
        finally:
            judged.unpersist()

    run_to_end(inserts.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    return read_bed_assignments(spark, out_dir)


def read_bed_assignments(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_sink(spark, f"{out_dir}/stays", JUDGED).unionByName(read_sink(spark, f"{out_dir}/rejects", JUDGED))


STREAM_BED_ASSIGNMENTS_SQL = """
SELECT change_id, any_value(statement_id) AS statement_id, any_value(bed_id) AS bed_id,
       any_value(patient_id) AS patient_id, any_value(start_date) AS start_date, any_value(end_date) AS end_date,
       coalesce(any_value(bed_id) IN (SELECT bed_id FROM bed WHERE bed_id IS NOT NULL), false) AS accepted
FROM stay_change WHERE lower(trim(change_kind)) = 'insert' GROUP BY change_id
"""
