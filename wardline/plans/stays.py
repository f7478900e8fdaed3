"""Bed-stay feed jobs: guarded inserts, replayed stays, discharges carried to admissions, trigger audit.

Each job replays the whole feed of stay statements over the stored stays (see
``operators.replay``) and writes what the statements would have written: the
new stay table, the new admission table and the rejected insert statements,
each under a new folder, never over its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.replay import (ADMISSION_COLUMNS, STAY_COLUMNS, StayReplay, admissions_changed, apply_discharges,
                                replay_stays as replay)
from ..session import work_dir
from .common import read


def replay_feed(spark: SparkSession, root: str) -> StayReplay:
    return replay(read(spark, root, "stay_change"), read(spark, root, "patient_bed"), read(spark, root, "bed"))


def guard_bed_assignments(spark: SparkSession, root: str, out_dir: str | None = None, table: str | None = None) -> DataFrame:
    """Each new stay of the feed with its statement's verdict and, when accepted, its new stay id.

    Accepted stays are appended to the stay table in the folder ``table``, as new
    files beside its stored ones.  Without it, the tables under ``root`` stay as
    they are, and a grown copy is written to ``out_dir``.  Rejected statements go to
    an error folder there.
    """
    out_dir = out_dir or work_dir(spark, "guard_bed_assignments")
    result = replay_feed(spark, root)
    inserts = result.inserts.select("change_id", "statement_id", "bed_id", "patient_id", "start_date", "end_date",
                                    "accepted", "patient_bed_id")
    inserts.write.parquet(f"{out_dir}/judged_inserts")
    judged = spark.read.parquet(f"{out_dir}/judged_inserts")
    accepted = judged.filter("accepted").select(*STAY_COLUMNS)
    if table:
        accepted.write.mode("append").parquet(table)
    else:
        read(spark, root, "patient_bed").select(*STAY_COLUMNS).unionByName(accepted).write.parquet(f"{out_dir}/patient_bed")
    judged.filter(~F.col("accepted")).write.parquet(f"{out_dir}/rejected_statements")
    return judged


def replay_stays(spark: SparkSession, root: str) -> DataFrame:
    """The stay table after every statement of the feed: guarded inserts and whole-row updates."""
    return replay_feed(spark, root).stays


def apply_stay_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The admission table after the feed, with closed stays carried to discharge dates by the trigger.

    Writes the final stay table, the final admission table and the rejected
    insert rows with their statement; returns the admission table as written.
    """
    out_dir = out_dir or work_dir(spark, "apply_stay_changes")
    result = replay_feed(spark, root)
    result.stays.write.parquet(f"{out_dir}/patient_bed")
    (result.inserts.filter(~F.col("accepted"))
     .select("statement_id", "change_id", "bed_id", "patient_id", "start_date", "end_date")
     .write.parquet(f"{out_dir}/rejected_inserts"))
    admission = apply_discharges(read(spark, root, "admission"), result.discharges())
    admission.write.parquet(f"{out_dir}/admission")
    return spark.read.parquet(f"{out_dir}/admission").select(*ADMISSION_COLUMNS)


def trigger_firings(spark: SparkSession, root: str) -> DataFrame:
    """Per update statement with applied rows: patients named, whether the trigger fired, admissions rewritten."""
    result = replay_feed(spark, root)
    return admissions_changed(result.firings, result.applied, read(spark, root, "admission"))
