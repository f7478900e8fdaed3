"""Table reloads that regenerate identity keys.

Reloading admissions deletes every row and inserts them again; identity is not
reset, so the new keys continue above the old highest key.  Recreating the
bed-stay table drops it, so identity restarts at 1.  Both write the new table
under a new folder, never over the input they read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import TABLES
from ..operators.identity import assign_identity, next_identity
from ..session import work_dir
from ..sources.tables import find_table, stored_table
from .common import read


def reload_admission_keys(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Admissions re-inserted in order of their old key, with keys continuing above the old highest key."""
    out_dir = out_dir or work_dir(spark, "reload_admission_keys")
    admission = read(spark, root, "admission")
    start = next_identity(admission, "admission_id")
    reloaded = assign_identity(admission.withColumnRenamed("admission_id", "previous_admission_id"),
                               "admission_id", ["previous_admission_id"], start=start)
    columns = ["admission_id", "previous_admission_id", "patient_id", "admission_date", "discharge_date",
               "admission_type", "discharge_type", "frequency_record"]
    reloaded.select(*columns).write.parquet(f"{out_dir}/admission")
    return spark.read.parquet(f"{out_dir}/admission")


def recreate_patient_beds(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The stay table recreated: rows re-inserted in order of their old key, keys from 1, files sorted by key.

    The numbering works on range slices of the key order, so each written
    partition holds one key range, sorted within the partition.
    """
    out_dir = out_dir or work_dir(spark, "recreate_patient_beds")
    stays = read(spark, root, "patient_bed").withColumnRenamed("patient_bed_id", "previous_patient_bed_id")
    recreated = assign_identity(stays, "patient_bed_id", ["previous_patient_bed_id"], start=1)
    columns = ["patient_bed_id", "previous_patient_bed_id", "bed_id", "patient_id", "start_date", "end_date"]
    recreated.select(*columns).sortWithinPartitions("patient_bed_id").write.parquet(f"{out_dir}/patient_bed")
    return spark.read.parquet(f"{out_dir}/patient_bed")


def recreate_by_patient(spark: SparkSession, root: str, database: str, path: str, buckets: int = 64) -> None:
    """Recreate all tables under ``root`` as a database of the session's catalog, with its files in the folder ``path``.

    Tables with a patient id are cut into the same ``buckets`` by it, and sorted, so
    that jobs over the database join and group them by patient without shuffling.
    Choose ``buckets`` so that one holds 100 to 200 MB of the largest table.
    """
    spark.sql(f"CREATE DATABASE `{database}`")
    for name in TABLES:
        if find_table(spark, root, name):
            rows = stored_table(spark, root, name)
            writer = rows.write
            if "patient_id" in rows.columns:
                writer = rows.repartition(buckets, "patient_id").write.bucketBy(buckets, "patient_id").sortBy("patient_id")
            writer.option("path", f"{path}/{name}").saveAsTable(f"`{database}`.`{name}`")


#: The tables that count in a patient's summary, by the name of the count.
CARE = {"admissions": "admission", "bed_stays": "patient_bed", "examinations": "patient_examination", "courses": "treatment_result",
        "symptoms": "patient_symptom", "conditions": "medical_history"}


def care_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many admissions, stays, examinations, courses, symptoms and conditions each patient has on record."""
    out = read(spark, root, "patient").select("patient_id").distinct()
    for count, table in CARE.items():
        out = out.join(read(spark, root, table).groupBy("patient_id").agg(F.count(F.lit(1)).alias(count)), "patient_id", "left")
    return out.fillna(0)


def care_summary_by_patient(spark: SparkSession, root: str) -> DataFrame:
    """``care_summary`` over tables recreated by patient."""
    database = f"by_patient_{uuid.uuid4().hex}"
    recreate_by_patient(spark, root, database, work_dir(spark, database), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return care_summary(spark, database)


CARE_SUMMARY_SQL = "SELECT patient_id, " + ", ".join(f"coalesce({count}, 0) AS {count}" for count in CARE) + (
    " FROM (SELECT DISTINCT patient_id FROM patient) " + " ".join(
        f"LEFT JOIN (SELECT patient_id, count(*) AS {count} FROM {table} GROUP BY patient_id) USING (patient_id)" for count, table in CARE.items()))


RELOAD_ADMISSION_KEYS_SQL = """
SELECT (SELECT max(admission_id) FROM admission) + row_number() OVER (ORDER BY admission_id) AS admission_id,
       admission_id AS previous_admission_id, patient_id, admission_date, discharge_date, admission_type,
       discharge_type, frequency_record
FROM admission
"""

RECREATE_PATIENT_BEDS_SQL = """
SELECT row_number() OVER (ORDER BY patient_bed_id) AS patient_bed_id, patient_bed_id AS previous_patient_bed_id,
       bed_id, patient_id, start_date, end_date
FROM patient_bed
"""
