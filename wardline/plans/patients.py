"""Patient age jobs: computed ages, implausible ages and the admission age rule.

Age follows the hospital's definition: whole hours from birth-date midnight to
the clock, divided by 8766 (a 365.25-day year) and truncated toward zero.
Birth dates arrive as text and are read as ``yyyy-MM-dd`` or ``yyyy/MM/dd``
after trimming; anything else counts as unknown.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..model import MAX_AGE, MIN_ADMISSION_AGE
from ..operators.components import connected_components
from .common import REPORT_CLOCK, read, with_parsed_birth, youngest_age_by_patient

# DuckDB expression for the same age, over a text column named birth_date.
AGE_SQL_EXPR = (
    "CAST(trunc(date_diff('day', coalesce(try_strptime(trim(birth_date), '%Y-%m-%d'), "
    "try_strptime(trim(birth_date), '%Y/%m/%d'))::DATE, DATE '2022-01-01') * 24 / 8766.0) AS INTEGER)"
)
BIRTH_SQL_EXPR = ("coalesce(try_strptime(trim(birth_date), '%Y-%m-%d'), "
                  "try_strptime(trim(birth_date), '%Y/%m/%d'))::DATE")


def patient_ages(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """Every patient row with its birth date read from text and its age at ``as_of``."""
    patient = read(spark, root, "patient").select("patient_id", "birth_date")
    return with_parsed_birth(patient, as_of)


PATIENT_AGES_SQL = f"SELECT patient_id, {BIRTH_SQL_EXPR} AS birth_date, {AGE_SQL_EXPR} AS age FROM patient"


def implausible_ages(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """Patient rows whose birth date makes them ``MAX_AGE`` (150) or older."""
    return patient_ages(spark, root, as_of).filter(F.col("age") >= MAX_AGE)


IMPLAUSIBLE_AGES_SQL = f"SELECT * FROM ({PATIENT_AGES_SQL}) WHERE age >= {MAX_AGE}"


def admission_patient_ages(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """For each admission, the age of its patient looked up by id (the smallest if the id repeats).

    The ages are aggregated per patient first, so the join has one row per
    patient on its right side; a patient with very many admissions is a skewed
    key on the left side only, which adaptive skew-join handling splits.
    """
    admission = read(spark, root, "admission").select("admission_id", "patient_id")
    ages = youngest_age_by_patient(read(spark, root, "patient"), as_of)
    return admission.join(ages, "patient_id", "left").select("admission_id", "patient_id", "patient_age")


ADMISSION_PATIENT_AGES_SQL = f"""
WITH ages AS (SELECT patient_id, min({AGE_SQL_EXPR}) AS patient_age FROM patient GROUP BY patient_id)
SELECT a.admission_id, a.patient_id, ages.patient_age
FROM admission a LEFT JOIN ages ON a.patient_id = ages.patient_id
"""


def underage_admissions(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """Admissions of patients younger than ``MIN_ADMISSION_AGE`` (12) at ``as_of``."""
    return admission_patient_ages(spark, root, as_of).filter(F.col("patient_age") < MIN_ADMISSION_AGE)


UNDERAGE_ADMISSIONS_SQL = f"SELECT * FROM ({ADMISSION_PATIENT_AGES_SQL}) WHERE patient_age < {MIN_ADMISSION_AGE}"


#: Per table, the id an event is about, and the events by the column holding their time.
TIMELINE = {
    "admission": ("admission_id", {"admission_date": "admitted", "discharge_date": "discharged"}),
    "patient_bed": ("bed_id", {"start_date": "bed_taken", "end_date": "bed_left"}),
    "patient_examination": ("examination_id", {"exam_date": "examined"}),
    "treatment_result": ("treatment_id", {"start_date": "treatment_started", "end_date": "treatment_ended"}),
    "patient_symptom": ("symptom_id", {"start_date": "symptom_started", "end_date": "symptom_ended"}),
    "medical_history": ("medical_condition_id", {"start_date": "condition_started", "end_date": "condition_ended"}),
}


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every dated event of each patient in order of time; events at the same time share their number."""
    events = None
    for table, (subject, names) in TIMELINE.items():
        found = F.explode(F.array(*(F.struct(F.col(column).cast("timestamp_ntz").alias("event_time"), F.lit(name).alias("event"))
                                    for column, name in names.items())))
        rows = read(spark, root, table).select("patient_id", F.col(subject).alias("subject_id"), found.alias("e"))
        rows = rows.select("patient_id", "e.*", "subject_id").filter(F.col("event_time").isNotNull())
        events = rows if events is None else events.unionByName(rows)
    number = F.rank().over(Window.partitionBy("patient_id").orderBy("event_time"))
    return events.select("patient_id", number.cast("long").alias("event_number"), "event_time", "event", "subject_id")


PATIENT_TIMELINE_SQL = "SELECT patient_id, rank() OVER (PARTITION BY patient_id ORDER BY event_time) AS event_number, * EXCLUDE (patient_id) FROM (" + " UNION ALL ".join(
    f"SELECT patient_id, {column}::TIMESTAMP AS event_time, '{name}' AS event, {subject} AS subject_id FROM {table} WHERE {column} IS NOT NULL"
    for table, (subject, names) in TIMELINE.items() for column, name in names.items()) + ")"


def infection_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Admitted patients grouped by shared addresses, directly or through other patients.

    Each address links its patients to the smallest of them, so a care home with very
    many residents adds one link per resident, not one per pair.
    """
    cases = read(spark, root, "admission").groupBy("patient_id").agg(F.min("admission_date").alias("first_admission"))
    homes = (read(spark, root, "patient_address").filter(F.col("address_id").isNotNull()).distinct()
             .join(cases.select("patient_id"), "patient_id"))
    smallest = homes.groupBy("address_id").agg(F.min("patient_id").alias("smallest"))
    found = connected_components(homes.join(smallest, "address_id").select("patient_id", "smallest"))
    members = (cases.join(found.withColumnRenamed("node", "patient_id"), "patient_id", "left")
               .select("patient_id", "first_admission", F.coalesce("component", "patient_id").alias("cluster_id")))
    clusters = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_patients"), F.min("first_admission").alias("first_admission"))
    return members.drop("first_admission").join(clusters, "cluster_id").select("patient_id", "cluster_id", "cluster_patients", "first_admission")
