"""The hospital reports: patient distribution, prognosis and treatment effect, and their summaries.

The three base reports are inner joins without validation, so repeated input
rows multiply report rows and rows with a missing partner drop out.  The
summaries are computed from per-patient aggregates instead of the multiplied
report rows wherever that gives the same numbers, so a patient with very many
admissions does not blow up an intermediate result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.crypto import decrypt_column, key_column
from ..functions.dates import age_from_text
from ..functions.text import matches_any
from ..sources.tables import read_histories
from .common import REPORT_CLOCK, read


def _addressed_patients(spark: SparkSession, root: str, *patient_cols: str) -> DataFrame:
    """patient joined to patient_address and address: one row per matching pair of rows."""
    patient = read(spark, root, "patient").select("patient_id", *patient_cols)
    links = read(spark, root, "patient_address").select("patient_id", "address_id")
    address = read(spark, root, "address").select("address_id", "city", "state", "zip_code")
    return patient.join(links, "patient_id").join(address, "address_id")


def patient_distribution(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """One row per patient, address and admission: where admitted patients live.

    Admission is joined last because it multiplies rows the most.
    """
    located = _addressed_patients(spark, root, "sex", "birth_date")
    admission = read(spark, root, "admission").select("patient_id", "admission_date")
    return (located.join(admission, "patient_id")
            .select("patient_id", "sex", age_from_text("birth_date", as_of).alias("age"),
                    "city", "state", "zip_code", "admission_date"))


def _located_with_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Per (state, city, patient): how many located rows the patient has there, and its admission count.

    Admission ids are unique, so a patient's admission count is also the number
    of distinct admissions behind its report rows.
    """
    located = (_addressed_patients(spark, root).groupBy("state", "city", "patient_id")
               .agg(F.count(F.lit(1)).alias("located_rows")))
    per_patient = (read(spark, root, "admission").groupBy("patient_id")
                   .agg(F.count(F.lit(1)).alias("admission_rows")))
    return located.join(per_patient, "patient_id")


def patients_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Admitted patients, report rows and admissions per exact (state, city) of the distribution report."""
    rows = _located_with_admissions(spark, root)
    return (rows.groupBy("state", "city")
            .agg(F.count(F.lit(1)).alias("patients"),
                 F.sum(F.col("located_rows") * F.col("admission_rows")).cast("long").alias("report_rows"),
                 F.sum("admission_rows").cast("long").alias("admissions")))


def approx_distinct_patients_by_state(spark: SparkSession, root: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct admitted patients per state, from a mergeable HyperLogLog++ sketch per group."""
    located = _addressed_patients(spark, root).select("patient_id", "state")
    admitted = read(spark, root, "admission").select("patient_id").distinct()
    return (located.join(admitted, "patient_id", "left_semi")
            .groupBy("state")
            .agg(F.approx_count_distinct("patient_id", relative_error).cast("double").alias("patients_estimate")))


def conditions_and_prognosis(spark: SparkSession, root: str, key: bytes | str | None = None) -> DataFrame:
    """Prior conditions next to each admission's outcome: patient, history, condition and admission rows joined.

    Over a database that stores condition statuses encrypted, ``key`` must be given.
    """
    return _prognosis_rows(spark, read_histories(spark, root, key), root)


def _prognosis_rows(spark: SparkSession, history: DataFrame, root: str) -> DataFrame:
    patient = read(spark, root, "patient").select("patient_id", "patient_first_name", "patient_last_name")
    condition = read(spark, root, "medical_condition").select("medical_condition_id", "description")
    admission = read(spark, root, "admission").select("patient_id", "discharge_type")
    history = history.select("patient_id", "medical_condition_id", "current_condition")
    return (patient.join(history, "patient_id")
            .join(condition, "medical_condition_id")
            .join(admission, "patient_id")
            .select("patient_first_name", "patient_last_name", "current_condition", "description", "discharge_type"))


def conditions_and_prognosis_from_store(spark: SparkSession, stored_history: DataFrame, root: str,
                                        key: bytes | str | None) -> DataFrame:
    """The prognosis report over histories stored encrypted, decrypted with ``key``.

    With the encrypting key the rows equal the plain report; with another key
    the condition is NULL in every row; without a key the job fails rather than
    show ciphertext.
    """
    k = key_column(spark, key)
    plain = stored_history.withColumn("current_condition", decrypt_column("current_condition", k))
    return _prognosis_rows(spark, plain, root)


def physician_treatment_effect(spark: SparkSession, root: str) -> DataFrame:
    """Each physician's courses with the treatment's name (as stored) and the course result."""
    physician = read(spark, root, "physician").select("physician_id", "physician_first_name",
                                                      "physician_last_name", "specialty")
    courses = read(spark, root, "treatment_result").select("physician_id", "treatment_id", "result")
    treatment = read(spark, root, "treatment").select("treatment_id", "name")
    return (courses.join(physician, "physician_id").join(treatment, "treatment_id")
            .select("physician_first_name", "physician_last_name", "specialty", "name", "result"))


def _effect_counts(courses: DataFrame, key: str) -> DataFrame:
    effective = matches_any("result", ["Effective"])
    ineffective = matches_any("result", ["Ineffective"])
    counted = (courses.groupBy(key)
               .agg(F.count(F.lit(1)).alias("courses"),
                    F.count(F.when(effective, 1)).alias("effective"),
                    F.count(F.when(ineffective, 1)).alias("ineffective")))
    judged = F.col("effective") + F.col("ineffective")
    return counted.select(
        key, "courses", "effective", "ineffective",
        (F.col("courses") - judged).alias("other"),
        F.when(judged > 0, F.col("effective") / judged).cast("double").alias("effective_share"))


def treatment_effect_by_physician(spark: SparkSession, root: str) -> DataFrame:
    """Courses per physician and the share that worked (partial aggregation absorbs a busy physician)."""
    return _effect_counts(read(spark, root, "treatment_result").select("physician_id", "result"), "physician_id")


_EFFECT_SQL = """
count(*) AS courses,
count(*) FILTER (WHERE lower(rtrim(result)) = 'effective') AS effective,
count(*) FILTER (WHERE lower(rtrim(result)) = 'ineffective') AS ineffective,
count(*) FILTER (WHERE lower(rtrim(result)) NOT IN ('effective', 'ineffective') OR result IS NULL) AS other,
CASE WHEN count(*) FILTER (WHERE lower(rtrim(result)) IN ('effective', 'ineffective')) > 0
     THEN (count(*) FILTER (WHERE lower(rtrim(result)) = 'effective'))::DOUBLE
          / count(*) FILTER (WHERE lower(rtrim(result)) IN ('effective', 'ineffective')) END AS effective_share
"""
TREATMENT_EFFECT_BY_PHYSICIAN_SQL = f"SELECT physician_id, {_EFFECT_SQL} FROM treatment_result GROUP BY physician_id"


def treatment_effect_by_treatment(spark: SparkSession, root: str) -> DataFrame:
    """Courses per treatment id and the share that worked, with the treatment's name when known."""
    counts = _effect_counts(read(spark, root, "treatment_result").select("treatment_id", "result"), "treatment_id")
    names = read(spark, root, "treatment").select("treatment_id", "name")
    return (counts.join(names, "treatment_id", "left")
            .select("treatment_id", "name", "courses", "effective", "ineffective", "other", "effective_share"))


TREATMENT_EFFECT_BY_TREATMENT_SQL = f"""
SELECT c.treatment_id, t.name, c.courses, c.effective, c.ineffective, c.other, c.effective_share
FROM (SELECT treatment_id, {_EFFECT_SQL} FROM treatment_result GROUP BY treatment_id) c
LEFT JOIN treatment t ON c.treatment_id = t.treatment_id
"""


def prognosis_by_condition(spark: SparkSession, root: str) -> DataFrame:
    """Per prior condition: admitted patients with it, how many of them died, and that share.

    Admissions are first reduced to one row per patient (admitted, died), and
    histories to distinct (condition, patient) pairs, so no step multiplies rows.
    """
    dead = matches_any("discharge_type", ["Dead"])
    outcome = (read(spark, root, "admission").groupBy("patient_id")
               .agg(F.max(F.coalesce(dead, F.lit(False)).cast("int")).alias("died")))
    pairs = read(spark, root, "medical_history").select("medical_condition_id", "patient_id").distinct()
    per_condition = (pairs.join(outcome, "patient_id")
                     .groupBy("medical_condition_id")
                     .agg(F.count(F.lit(1)).alias("patients"), F.sum("died").cast("long").alias("died")))
    condition = read(spark, root, "medical_condition").select("medical_condition_id", "description")
    return (condition.join(per_condition, "medical_condition_id")
            .select("medical_condition_id", "description", "patients", "died",
                    (F.col("died") / F.col("patients")).cast("double").alias("death_share")))


PROGNOSIS_BY_CONDITION_SQL = """
WITH outcome AS (SELECT patient_id, max(CASE WHEN lower(rtrim(discharge_type)) = 'dead' THEN 1 ELSE 0 END) AS died
                 FROM admission GROUP BY patient_id),
pc AS (SELECT DISTINCT medical_condition_id, patient_id FROM medical_history),
agg AS (SELECT pc.medical_condition_id, count(*) AS patients, sum(o.died)::BIGINT AS died
        FROM pc JOIN outcome o ON pc.patient_id = o.patient_id GROUP BY pc.medical_condition_id)
SELECT mc.medical_condition_id, mc.description, agg.patients, agg.died, agg.died::DOUBLE / agg.patients AS death_share
FROM medical_condition mc JOIN agg ON mc.medical_condition_id = agg.medical_condition_id
"""


def patients_missing_address(spark: SparkSession, root: str) -> DataFrame:
    """Patients with no recorded address, who drop out of the distribution report."""
    patient = read(spark, root, "patient").select("patient_id").distinct()
    return patient.join(read(spark, root, "patient_address").select("patient_id"), "patient_id", "left_anti")


PATIENTS_MISSING_ADDRESS_SQL = """
SELECT DISTINCT patient_id FROM patient WHERE patient_id NOT IN (SELECT patient_id FROM patient_address)
"""


def physicians_without_courses(spark: SparkSession, root: str) -> DataFrame:
    """Physicians who have treated nobody."""
    physician = read(spark, root, "physician")
    busy = read(spark, root, "treatment_result").select("physician_id").distinct()
    return physician.join(busy, "physician_id", "left_anti")


PHYSICIANS_WITHOUT_COURSES_SQL = """
SELECT * FROM physician WHERE physician_id NOT IN (SELECT physician_id FROM treatment_result)
"""


def unused_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued conditions that no patient's history mentions."""
    condition = read(spark, root, "medical_condition")
    used = read(spark, root, "medical_history").select("medical_condition_id").distinct()
    return condition.join(used, "medical_condition_id", "left_anti")


UNUSED_CONDITIONS_SQL = """
SELECT * FROM medical_condition WHERE medical_condition_id NOT IN (SELECT medical_condition_id FROM medical_history)
"""
