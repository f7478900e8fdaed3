"""SQL functions that take a clock, against the jobs that do."""

from __future__ import annotations

import datetime as dt

from tests.compare import rows
from tests.conftest import data_dir
from wardline.plans import admissions, patients, reports
from wardline.plans.catalog import register_tables

CLOCK = dt.datetime(2021, 3, 4, 17, 30)


def test_functions_equal_the_jobs_at_the_same_clock(spark):
    root = data_dir("odd")
    register_tables(spark, root)
    now = f"TIMESTAMP_NTZ'{CLOCK}'"
    distribution = spark.sql(f"SELECT * FROM patient_distribution_at({now})")
    assert rows(distribution.toPandas()) == rows(reports.patient_distribution(spark, root, CLOCK).toPandas(), distribution.columns)
    ages = spark.sql(f"SELECT admission_id, patient_id, patient_age_at(patient_id, {now}) AS patient_age FROM admission")
    assert rows(ages.toPandas()) == rows(patients.admission_patient_ages(spark, root, CLOCK).toPandas(), ages.columns)
    stays = spark.sql(f"SELECT admission_id, length_of_stay_at(admission_date, discharge_date, {now}) AS length_of_stay FROM admission")
    assert rows(stays.toPandas()) == rows(admissions.admission_length_of_stay(spark, root, CLOCK).toPandas(), stays.columns)
