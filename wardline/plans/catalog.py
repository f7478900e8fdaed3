"""Publish the hospital tables, reports and functions by name, for ad-hoc Spark SQL.

Ages and lengths of stay depend on the time at which they are asked for, so the
functions take a clock, and so does ``patient_distribution_at``, the report on
where patients live as a table function:

    SELECT city, avg(age) FROM patient_distribution_at(TIMESTAMP_NTZ'2021-06-01') GROUP BY city
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ..functions.dates import REPORT_CLOCK
from ..model import HOURS_PER_YEAR, TABLES
from ..sources.tables import find_table, read_table
from . import admissions, beds, patients, reports

REPORTS = {
    "patient_distribution": reports.patient_distribution,
    "unoccupied_beds": lambda spark, root, as_of: beds.unoccupied_beds(spark, root),
    "physician_treatment_effect": lambda spark, root, as_of: reports.physician_treatment_effect(spark, root),
    "patient_ages": patients.patient_ages,
    "admission_length_of_stay": admissions.admission_length_of_stay,
}


_DATE = "coalesce(try_to_date(trim({0}), 'yyyy-MM-dd'), try_to_date(trim({0}), 'yyyy/MM/dd'))"
_AGE = "CAST((datediff(CAST(clock AS DATE), {0}) * 24L + hour(clock)) DIV " + f"{HOURS_PER_YEAR} AS INT)"
#: SQL functions by signature: the date that a text states, ages, and days in hospital.
FUNCTIONS = {
    "read_date(text STRING) RETURNS DATE": _DATE.format("text"),
    "age_at(birth_date DATE, clock TIMESTAMP_NTZ) RETURNS INT": _AGE.format("birth_date"),
    "length_of_stay_at(admitted TIMESTAMP_NTZ, discharged TIMESTAMP_NTZ, clock TIMESTAMP_NTZ) RETURNS INT":
        "coalesce(datediff(CAST(coalesce(discharged, clock) AS DATE), CAST(admitted AS DATE)), 0)",
}
#: Functions that read the registered tables.  Of several rows for a patient, the youngest counts.
#: Their subqueries cannot call other SQL functions, so they spell them out.
TABLE_FUNCTIONS = {
    "patient_age_at(id BIGINT, clock TIMESTAMP_NTZ) RETURNS INT":
        _AGE.format(f"(SELECT max({_DATE.format('p.birth_date')}) FROM patient p WHERE p.patient_id = id)"),
    """patient_distribution_at(clock TIMESTAMP_NTZ) RETURNS TABLE(patient_id BIGINT, sex STRING, age INT, city STRING,
       state STRING, zip_code INT, admission_date TIMESTAMP_NTZ)""":
        """SELECT p.patient_id, p.sex, age_at(read_date(p.birth_date), clock), a.city, a.state, a.zip_code, s.admission_date
           FROM patient p JOIN patient_address l ON l.patient_id = p.patient_id JOIN address a ON a.address_id = l.address_id
           JOIN admission s ON s.patient_id = p.patient_id""",
}


def register_tables(spark: SparkSession, root: str) -> list[str]:
    """Register the functions and every table found under ``root``; returns the tables' names."""
    names = [name for name in TABLES if find_table(spark, root, name)]
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    known = FUNCTIONS | (TABLE_FUNCTIONS if {"patient", "patient_address", "address", "admission"} <= set(names) else {})
    for signature, body in known.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    return names


def register_views(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_CLOCK, key: bytes | str | None = None) -> list[str]:
    """Register the functions, every table found under ``root`` and the reports; returns the names of the views.

    Over a database that stores condition statuses encrypted, the report that shows them needs ``key``.
    """
    names = register_tables(spark, root)
    reports_here = REPORTS | {"conditions_and_prognosis": lambda spark, root, as_of: reports.conditions_and_prognosis(spark, root, key)}
    for name, job in reports_here.items():
        job(spark, root, as_of).createOrReplaceTempView(name)
        names.append(name)
    return names
