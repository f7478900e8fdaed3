"""Shared building blocks of the report and load jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import REPORT_CLOCK, age_years, parse_date_text
from ..sources.tables import read_table

__all__ = ["REPORT_CLOCK", "read", "with_parsed_birth", "youngest_age_by_patient"]


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def with_parsed_birth(patient: DataFrame, as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """Patient rows with ``birth_date`` read from its text as a date, and the computed ``age``."""
    parsed = patient.withColumn("birth_date", parse_date_text("birth_date"))
    return parsed.withColumn("age", age_years("birth_date", as_of))


def youngest_age_by_patient(patient: DataFrame, as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """The smallest computed age per patient id (patient rows may repeat an id).

    An aggregate with map-side partial aggregation; ids with no readable birth
    date get a NULL age.
    """
    return (with_parsed_birth(patient.select("patient_id", "birth_date"), as_of)
            .groupBy("patient_id").agg(F.min("age").alias("patient_age")))
