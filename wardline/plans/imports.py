"""Text files imported into tables that hold rows already."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import REPORT_CLOCK
from ..model import PATIENT
from ..operators.identity import assign_identity, next_identity
from ..operators.validation import load_validated
from ..sources.tables import conform_schema, key_filters, read_lines, scan_table
from .loads import validate_patients


def import_new_patients(spark: SparkSession, path: str, table: str, out_dir: str, as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """Import a text file of patients into the stored patient table in the folder ``table``.

    Lines hold the columns of a patient without a header (see ``read_lines``).  A
    patient whose id is stored already or given twice in the file is rejected as
    ``primary_key``.  Patients without an id get the next ones above the largest
    stored or accepted id, in the order of their lines.  Accepted patients are
    added to the table as new files, with birth dates as dates like the stored
    ones; rejected lines go to a quarantine in ``out_dir`` with their text and
    violations.  Returns every line with its verdict.
    """
    lines = conform_schema(read_lines(spark, path, PATIENT.columns), PATIENT, keep=["line", "bad_line"])
    stored = scan_table(spark, table, PATIENT)
    checked = validate_patients(lines, as_of, keep=["line"], stored=stored)
    judged = load_validated(checked.withColumn("violations", F.array_remove("violations", "not_null")), out_dir)
    judged = judged.withColumn("given_id", F.col("patient_id"))
    accepted = judged.filter(F.size("violations") == 0)
    start = max(next_identity(stored, "patient_id"), next_identity(accepted, "patient_id"))
    numbered = assign_identity(accepted.filter("given_id IS NULL"), "patient_id", ["line"], start)
    entered = accepted.filter("given_id IS NOT NULL").unionByName(numbered)
    entered.select(*PATIENT.columns).write.mode("append").options(**key_filters(PATIENT.key)).parquet(table)
    rejected = judged.filter(F.size("violations") > 0).withColumn("patient_id", F.lit(None).cast("long"))
    return entered.unionByName(rejected).select("line", "given_id", *PATIENT.columns, "violations")
