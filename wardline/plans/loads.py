"""Validated loading of the hospital tables.

Each loader checks a batch against its table's rules and writes accepted rows
to the table and rejected rows, with the names of the rules they break, to a
quarantine.  Both sinks are written in one pass from one evaluation of the
rules, and the loader returns the written rows (accepted and quarantined
together, which equals the input).  ``load_verdicts`` applies the default
all-or-nothing mode instead: one bad row rejects its table's whole batch.

Rules that need other tables (references, the admission age rule) read those
tables as they are, without validating them first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.crypto import decrypt_column, key_column
from ..functions.dates import age_years, parse_date_text
from ..functions.text import too_long
from ..model import (ADDRESS, ADMISSION, BED, MAX_AGE, MEDICAL_CONDITION, MEDICAL_HISTORY, MEDICAL_HISTORY_STORED,
                     MIN_ADMISSION_AGE, PATIENT, PATIENT_ADDRESS, PATIENT_BED, PATIENT_SYMPTOM, PHYSICIAN, TABLES, TREATMENT,
                     TREATMENT_RESULT, ZIP_LENGTH)
from ..operators.identity import assign_identity, next_identity
from ..operators.validation import load_validated, validate
from ..session import work_dir
from ..sources.tables import ACCEPTED, QUARANTINED
from . import beds, reports
from .common import REPORT_CLOCK, read, youngest_age_by_patient
from .conditions import encrypt_conditions


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or work_dir(spark, name)


def validate_patients(patient: DataFrame, as_of: dt.datetime = REPORT_CLOCK, keep: Sequence[str] = (),
                      stored: DataFrame | None = None) -> DataFrame:
    """Patient rows with birth_date read as a date and the patient rules checked.

    ``bad_date`` flags text that is present but unreadable; ``chk_age`` flags an
    age of 150 or more (future dates pass); ``chk_gender`` flags a sex other than
    M or F, ignoring case and trailing spaces.  ``keep`` and ``stored`` are those of ``validate``.
    """
    parsed = (patient.withColumn("_birth_text", F.col("birth_date"))
              .withColumn("birth_date", parse_date_text("birth_date")))
    extra = {
        "bad_date": F.col("_birth_text").isNotNull() & F.col("birth_date").isNull(),
        "chk_age": age_years("birth_date", as_of) >= MAX_AGE,
    }
    return validate(parsed, PATIENT, extra=extra, keep=keep, stored=stored)


def import_patients(spark: SparkSession, root: str, out_dir: str | None = None,
                    as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """Import the patient file under its declared schema, write accepted rows and quarantine the rest."""
    return load_validated(validate_patients(read(spark, root, "patient"), as_of), _out(spark, out_dir, "patient"))


def zip_length_rule(zip_code: Column) -> Column:
    """The zip code's decimal text, minus sign included, is not exactly five characters."""
    return zip_code.isNotNull() & (F.length(zip_code.cast("string")) != ZIP_LENGTH)


def validate_addresses(address: DataFrame) -> DataFrame:
    return validate(address, ADDRESS, extra={"chk_length": zip_length_rule(F.col("zip_code"))})


def load_addresses(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load addresses: key, widths and the five-character zip code rule."""
    return load_validated(validate_addresses(read(spark, root, "address")), _out(spark, out_dir, "address"))


def validate_patient_addresses(links: DataFrame, patient: DataFrame, address: DataFrame) -> DataFrame:
    return validate(links, PATIENT_ADDRESS, parents={"patient": patient, "address": address})


def load_patient_addresses(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load patient-to-address links: composite key and both references."""
    validated = validate_patient_addresses(read(spark, root, "patient_address"), read(spark, root, "patient"),
                                           read(spark, root, "address"))
    return load_validated(validated, _out(spark, out_dir, "patient_address"))


def validate_admissions(admission: DataFrame, patient: DataFrame, as_of: dt.datetime = REPORT_CLOCK,
                        check_keys: bool = True, broadcast_parents: frozenset[str] = frozenset()) -> DataFrame:
    """Admission rules, including ``bankids``: the patient's age (smallest over its rows) is below 12.

    Ages are aggregated to one row per patient and cut to patients under the
    limit before the join, so the lookup never multiplies admissions and its
    small side can be broadcast.  An unknown patient or unreadable birth date
    passes ``bankids``.
    """
    # Only patients under the age limit can break the rule, so only they are joined to the admissions.
    young = youngest_age_by_patient(patient, as_of).filter(F.col("patient_age") < MIN_ADMISSION_AGE)
    with_age = admission.join(young, "patient_id", "left")
    return validate(with_age, ADMISSION, parents={"patient": patient},
                    extra={"bankids": F.col("patient_age") < MIN_ADMISSION_AGE}, check_keys=check_keys,
                    broadcast_parents=broadcast_parents)


def load_admissions(spark: SparkSession, root: str, out_dir: str | None = None,
                    as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """Load admissions with the admission rules and the minimum-age rule."""
    validated = validate_admissions(read(spark, root, "admission"), read(spark, root, "patient"), as_of)
    return load_validated(validated, _out(spark, out_dir, "admission"))


def load_beds(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load beds: ids present and unique; care level is free."""
    return load_validated(validate(read(spark, root, "bed"), BED), _out(spark, out_dir, "bed"))


def load_physicians(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load physicians as the add-physician procedure does: key and width rules, no same-person check."""
    return load_validated(validate(read(spark, root, "physician"), PHYSICIAN), _out(spark, out_dir, "physician"))


def load_treatments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the treatment catalogue; names are kept exactly as given, leading spaces included."""
    return load_validated(validate(read(spark, root, "treatment"), TREATMENT), _out(spark, out_dir, "treatment"))


def load_medical_conditions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the medical condition catalogue with key and width checks."""
    return load_validated(validate(read(spark, root, "medical_condition"), MEDICAL_CONDITION),
                          _out(spark, out_dir, "medical_condition"))


def validate_treatment_results(courses: DataFrame, physician: DataFrame, treatment: DataFrame,
                               patient: DataFrame, check_keys: bool = True,
                               broadcast_parents: frozenset[str] = frozenset()) -> DataFrame:
    return validate(courses, TREATMENT_RESULT,
                    parents={"physician": physician, "treatment": treatment, "patient": patient},
                    check_keys=check_keys, broadcast_parents=broadcast_parents)


def load_treatment_results(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load courses of treatment: keys, the three references and the result rule."""
    validated = validate_treatment_results(read(spark, root, "treatment_result"), read(spark, root, "physician"),
                                           read(spark, root, "treatment"), read(spark, root, "patient"))
    return load_validated(validated, _out(spark, out_dir, "treatment_result"))


def validate_patient_beds(stays: DataFrame, bed: DataFrame, patient: DataFrame) -> DataFrame:
    return validate(stays, PATIENT_BED, parents={"bed": bed, "patient": patient})


def load_patient_beds(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load stored bed stays: key and the bed and patient references; no rule on dates or occupancy."""
    validated = validate_patient_beds(read(spark, root, "patient_bed"), read(spark, root, "bed"),
                                      read(spark, root, "patient"))
    return load_validated(validated, _out(spark, out_dir, "patient_bed"))


def validate_medical_history(history: DataFrame, condition: DataFrame, patient: DataFrame) -> DataFrame:
    """History rules, with the condition status checked as plain text (before it is encrypted)."""
    return validate(history, MEDICAL_HISTORY, parents={"medical_condition": condition, "patient": patient})


def load_medical_history(history: DataFrame, condition: DataFrame, patient: DataFrame,
                         key: bytes | str | None, out_dir: str) -> DataFrame:
    """Validate histories as plain text, store accepted rows encrypted with ``key``, quarantine the rest.

    Fails before reading anything when no key is given.  Both lie in ``out_dir`` like
    those of any other load.  The validated batch is
    persisted so that both sinks are written from one evaluation of the rules.
    Returns what was written, as plain text: accepted rows decrypted back from
    the table with the same key, and the quarantined rows with their violations.
    """
    spark = history.sparkSession
    key_column(spark, key)
    validated = validate_medical_history(history, condition, patient).persist()
    table_path, quarantine_path = f"{out_dir}/{ACCEPTED}", f"{out_dir}/{QUARANTINED}"
    try:
        encrypt_conditions(validated.filter(F.size("violations") == 0), key).write.parquet(table_path)
        validated.filter(F.size("violations") > 0).write.parquet(quarantine_path)
    finally:
        validated.unpersist()
    stored = spark.read.schema(MEDICAL_HISTORY_STORED).parquet(table_path)
    accepted = (stored.withColumn("current_condition", decrypt_column("current_condition", key_column(spark, key)))
                .withColumn("violations", F.array().cast("array<string>")))
    quarantined = spark.read.schema(validated.schema).parquet(quarantine_path)
    return accepted.select(*validated.columns).unionByName(quarantined)


# Tables judged by load_verdicts, each with the rules of its loader.
VERDICT_TABLES = ("patient", "address", "patient_address", "admission", "bed", "patient_bed", "physician",
                  "treatment", "treatment_result", "medical_condition", "medical_history")


def validated_batches(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_CLOCK) -> dict[str, DataFrame]:
    """Every hospital table of ``root`` checked against the rules of its loader."""
    t = {name: read(spark, root, name) for name in VERDICT_TABLES}
    return {
        "patient": validate_patients(t["patient"], as_of),
        "address": validate_addresses(t["address"]),
        "patient_address": validate_patient_addresses(t["patient_address"], t["patient"], t["address"]),
        "admission": validate_admissions(t["admission"], t["patient"], as_of),
        "bed": validate(t["bed"], BED),
        "patient_bed": validate_patient_beds(t["patient_bed"], t["bed"], t["patient"]),
        "physician": validate(t["physician"], PHYSICIAN),
        "treatment": validate(t["treatment"], TREATMENT),
        "treatment_result": validate_treatment_results(t["treatment_result"], t["physician"], t["treatment"],
                                                       t["patient"]),
        "medical_condition": validate(t["medical_condition"], MEDICAL_CONDITION),
        "medical_history": validate_medical_history(t["medical_history"], t["medical_condition"], t["patient"]),
    }


def load_verdicts(spark: SparkSession, root: str, key: bytes | str | None, out_dir: str | None = None,
                  as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """All-or-nothing verdicts: per table, its rows, its rejected rows, and whether the batch is accepted.

    A table is written only when its whole batch is accepted; medical histories
    are written encrypted with ``key``.  Once repeated and missing keys are found,
    all verdicts come from one job, a union of one aggregate per table, gathered as
    one small row per table.
    """
    key_column(spark, key)
    out_dir = _out(spark, out_dir, "verdicts")
    batches = validated_batches(spark, root, as_of)
    counts = None
    for name, validated in batches.items():
        one = validated.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n"),
                            F.count(F.when(F.size("violations") > 0, 1)).alias("bad"))
        counts = one if counts is None else counts.unionByName(one)
    # One job computes all verdicts; the result has one row per table.
    verdicts = {r["table_name"]: (int(r["n"]), int(r["bad"])) for r in counts.collect()}
    rows = []
    for name, validated in batches.items():
        n, bad = verdicts[name]
        if bad == 0:
            batch = validated.drop("violations")
            if name == "medical_history":
                batch = encrypt_conditions(batch, key)
            batch.write.parquet(f"{out_dir}/{name}")
        rows.append((name, n, bad, bad == 0))
    return spark.createDataFrame(rows, "table_name string, input_rows long, rejected_rows long, accepted boolean")


def _rules_sql(spec, parents: dict[str, str], extra: dict[str, str]) -> str:
    """DuckDB expression listing a row's violations, for stating the loaders' results in SQL."""
    src = spec.name
    conds = {"not_null": " OR ".join(f"t.{c} IS NULL" for c in spec.required)}
    nn = " AND ".join(f"t.{k} IS NOT NULL" for k in spec.key)
    conds["primary_key"] = (f"{nn} AND (SELECT count(*) FROM {src} u WHERE "
                            + " AND ".join(f"u.{k} = t.{k}" for k in spec.key) + ") > 1")
    for fk in spec.foreign_keys:
        if fk.parent in parents:
            cond = (f"t.{fk.column} IS NOT NULL AND t.{fk.column} NOT IN "
                    f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL)")
            conds[fk.rule] = f"({conds[fk.rule]}) OR ({cond})" if fk.rule in conds else cond
    if spec.widths:
        conds["max_length"] = " OR ".join(f"length(rtrim(t.{c})) > {w}" for c, w in spec.widths.items())
    for r in spec.list_rules:
        listed = ", ".join("'" + v.lower() + "'" for v in r.allowed)
        conds[r.rule] = f"t.{r.column} IS NOT NULL AND lower(rtrim(t.{r.column})) NOT IN ({listed})"
    conds.update(extra)
    items = ", ".join(f"CASE WHEN coalesce(({c}), false) THEN '{name}' END" for name, c in conds.items())
    return f"list_sort(list_distinct(list_filter([{items}], lambda x: x IS NOT NULL)))"


def _load_sql(spec, parents=(), extra=None, select=None) -> str:
    cols = select or ", ".join(f"t.{c}" for c in spec.columns)
    return (f"SELECT {cols}, {_rules_sql(spec, dict.fromkeys(parents, ''), extra or {})} AS violations "
            f"FROM {spec.name} t")


#: DuckDB expression for the date that a patient's birth date states.
BIRTH_DATE_SQL = ("coalesce(try_strptime(trim(t.birth_date), '%Y-%m-%d'), "
          "try_strptime(trim(t.birth_date), '%Y/%m/%d'))::DATE")
_AGE_OF = "CAST(trunc(date_diff('day', {birth}, DATE '2022-01-01') * 24 / 8766.0) AS INTEGER)"

IMPORT_PATIENTS_SQL = _load_sql(
    PATIENT,
    extra={"bad_date": f"t.birth_date IS NOT NULL AND {BIRTH_DATE_SQL} IS NULL",
           "chk_age": _AGE_OF.format(birth=BIRTH_DATE_SQL) + f" >= {MAX_AGE}"},
    select=f"t.patient_id, t.patient_first_name, t.patient_last_name, {BIRTH_DATE_SQL} AS birth_date, t.sex")
LOAD_ADDRESSES_SQL = _load_sql(
    ADDRESS, extra={"chk_length": "t.zip_code IS NOT NULL AND length(CAST(t.zip_code AS VARCHAR)) <> 5"})
LOAD_PATIENT_ADDRESSES_SQL = _load_sql(PATIENT_ADDRESS, parents=("patient", "address"))
LOAD_ADMISSIONS_SQL = _load_sql(
    ADMISSION, parents=("patient",),
    extra={"bankids": "(SELECT min(" + _AGE_OF.format(birth=BIRTH_DATE_SQL.replace("t.", "p.")) + ") FROM patient p "
                      f"WHERE p.patient_id = t.patient_id) < {MIN_ADMISSION_AGE}"})
LOAD_BEDS_SQL = _load_sql(BED)
LOAD_PHYSICIANS_SQL = _load_sql(PHYSICIAN)
LOAD_TREATMENTS_SQL = _load_sql(TREATMENT)
LOAD_MEDICAL_CONDITIONS_SQL = _load_sql(MEDICAL_CONDITION)
LOAD_EXAMINATIONS_SQL = _load_sql(TABLES["examination"])
LOAD_CLINICAL_SYMPTOMS_SQL = _load_sql(TABLES["clinical_symptom"])
LOAD_TREATMENT_RESULTS_SQL = _load_sql(TREATMENT_RESULT, parents=("physician", "treatment", "patient"))
LOAD_PATIENT_BEDS_SQL = _load_sql(PATIENT_BED, parents=("bed", "patient"))
LOAD_MEDICAL_HISTORY_SQL = _load_sql(MEDICAL_HISTORY, parents=("medical_condition", "patient"))
LOAD_VERDICTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS input_rows, count(*) FILTER (WHERE len(violations) > 0) "
    f"AS rejected_rows, count(*) FILTER (WHERE len(violations) > 0) = 0 AS accepted FROM ({sql})"
    for name, sql in (("patient", IMPORT_PATIENTS_SQL), ("address", LOAD_ADDRESSES_SQL),
                      ("patient_address", LOAD_PATIENT_ADDRESSES_SQL), ("admission", LOAD_ADMISSIONS_SQL),
                      ("bed", LOAD_BEDS_SQL), ("patient_bed", LOAD_PATIENT_BEDS_SQL),
                      ("physician", LOAD_PHYSICIANS_SQL), ("treatment", LOAD_TREATMENTS_SQL),
                      ("treatment_result", LOAD_TREATMENT_RESULTS_SQL),
                      ("medical_condition", LOAD_MEDICAL_CONDITIONS_SQL),
                      ("medical_history", LOAD_MEDICAL_HISTORY_SQL)))


def add_physicians(physician: DataFrame, calls: DataFrame, out_dir: str, call_id: str = "call_id") -> DataFrame:
    """Add physicians by calls to the add-physician procedure, one per row of ``calls``.

    Calls run in the order of ``call_id``.  Accepted ones get the next ids above the
    largest stored one, without gaps; nobody checks whether the same person exists.
    Names or specialties over their column's width are rejected.  Writes the grown
    physician table and the rejected calls, and returns all calls with their ids.
    """
    names = [c for c in PHYSICIAN.columns if c != "physician_id"]
    wide = F.greatest(*(too_long(c, PHYSICIAN.widths[c]) for c in names))
    judged = calls.select(call_id, *names, (~wide).alias("accepted"))
    accepted = assign_identity(judged.filter("accepted"), "physician_id", [call_id], next_identity(physician, "physician_id"))
    rejected = judged.filter("NOT accepted").withColumn("physician_id", F.lit(None).cast("long"))
    columns = [call_id, "physician_id", *names, "accepted"]
    rejected.select(call_id, *names).write.parquet(f"{out_dir}/rejected_calls")
    physician.select(*PHYSICIAN.columns).unionByName(accepted.select(*PHYSICIAN.columns)).write.parquet(f"{out_dir}/physician")
    return accepted.select(*columns).unionByName(rejected.select(*columns))


def validate_parent(name: str, rows: DataFrame, as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """Check ``rows`` against all rules of a table that refers to no other."""
    if name == "patient":
        return validate_patients(rows, as_of)
    return validate_addresses(rows) if name == "address" else validate(rows, TABLES[name])


def validate_table(spark: SparkSession, name: str, rows: DataFrame, root: str | None = None) -> DataFrame:
    """Check ``rows`` against the declared rules of any hospital table.

    References are checked against the parent tables under ``root``, and a missing
    parent table is an error; with no ``root`` only the table's own rules (keys,
    widths, value lists) apply.
    """
    spec = TABLES[name]
    parents = {fk.parent: read(spark, root, fk.parent) for fk in spec.foreign_keys} if root is not None else {}
    return validate(rows, spec, parents=parents)


def load_patient_examinations(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load patients' examinations: composite key, both references, and the rules on result and severity."""
    validated = validate_table(spark, "patient_examination", read(spark, root, "patient_examination"), root)
    return load_validated(validated, _out(spark, out_dir, "patient_examination"))


def import_symptom_file(spark: SparkSession, path: str, patient: DataFrame, symptom: DataFrame, out_dir: str) -> DataFrame:
    """Import a text file of patients' symptoms, and report every line with what is wrong with it.

    A line holds patient id, symptom id, start and end date, split by commas; nothing
    between commas is NULL.  ``bad_line`` marks lines without exactly four fields, whose
    values are all NULL and which no other rule judges.  ``bad_value`` marks ids that are
    not whole numbers and dates that are not real days; such values are NULL.  Accepted
    rows go to a new symptom table, the others with their line to a quarantine.
    """
    fields = F.when(F.size("fields") == len(PATIENT_SYMPTOM.columns), F.col("fields"))
    values, failures = [], []
    for at, field in enumerate(PATIENT_SYMPTOM.schema.fields):
        text = F.when(fields[at] != "", fields[at])
        value = (F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long")) if field.name.endswith("_id") else parse_date_text(text))
        values.append(value.alias(field.name))
        failures.append(F.when(text.isNotNull() & value.isNull(), F.lit(field.name)))
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"), F.split("value", ",", -1).alias("fields"))
    parsed = lines.select("line", fields.isNull().alias("bad_line"), *values, F.array_compact(F.array(*failures)).alias("cast_failures"))
    checked = validate(parsed, PATIENT_SYMPTOM, parents={"patient": patient, "clinical_symptom": symptom}, keep=["line", "bad_line"])
    violations = F.when(F.col("bad_line"), F.array(F.lit("bad_line"))).otherwise(F.col("violations"))
    return load_validated(checked.withColumn("violations", violations).drop("bad_line"), out_dir)


#: The order in which a whole database is loaded: every table after those it refers to.
LOAD_ORDER = ("patient", "examination", "medical_condition", "clinical_symptom", "bed", "address", "physician", "treatment",
              "patient_examination", "admission", "patient_symptom", "medical_history", "treatment_result", "patient_bed",
              "patient_address")


def load_hospital(spark: SparkSession, root: str, key: bytes | str | None, out_dir: str | None = None,
                  as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """Rebuild the hospital database from the files under ``root`` and run its four reports on it.

    Tables are loaded parents first, and references see accepted parent rows only.
    ``out_dir`` becomes a database folder that every job here can use as its root;
    in it each table's rejected rows lie beside the accepted ones, and condition
    statuses are encrypted with ``key``.  Returns the row counts of tables and reports.
    """
    key_column(spark, key)
    database, counts = _out(spark, out_dir, "hospital"), []
    for name in LOAD_ORDER:
        rows, target = read(spark, root, name), f"{database}/{name}"
        if name == "medical_history":
            loaded = load_medical_history(rows, read(spark, database, "medical_condition"), read(spark, database, "patient"), key, target)
        elif not TABLES[name].foreign_keys:
            loaded = load_validated(validate_parent(name, rows, as_of), target)
        elif name == "admission":
            loaded = load_validated(validate_admissions(rows, read(spark, database, "patient"), as_of), target)
        else:
            loaded = load_validated(validate_table(spark, name, rows, database), target)
        rejected = F.count(F.when(F.size("violations") > 0, 1))
        counts.append((name, *loaded.agg(F.count(F.lit(1)), rejected, F.count(F.lit(1)) - rejected).first()))
    for name, report in (("patient_distribution", reports.patient_distribution(spark, database, as_of)),
                         ("unoccupied_beds", beds.unoccupied_beds(spark, database)),
                         ("conditions_and_prognosis", reports.conditions_and_prognosis(spark, database, key)),
                         ("physician_treatment_effect", reports.physician_treatment_effect(spark, database))):
        counts.append((name, None, None, report.count()))
    return spark.createDataFrame(counts, "name string, input_rows long, rejected_rows long, output_rows long")
