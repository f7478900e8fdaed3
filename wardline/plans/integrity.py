"""Integrity audits across all hospital tables: orphans, repeated keys, over-wide text and list rules.

Each audit reads every table once.  Rules on one table are evaluated together
in one projection and the failures exploded into rows, instead of one scan per
column; references to one parent are gathered into one anti join against that
parent's distinct keys.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import outside_list, text_length, too_long
from ..model import TABLES
from .common import read
from .loads import zip_length_rule

# Child column -> parent column references checked by orphan_rows.
REFERENCES = (
    ("patient_address", "patient_id", "patient", "patient_id"),
    ("admission", "patient_id", "patient", "patient_id"),
    ("patient_bed", "patient_id", "patient", "patient_id"),
    ("treatment_result", "patient_id", "patient", "patient_id"),
    ("medical_history", "patient_id", "patient", "patient_id"),
    ("patient_address", "address_id", "address", "address_id"),
    ("patient_bed", "bed_id", "bed", "bed_id"),
    ("treatment_result", "physician_id", "physician", "physician_id"),
    ("treatment_result", "treatment_id", "treatment", "treatment_id"),
    ("medical_history", "medical_condition_id", "medical_condition", "medical_condition_id"),
)


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct child value of a reference that matches no parent row, with how many rows hold it."""
    by_parent: dict[tuple[str, str], list[DataFrame]] = defaultdict(list)
    for child, column, parent, parent_column in REFERENCES:
        counts = (read(spark, root, child).filter(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                          F.lit(parent).alias("parent_table"), "key_value", "rows"))
        by_parent[(parent, parent_column)].append(counts)
    parts = []
    for (parent, parent_column), children in by_parent.items():
        keys = read(spark, root, parent).select(F.col(parent_column).alias("key_value")).distinct()
        union = children[0]
        for other in children[1:]:
            union = union.unionByName(other)
        parts.append(union.join(keys, "key_value", "left_anti"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("child_table", "child_column", "parent_table", "key_value", "rows")


ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, {col} AS key_value, "
    f"count(*) AS rows FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) "
    f"GROUP BY {col}"
    for c, col, p, pc in REFERENCES)

# Tables and primary keys checked by duplicate_keys.
KEYED_TABLES = ("patient", "address", "admission", "bed", "patient_bed", "physician", "treatment",
                "treatment_result", "medical_condition", "patient_address", "medical_history")


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every primary-key value (single or composite, no part NULL) held by two or more rows of its table."""
    parts = []
    for name in KEYED_TABLES:
        key = TABLES[name].key
        df = read(spark, root, name)
        present = F.lit(True)
        for c in key:
            present = present & F.col(c).isNotNull()
        second = F.col(key[1]) if len(key) > 1 else F.lit(None).cast("long")
        parts.append(df.filter(present)
                     .groupBy(F.col(key[0]).alias("key_1"), second.alias("key_2"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .filter(F.col("rows") > 1)
                     .select(F.lit(name).alias("table_name"), "key_1", "key_2", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _duplicate_sql(name: str) -> str:
    key = TABLES[name].key
    k2 = key[1] if len(key) > 1 else "CAST(NULL AS BIGINT)"
    nn = " AND ".join(f"{k} IS NOT NULL" for k in key)
    group = ", ".join(key)
    return (f"SELECT '{name}' AS table_name, {key[0]} AS key_1, {k2} AS key_2, count(*) AS rows FROM {name} "
            f"WHERE {nn} GROUP BY {group} HAVING count(*) > 1")


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(_duplicate_sql(n) for n in KEYED_TABLES)

# Tables whose text columns have declared widths.
WIDTH_TABLES = ("patient", "address", "admission", "physician", "treatment", "treatment_result",
                "medical_condition")


def column_width_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every text value longer than its column's declared width (trailing spaces not counted)."""
    parts = []
    for name in WIDTH_TABLES:
        widths = TABLES[name].widths
        df = read(spark, root, name).select(*widths)
        found = F.array_compact(F.array(*[
            F.when(too_long(c, w), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                                            text_length(c).alias("length"), F.lit(w).alias("width")))
            for c, w in widths.items()]))
        parts.append(df.select(F.explode(found).alias("v"))
                     .select(F.lit(name).alias("table_name"), "v.column_name", "v.value", "v.length", "v.width"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COLUMN_WIDTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(length(rtrim({c})) AS INTEGER) AS length, "
    f"{w} AS width FROM {t} WHERE length(rtrim({c})) > {w}"
    for t in WIDTH_TABLES for c, w in TABLES[t].widths.items())

# Fixed-list rules checked by domain_violations, as (table, rule) pairs; zip length is added separately.
DOMAIN_TABLES = ("patient", "admission", "treatment_result", "medical_history")


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every value breaking a fixed-list rule or the zip-length rule, with the rule's name and the row's keys."""
    parts = []
    for name in DOMAIN_TABLES:
        spec = TABLES[name]
        key_1 = F.col(spec.columns[0])
        key_2 = F.col("patient_id") if name == "medical_history" else F.lit(None).cast("long")
        found = F.array_compact(F.array(*[
            F.when(outside_list(r.column, r.allowed), F.struct(F.lit(r.rule).alias("rule"),
                                                               F.col(r.column).alias("value")))
            for r in spec.list_rules]))
        parts.append(read(spark, root, name)
                     .select(key_1.alias("key_1"), key_2.alias("key_2"), F.explode(found).alias("v"))
                     .select("v.rule", F.lit(name).alias("table_name"), "key_1", "key_2", "v.value"))
    address = read(spark, root, "address")
    parts.append(address.filter(zip_length_rule(F.col("zip_code")))
                 .select(F.lit("chk_length").alias("rule"), F.lit("address").alias("table_name"),
                         F.col("address_id").alias("key_1"), F.lit(None).cast("long").alias("key_2"),
                         F.col("zip_code").cast("string").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _domain_sql(rule: str, table: str, key_1: str, key_2: str, column: str, allowed: tuple[str, ...]) -> str:
    listed = ", ".join("'" + v.lower() + "'" for v in allowed)
    return (f"SELECT '{rule}' AS rule, '{table}' AS table_name, {key_1} AS key_1, {key_2} AS key_2, "
            f"{column} AS value FROM {table} WHERE {column} IS NOT NULL AND lower(rtrim({column})) NOT IN ({listed})")


DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [_domain_sql(r.rule, t, TABLES[t].columns[0], "patient_id" if t == "medical_history" else "CAST(NULL AS BIGINT)",
                 r.column, r.allowed) for t in DOMAIN_TABLES for r in TABLES[t].list_rules]
    + ["SELECT 'chk_length' AS rule, 'address' AS table_name, address_id AS key_1, CAST(NULL AS BIGINT) AS key_2, "
       "CAST(zip_code AS VARCHAR) AS value FROM address WHERE zip_code IS NOT NULL AND length(CAST(zip_code AS VARCHAR)) <> 5"])
