"""Reloading the tables that others refer to, and what their children lose by it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import REPORT_CLOCK
from ..model import TABLES
from ..operators.validation import load_validated, rows_with_keys
from ..session import work_dir
from . import loads
from .common import read

PARENTS = ("patient", "examination", "medical_condition", "clinical_symptom", "bed", "address", "physician", "treatment")


def vanished_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The keys of ``before`` that ``after`` no longer holds, each once."""
    return before.select(key).dropna().distinct().join(after.select(key), key, "left_anti")


def reload_parents(spark: SparkSession, root: str, out_dir: str | None = None, as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """Reload every parent table with its valid rows only, and report the child rows that lose their parent.

    Returns one row per reference and vanished key that a child names, with the
    number of such child rows.  The check is incremental: of the children, it reads
    only rows of vanished keys, and references that were broken before don't count.
    Each parent's accepted and rejected rows lie in ``out_dir`` under its name.
    """
    out_dir, gone = out_dir or work_dir(spark, "reload_parents"), {}
    for name in PARENTS:
        rows, key = read(spark, root, name), TABLES[name].key[0]
        loaded = load_validated(loads.validate_parent(name, rows, as_of), f"{out_dir}/{name}")
        gone[name] = vanished_keys(rows, loaded.filter(F.size("violations") == 0), key)
        gone[name].write.parquet(f"{out_dir}/vanished_keys/{name}")
        gone[name] = spark.read.schema(gone[name].schema).parquet(f"{out_dir}/vanished_keys/{name}")
    lost = []
    for child, spec in TABLES.items():
        for reference in spec.foreign_keys:
            keys = gone[reference.parent].toDF(reference.column)
            orphans = rows_with_keys(read(spark, root, child).select(reference.column), keys)
            lost.append(orphans.groupBy(F.col(reference.column).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
                        .select(F.lit(child).alias("child_table"), F.lit(reference.parent).alias("parent_table"), "key_value", "rows"))
    return reduce(DataFrame.unionByName, lost)


_ACCEPTED_SQL = dict(zip(PARENTS, (loads.IMPORT_PATIENTS_SQL, loads.LOAD_EXAMINATIONS_SQL, loads.LOAD_MEDICAL_CONDITIONS_SQL,
                                   loads.LOAD_CLINICAL_SYMPTOMS_SQL, loads.LOAD_BEDS_SQL, loads.LOAD_ADDRESSES_SQL,
                                   loads.LOAD_PHYSICIANS_SQL, loads.LOAD_TREATMENTS_SQL), strict=True))
RELOAD_PARENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{r.parent}' AS parent_table, {r.column} AS key_value, count(*) AS rows FROM {child} "
    f"WHERE {r.column} IN (SELECT {r.parent_column} FROM {r.parent}) AND {r.column} NOT IN "
    f"(SELECT {r.parent_column} FROM ({_ACCEPTED_SQL[r.parent]}) WHERE len(violations) = 0) GROUP BY {r.column}"
    for child, spec in TABLES.items() for r in spec.foreign_keys)
