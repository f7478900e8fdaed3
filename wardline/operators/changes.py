"""Table changes as new DataFrames: appends by name or position, keyed appends and updates from a source.

Parquet tables are not changed in place.  Each operator returns the new
table, and the caller writes it to a new folder, never over the folder it was
read from.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import TableSpec
from ..sources.tables import conform_schema
from .identity import assign_identity, next_identity
from .validation import mark_known_keys, mark_repeated_keys, violation_list


@dataclass(frozen=True)
class Appended:
    """``table`` with the new rows in it, and the ``rejected`` rows as they were given, with their violations."""

    table: DataFrame
    rejected: DataFrame


def append_named(table: DataFrame, rows: DataFrame, spec: TableSpec, identity: str | None = None,
                 order_by: Sequence[str] | None = None) -> Appended:
    """Append ``rows`` by column name, in any order; omitted columns become NULL.

    A row with a value that the declared type cannot hold is not appended but
    rejected as ``bad_value``.  With ``identity``, the new rows get keys above the
    table's highest key, in the order of ``order_by``, which may name columns that
    ``rows`` has besides the declared ones.
    """
    known = {c.lower() for c in spec.columns}
    given = rows.select(F.struct(*rows.columns).alias("_given"), *rows.columns)
    extra = [c for c in rows.columns if c.lower() not in known]
    checked = conform_schema(given, spec, keep=["_given", *extra])
    new = checked.filter(F.size("cast_failures") == 0)
    if identity:
        start = next_identity(table, identity)
        new = assign_identity(new, identity, list(order_by or [c for c in spec.columns if c != identity]), start)
    rejected = checked.filter(F.size("cast_failures") > 0).select("_given.*", F.array(F.lit("bad_value")).alias("violations"))
    return Appended(table.select(*spec.columns).unionByName(new.select(*spec.columns)), rejected)


def append_positional(spark: SparkSession, table: DataFrame, values: Sequence[tuple], spec: TableSpec,
                      identity: str | None = None) -> DataFrame:
    """Append rows given without column names, in declared column order (identity column left out).

    The values must have the declared types.  Identity keys follow the order of ``values``.
    """
    columns = [c for c in spec.columns if c != identity]
    schema = ", ".join(f"`{c}` {spec.schema[c].dataType.simpleString()}" for c in columns)
    rows = spark.createDataFrame([(*row, at) for at, row in enumerate(values)], f"{schema}, _position long")
    return append_named(table, rows, spec, identity, order_by=["_position"]).table


def append_with_keys(table: DataFrame, rows: DataFrame, spec: TableSpec) -> Appended:
    """Append rows that carry their own key values; later generated keys continue above the highest one.

    Rows whose key the table holds already, or that share a key, are rejected as
    ``primary_key``, those without a key as ``not_null``, and values that their
    column cannot take as ``bad_value``.
    """
    given = rows.select(F.struct(*rows.columns).alias("_given"), *rows.columns)
    checked = conform_schema(given, spec, keep=["_given"])
    marked = mark_known_keys(mark_repeated_keys(checked, spec.key, "_repeated"), spec.key, table, "_stored")
    readable, no_key = F.size("cast_failures") == 0, reduce(Column.__or__, [F.col(c).isNull() for c in spec.key])
    violations = violation_list({"bad_value": ~readable, "not_null": readable & no_key,
                                 "primary_key": F.col("_repeated") | F.col("_stored")})
    judged = marked.select("_given", *spec.columns, violations.alias("violations"))
    new = judged.filter(F.size("violations") == 0).select(*spec.columns)
    return Appended(table.select(*spec.columns).unionByName(new),
                    judged.filter(F.size("violations") > 0).select("_given.*", "violations"))


def update_from(target: DataFrame, source: DataFrame, on: Sequence[str], assignments: dict[str, Column | str],
                order_by: Sequence[str] | None = None) -> DataFrame:
    """Overwrite target columns from the matching source row; unmatched target rows are unchanged.

    Several source rows for one key are reduced to the one that is largest in
    ``order_by`` (an aggregate, so a hot key is combined map-side).  A matched
    NULL is written as NULL: matching, not the value, decides.
    """
    values = {name: (F.col(expr) if isinstance(expr, str) else expr) for name, expr in assignments.items()}
    ranked = source.select(*on, F.struct(*[F.col(c) for c in (order_by or [])],
                                         *[v.alias(f"_new_{n}") for n, v in values.items()]).alias("_row"))
    one = ranked.groupBy(*on).agg(F.max("_row").alias("_row")).withColumn("_matched", F.lit(True))
    joined = target.join(one, list(on), "left")
    replaced = {n: F.when(F.col("_matched"), F.col(f"_row._new_{n}")).otherwise(F.col(n)) for n in values}
    return joined.withColumns(replaced).select(*target.columns)
