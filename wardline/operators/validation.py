"""Row validation against a table's declared rules, and validated loading.

Parquet tables do not enforce keys or CHECK rules, so rules are evaluated as a
job: every rule becomes a boolean column, and ``violations`` collects the names
of the rules a row breaks (sorted, distinct; empty means accepted).  A rule
fails only when its condition is definitely broken: a NULL value passes every
rule except ``not_null``.

Key and reference rules need other rows:

* ``primary_key``: keys held by more than one row are found with an aggregate
  and marked with a left join against that distinct key set.
* ``fk_*``: the child's values minus the parent's keys give the missing values,
  and only that (usually small) set is joined back.
  Both work on key columns alone, in parts of about ``KEYS_A_TASK`` keys: compressed
  files hold so many keys that a task's memory would otherwise grow with the table.
  Both sets are stored before they are joined (``stored_keys``), so the rows
  themselves are neither shuffled nor sorted unless a set is very large.
  A batch for a table that holds rows already is also compared with these: only
  their keys are read, and for a small batch only the parts of the table that
  may hold one of its keys.
* ``bad_value``: rows from a text import whose ``cast_failures`` name a column that
  could not be read; the column is NULL.
* ``bad_line``: malformed lines of a text import.  No other rule judges them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import outside_list, too_long
from ..model import TableSpec
from ..session import work_dir
from ..sources.tables import ACCEPTED, QUARANTINED, path_exists


def violation_list(flags: dict[str, Column]) -> Column:
    """The sorted names of the rules whose flag is true."""
    named = [F.when(F.coalesce(flag, F.lit(False)), F.lit(name)) for name, flag in flags.items()]
    if not named:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*named))))


def mark_repeated_keys(df: DataFrame, key_cols: Sequence[str], flag: str) -> DataFrame:
    """Add ``flag``: true when the row's key (no part NULL) is held by more than one row."""
    present = F.lit(True)
    for c in key_cols:
        present = present & F.col(c).isNotNull()
    keys = df.filter(present).select(*key_cols).repartition(key_parts(df.sparkSession, df.count()), *key_cols)
    repeated = keys.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(*key_cols)
    return (df.join(stored_keys(repeated).withColumn(flag, F.lit(True)), list(key_cols), "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


# Largest key set that is broadcast (about 16 MB of long keys).
BROADCAST_KEY_LIMIT = 2_000_000
#: So many keys, on average, are compared by one task.
KEYS_A_TASK = 500_000


def key_parts(spark: SparkSession, keys: int) -> int:
    """Into how many parts ``keys`` keys are split, so that the memory of a task does not grow with their number."""
    return max(spark.sparkContext.defaultParallelism, -(-keys // KEYS_A_TASK))


def stored_keys(keys: DataFrame) -> DataFrame:
    """``keys`` written to a work folder and read back, to be broadcast if they are few.

    How many keys an aggregate or an anti join leaves is known only once it has run.
    Joined directly, even an empty set makes every task sort its share of the whole rows.
    """
    path = work_dir(keys.sparkSession, "keys")
    keys.write.parquet(path)
    stored = keys.sparkSession.read.schema(keys.schema).parquet(path)
    return F.broadcast(stored) if stored.count() <= BROADCAST_KEY_LIMIT else stored


#: Up to so many keys are looked up one by one; the Bloom filters of a stored table then rule out most of it.
LOOKED_UP_KEYS = 200


def rows_with_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``stored`` whose key is in ``keys``, a table of key columns only."""
    found, key_cols = stored, keys.columns
    few = keys.limit(LOOKED_UP_KEYS + 1).collect()
    if len(few) <= LOOKED_UP_KEYS:
        for c in key_cols:
            values = sorted({row[c] for row in few})
            # Lists of up to ten values reach the filters; longer ones only as a range.
            lists = [F.col(c).isin(values[at:at + 10]) for at in range(0, len(values), 10)]
            found = found.filter(reduce(Column.__or__, lists, F.lit(False)))
    return found.join(keys, key_cols, "left_semi")


def known_keys(df: DataFrame, key_cols: Sequence[str], stored: DataFrame) -> DataFrame:
    """The distinct keys of ``df``, no part of them NULL, that ``stored`` holds too."""
    return rows_with_keys(stored.select(*key_cols), df.select(*key_cols).dropna().distinct()).distinct()


def mark_known_keys(df: DataFrame, key_cols: Sequence[str], stored: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: true when ``stored`` holds a row with the row's key (no part NULL)."""
    known = stored_keys(known_keys(df, key_cols, stored)).withColumn(flag, F.lit(True))
    return df.join(known, list(key_cols), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def small_enough_to_broadcast(parent: DataFrame, column: str, limit: int = BROADCAST_KEY_LIMIT) -> bool:
    """Count the parent's distinct keys (one aggregate job) and say whether they fit the broadcast bound."""
    return parent.select(column).distinct().limit(limit + 1).count() <= limit


def mark_missing_parent(df: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str,
                        broadcast: bool = False) -> DataFrame:
    """Add ``flag``: true when ``column`` is not NULL and matches no ``parent_column`` value of ``parent``.

    The child's values minus the parent's keys give the missing values, usually
    few, and only that set is joined back to the child rows (see ``stored_keys``),
    so the wide child rows are not shuffled.  Values are looked up in place when the
    parent is small, so one that most rows share (a busy physician) does not matter.

    ``broadcast`` instead ships the parent's distinct keys to every task;
    callers set it only after counting those keys (``small_enough_to_broadcast``),
    for plans where adaptive execution is not available (streaming micro-batches).
    """
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull())
    if broadcast:
        known = F.broadcast(keys.distinct().withColumn(flag, F.lit(False)))
        return (df.join(known, column, "left")
                .withColumn(flag, F.col(column).isNotNull() & F.col(flag).isNull()))
    values, n_keys = df.select(column).filter(F.col(column).isNotNull()), parent.count()
    if n_keys <= BROADCAST_KEY_LIMIT:
        missing = values.join(F.broadcast(keys), column, "left_anti").distinct()
    else:
        parts = key_parts(df.sparkSession, df.count() + n_keys)
        missing = values.repartition(parts, column).distinct().join(keys.repartition(parts, column), column, "left_anti")
    return (df.join(stored_keys(missing).withColumn(flag, F.lit(True)), column, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def validate(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame] | None = None,
             extra: dict[str, Column] | None = None, check_keys: bool = True,
             broadcast_parents: frozenset[str] = frozenset(), keep: Sequence[str] = (),
             stored: DataFrame | None = None) -> DataFrame:
    """The rows of ``df`` with their columns in declared order plus ``violations``.

    ``parents`` maps a parent table name to its rows; a reference whose parent is
    not given is not checked.  ``extra`` adds rule columns computed by the caller
    (they may refer to columns of ``df``).  ``check_keys=False`` leaves out the
    ``primary_key`` rule, for callers that judge keys across batches themselves.
    ``broadcast_parents`` names parents whose key sets were checked to be small.
    ``keep`` names further columns of ``df`` to put before the declared ones.
    ``stored`` is the table that the rows are meant for: its keys count as taken.
    """
    parents = parents or {}
    out = df
    flags: dict[str, Column] = {}
    required = F.lit(False)
    for c in spec.required:
        required = required | F.col(c).isNull()
    flags["not_null"] = required
    if check_keys:
        out = mark_repeated_keys(out, spec.key, "_pk")
        flags["primary_key"] = F.col("_pk")
        if stored is not None:
            out = mark_known_keys(out, spec.key, stored, "_stored")
            flags["primary_key"] |= F.col("_stored")
    for i, fk in enumerate(spec.foreign_keys):
        if fk.parent in parents:
            name = f"_fk{i}"
            out = mark_missing_parent(out, fk.column, parents[fk.parent], fk.parent_column, name,
                                      broadcast=fk.parent in broadcast_parents)
            flags[fk.rule] = F.col(name) if fk.rule not in flags else flags[fk.rule] | F.col(name)
    width = F.lit(False)
    for c, w in spec.widths.items():
        width = width | too_long(c, w)
    if spec.widths:
        flags["max_length"] = width
    for rule in spec.list_rules:
        flags[rule.rule] = outside_list(rule.column, rule.allowed)
    if "cast_failures" in df.columns:
        flags["bad_value"] = F.size("cast_failures") > 0
    flags.update(extra or {})
    violations = violation_list(flags)
    if "bad_line" in df.columns:
        violations = F.when(F.col("bad_line"), F.array(F.lit("bad_line"))).otherwise(violations)
    return out.select(*keep, *spec.columns, violations.alias("violations"))


OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let each task of a partitioned write keep ``most`` files open, instead of sorting its rows by partition first."""
    before = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, str(most))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)


def write_validated(validated: DataFrame, out_dir: str, mode: str = "quarantine") -> dict[str, str]:
    """Write accepted rows to ``<out_dir>/table`` and rejected rows to ``<out_dir>/quarantine``.

    ``mode="quarantine"`` writes both in a single pass, partitioned by a status
    column, so the two sinks come from one evaluation of the rules and together
    equal the input.  Both folders exist afterwards, even without rows, so that a
    table whose rows are all rejected reads as empty.  ``mode="all_or_nothing"`` first counts rejected rows and
    writes the table only when there are none; the rejected rows still go to the
    quarantine.  Returns the paths written.
    """
    status = F.when(F.size("violations") == 0, F.lit("accepted")).otherwise(F.lit("quarantined"))
    staged = validated.withColumn("load_status", status)
    if mode == "quarantine":
        paths = {"table": f"{out_dir}/{ACCEPTED}", "quarantine": f"{out_dir}/{QUARANTINED}"}
        with open_files(validated.sparkSession, len(paths)):
            staged.write.mode("errorifexists").partitionBy("load_status").parquet(out_dir)
        for path in paths.values():
            if not path_exists(validated.sparkSession, path):
                validated.sparkSession.createDataFrame([], validated.schema).write.parquet(path)
        return paths
    if mode == "all_or_nothing":
        rejected = validated.filter(F.size("violations") > 0)
        paths = {"quarantine": f"{out_dir}/quarantine"}
        rejected.write.mode("errorifexists").parquet(paths["quarantine"])
        written = validated.sparkSession.read.parquet(paths["quarantine"])
        if written.limit(1).count() == 0:
            paths["table"] = f"{out_dir}/table"
            validated.drop("violations").write.mode("errorifexists").parquet(paths["table"])
        return paths
    raise ValueError(f"unknown load mode: {mode}")


def read_validated(validated: DataFrame, out_dir: str) -> DataFrame:
    """Accepted and quarantined rows written by ``write_validated`` in quarantine mode, as one table."""
    schema = T.StructType([*validated.schema.fields, T.StructField("load_status", T.StringType())])
    return validated.sparkSession.read.schema(schema).parquet(out_dir).select(*validated.columns)


def load_validated(validated: DataFrame, out_dir: str) -> DataFrame:
    """Write ``validated`` in quarantine mode and return what was written, accepted and quarantined rows together."""
    write_validated(validated, out_dir, mode="quarantine")
    return read_validated(validated, out_dir)
