"""Reading hospital tables under their declared schemas.

Tables are Parquet folders or files named after the table under one root.  The
declared schema is always given to the reader, so nothing is inferred and the
scan reads only the columns a query keeps (Catalyst prunes the rest).

Instead of a folder, a root can name a database of the session's catalog, such as one
whose tables are stored by patient (``plans.keys.recreate_by_patient``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.crypto import decrypt_columns
from ..model import MEDICAL_HISTORY, PATIENT, TABLES, TableSpec

#: The folders of a validated load.
ACCEPTED, QUARANTINED = "load_status=accepted", "load_status=quarantined"


def _on_file_system(spark: SparkSession, path: str):
    """Spark's own file system for ``path`` and the path on it, so that any store Spark reads can be asked."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    system, hadoop_path = _on_file_system(spark, path)
    return system.exists(hadoop_path)


def find_table(spark: SparkSession, root: str, name: str) -> str | None:
    """Where table ``name`` lies under ``root``, or None.

    It is ``<root>/<name>.parquet``, the accepted rows of a validated load into
    ``<root>/<name>``, or ``<root>/<name>`` itself.  A folder that holds rejected
    rows is never taken for a table.
    """
    base = f"{root.rstrip('/')}/{name}"
    for place in (f"{base}.parquet", f"{base}/{ACCEPTED}"):
        if path_exists(spark, place):
            return place
    return base if path_exists(spark, base) and not path_exists(spark, f"{base}/{QUARANTINED}") else None


def table_path(spark: SparkSession, root: str, name: str) -> str:
    path = find_table(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no table {name} under {root}")
    return path


def scan_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """All rows of one table, read with its declared schema.

    A patient table that was loaded here holds birth dates as dates; they are
    given as text again, as in the import file.  Condition statuses that are
    stored encrypted are NULL here; ``read_histories`` decrypts them.
    """
    if spec in (PATIENT, MEDICAL_HISTORY):
        return as_declared(spark.read.parquet(path), spec)
    return spark.read.schema(spec.schema).parquet(path)


def as_declared(stored: DataFrame, spec: TableSpec) -> DataFrame:
    """The columns of a stored table with their declared types; encrypted ones are NULL."""
    return stored.select(*((F.lit(None) if stored.schema[f.name].dataType == T.BinaryType() else F.col(f.name)).cast(f.dataType).alias(f.name)
                           if stored.schema[f.name].dataType != f.dataType else F.col(f.name) for f in spec.schema.fields))


def read_histories(spark: SparkSession, root: str, key: bytes | str | None = None) -> DataFrame:
    """Medical histories with their condition status as plain text.

    If it is stored encrypted, ``key`` must be given; another key than that of a row gives NULL.
    """
    stored = stored_table(spark, root, "medical_history")
    if stored.schema["current_condition"].dataType != T.BinaryType():
        return as_declared(stored, MEDICAL_HISTORY)
    return decrypt_columns(stored, ["current_condition"], key).select(*MEDICAL_HISTORY.columns)


def is_database(spark: SparkSession, root: str) -> bool:
    return "/" not in root and spark.catalog.databaseExists(root)


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table with the types that it is stored with."""
    return spark.table(f"`{root}`.`{name}`") if is_database(spark, root) else spark.read.parquet(table_path(spark, root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    if is_database(spark, root):
        return as_declared(stored_table(spark, root, name), TABLES[name])
    return scan_table(spark, table_path(spark, root, name), TABLES[name])


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def conform_schema(df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Cast and order input columns to a declared table; names match case-insensitively.

    Missing columns become NULL; a value that cannot be cast becomes NULL too
    (``try_cast``), and ``cast_failures`` lists the columns where that happened.
    Columns named in ``keep`` stay as they are.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols, failures = [], []
    for field in spec.schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        raw = F.col(f"`{source}`")
        if df.schema[source].dataType == field.dataType:
            cols.append(raw.alias(field.name))
            continue
        casted = raw.try_cast(field.dataType)
        cols.append(casted.alias(field.name))
        failures.append(F.when(raw.isNotNull() & casted.isNull(), F.lit(field.name)))
    failed = F.array_compact(F.array(*failures)) if failures else F.array().cast("array<string>")
    return df.select(*keep, *cols, failed.alias("cast_failures"))


def read_lines(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The lines of a text file: ``line`` as it is, ``bad_line`` and the values of ``columns`` as text.

    Values are split by commas.  In double quotes, commas are data and quotes are
    doubled.  Nothing between commas is NULL, ``""`` an empty text.  A line that has
    not exactly one value per column is bad, and all its values are NULL.  So is
    each part of a text with a line break, which this format cannot hold.
    """
    names = [f"_{at}" for at in range(len(columns))]
    options = {"columnNameOfCorruptRecord": "_corrupt", "nullValue": "\x01", "escape": '"'}  # no text holds the control character
    schema = ", ".join(f"{name} string" for name in [*names, "_corrupt"])
    parsed = (spark.read.option("lineSep", "\n").text(path)
              .select(F.regexp_replace("value", "\r$", "").alias("line"))
              .withColumn("_values", F.from_csv("line", schema, options))
              .withColumn("bad_line", (F.col("line") == "") & F.lit(len(columns) > 1) | F.col("_values._corrupt").isNotNull()))
    return parsed.select("line", "bad_line", *(F.when(~F.col("bad_line"), F.col(f"_values.{name}")).alias(column)
                                               for name, column in zip(names, columns, strict=True)))


def import_file(spark: SparkSession, path: str, spec: TableSpec, fmt: str = "parquet") -> DataFrame:
    """Bulk import of one file under the declared schema.

    Parquet is read with the declared schema directly.  CSV lines are read under
    the names of their header, which each file of a folder repeats (see
    ``read_lines``), and conformed.  They keep their text in ``line``; ``bad_line``
    marks malformed ones, and ``cast_failures`` lists values that their column
    cannot take.  Validation turns both into violations.
    """
    if fmt == "parquet":
        return scan_table(spark, path, spec)
    if fmt == "csv":
        header = spark.read.option("header", "true").option("escape", '"').csv(path).columns
        first = spark.read.option("lineSep", "\n").text(path).first()
        text = read_lines(spark, path, header)
        if first:
            text = text.filter(F.col("line") != first.value.removesuffix("\r"))
        return conform_schema(text, spec, keep=["line", "bad_line"])
    raise ValueError(f"unsupported import format: {fmt}")


def key_filters(keys: Sequence[str]) -> dict[str, str]:
    """Parquet options that store a Bloom filter of each key column, so that a look-up of a few keys skips most of a table."""
    return {f"parquet.bloom.filter.enabled#{key}": "true" for key in keys} | {"parquet.bloom.filter.adaptive.enabled": "true"}


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of new files, under its declared schema.

    A table stored as a single file is watched through a one-file glob, since
    the file source otherwise expects a folder.
    """
    path = table_path(spark, root, name)
    system, hadoop_path = _on_file_system(spark, path)
    if system.getFileStatus(hadoop_path).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(TABLES[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
