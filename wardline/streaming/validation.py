"""Validated loading of tables that arrive as a stream: admissions and courses of treatment.

Row rules (references, widths, value lists, the admission age rule) are
judged per micro-batch against the reference tables read as fixed tables.
Parent key sets whose size was checked up front are broadcast, so a hot
child key (one physician with a tenth of all courses) is looked up inside each
task instead of being gathered into one shuffle partition.

The primary-key rule spans batches: a key seen again in a later batch makes
every row holding it fail, including rows already accepted.  Two streaming
queries read the same source:

* the row query judges every other rule and stages each batch's rows with their
  violations;
* the key query is a streaming count per key (``groupBy(key).count()`` in
  update mode), whose running totals live in the state store; each batch it
  writes the keys whose total passed one, as retractions.

When both have caught up, the staged batches are published to the accepted and the
quarantine table: new batches, and earlier ones that hold a key repeated since.  A row
whose key was repeated goes to the quarantine with ``primary_key`` added, so the
accepted table never keeps one.  All writes go to batch-id folders, so repeating one
after a failure is harmless, and each query's checkpoint makes a restart continue
without losing or repeating rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import REPORT_CLOCK
from ..model import ADMISSION, TREATMENT_RESULT, TableSpec
from ..operators.validation import small_enough_to_broadcast
from ..plans.loads import validate_admissions, validate_treatment_results
from ..session import work_dir
from ..sources.tables import read_table, stream_table
from .sinks import read_sink, run_to_end, write_batch


def _validated_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([*spec.schema.fields, T.StructField("violations", T.ArrayType(T.StringType()))])


def _add_rule(violations: str, hit: str, rule: str) -> F.Column:
    added = F.when(F.col(hit), F.array_union(F.col(violations), F.array(F.lit(rule)))).otherwise(F.col(violations))
    return F.array_sort(added)


def stream_validated_load(spark: SparkSession, stream: DataFrame, spec: TableSpec,
                          check_rows: Callable[[DataFrame], DataFrame], out_dir: str) -> DataFrame:
    """Validate ``stream`` into an accepted and a quarantine table; return the rows of both."""
    key: Sequence[str] = spec.key

    def rows_sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(check_rows(batch), f"{out_dir}/staged", batch_id)

    def keys_sink(counts: DataFrame, batch_id: int) -> None:
        write_batch(counts.filter(F.col("rows") > 1).select(*key), f"{out_dir}/retractions", batch_id)

    present = F.lit(True)
    for c in key:
        present = present & F.col(c).isNotNull()
    counts = stream.filter(present).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    keys_query = (counts.writeStream.outputMode("update").foreachBatch(keys_sink)
                  .option("checkpointLocation", f"{out_dir}/checkpoint-keys").trigger(availableNow=True).start())
    run_to_end(stream.writeStream.foreachBatch(rows_sink), f"{out_dir}/checkpoint-rows")
    keys_query.awaitTermination()
    publish(spark, spec, out_dir)
    return read_validated_stream(spark, spec, out_dir)


PUBLISHED = T.StructType([T.StructField("rows_through", T.LongType()), T.StructField("keys_through", T.LongType())])


def publish(spark: SparkSession, spec: TableSpec, out_dir: str) -> None:
    """Write the staged batches that are new, or hold a key repeated since the last time, to the final tables."""
    schema, key = _validated_schema(spec), list(spec.key)
    done = read_sink(spark, f"{out_dir}/published", PUBLISHED, keep_batch=True).orderBy(F.desc("batch_id")).first()
    number, rows_done, keys_done = (done["batch_id"], done["rows_through"], done["keys_through"]) if done else (-1, -1, -1)
    staged = read_sink(spark, f"{out_dir}/staged", schema, keep_batch=True)
    repeated = read_sink(spark, f"{out_dir}/retractions", T.StructType([spec.schema[c] for c in key]), keep_batch=True)
    since = repeated.filter(F.col("batch_id") > keys_done).select(*key).distinct()
    stale = (staged.filter(F.col("batch_id") > rows_done).select("batch_id")
             .unionByName(staged.filter(F.col("batch_id") <= rows_done).join(since, key, "left_semi").select("batch_id")).distinct())
    all_repeated = repeated.select(*key).distinct().withColumn("_repeated", F.lit(True))
    final = (staged.join(F.broadcast(stale), "batch_id").join(all_repeated, key, "left")  # one small row per micro-batch
             .withColumn("_repeated", F.coalesce(F.col("_repeated"), F.lit(False)))
             .withColumn("violations", _add_rule("violations", "_repeated", "primary_key")).select(*schema.names, "batch_id").persist())
    for table, rows in (("accepted", final.filter(F.size("violations") == 0)), ("quarantine", final.filter(F.size("violations") > 0))):
        rewrite_batches(rows, f"{out_dir}/{table}", stale)
    final.unpersist()
    through = [df.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0] for df in (staged, repeated)]
    write_batch(spark.createDataFrame([tuple(through)], PUBLISHED), f"{out_dir}/published", number + 1)


def rewrite_batches(rows: DataFrame, path: str, batches: DataFrame) -> None:
    """Replace the rows of all ``batches`` in the sink at ``path`` in one job; a batch without rows becomes empty."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
    for row in batches.join(rows.select("batch_id").distinct(), "batch_id", "left_anti").collect():
        write_batch(rows.drop("batch_id").limit(0), path, row.batch_id)


def read_validated_stream(spark: SparkSession, spec: TableSpec, out_dir: str) -> DataFrame:
    """Every published row, accepted or not, with its violations."""
    schema = _validated_schema(spec)
    return read_sink(spark, f"{out_dir}/accepted", schema).unionByName(read_sink(spark, f"{out_dir}/quarantine", schema))


def _checked_parents(parents: dict[str, tuple[DataFrame, str]]) -> frozenset[str]:
    return frozenset(name for name, (df, column) in parents.items() if small_enough_to_broadcast(df, column))


def stream_admission_validation(spark: SparkSession, root: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None,
                                as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """Admissions validated as they stream in, with the age rule looked up in the patient table."""
    out_dir = out_dir or work_dir(spark, "stream_admission_validation")
    patient = read_table(spark, root, "patient")
    small = _checked_parents({"patient": (patient, "patient_id")})
    stream = stream_table(spark, root, "admission", max_files_per_trigger)

    def check(batch: DataFrame) -> DataFrame:
        return validate_admissions(batch, patient, as_of, check_keys=False, broadcast_parents=small)

    return stream_validated_load(spark, stream, ADMISSION, check, out_dir)


def stream_treatment_result_validation(spark: SparkSession, root: str, out_dir: str | None = None,
                                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Courses of treatment validated as they stream in: keys, the three references and the result rule."""
    out_dir = out_dir or work_dir(spark, "stream_treatment_result_validation")
    physician = read_table(spark, root, "physician")
    treatment = read_table(spark, root, "treatment")
    patient = read_table(spark, root, "patient")
    small = _checked_parents({"physician": (physician, "physician_id"), "treatment": (treatment, "treatment_id"),
                              "patient": (patient, "patient_id")})
    stream = stream_table(spark, root, "treatment_result", max_files_per_trigger)

    def check(batch: DataFrame) -> DataFrame:
        return validate_treatment_results(batch, physician, treatment, patient, check_keys=False,
                                          broadcast_parents=small)

    return stream_validated_load(spark, stream, TREATMENT_RESULT, check, out_dir)
