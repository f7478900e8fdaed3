"""Physicians who were added more than once, merged so that all courses by one person count together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import matches_any
from ..model import PHYSICIAN, TREATMENT_RESULT
from ..session import work_dir
from .common import read


def same_person(physician: DataFrame) -> DataFrame:
    """``physician_id`` and ``kept_id``, the smallest id of the same person.

    Rows are one person if their names and specialty are equal, ignoring case and
    spaces at either end.  Without a last name a row is a person of its own.
    """
    person = [F.lower(F.trim(c)).alias(f"_{c}") for c in PHYSICIAN.columns if c != "physician_id"]
    named = F.coalesce(F.trim("physician_last_name") != "", F.lit(False))
    rows = physician.select("physician_id", *person, F.when(~named, F.col("physician_id")).alias("_own"))
    keys = [c for c in rows.columns if c != "physician_id"]
    people = rows.groupBy(*keys).agg(F.min("physician_id").alias("kept_id"), F.collect_set("physician_id").alias("ids"))
    return people.select(F.explode("ids").alias("physician_id"), "kept_id")


def merge_physicians(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per person: the kept id, the ids merged into it, and the courses under any of them.

    Writes the physician table with one row per person, and the courses of
    treatment with the kept ids.  Courses of unknown physicians keep their id.
    """
    out_dir = out_dir or work_dir(spark, "merge_physicians")
    physician, courses = read(spark, root, "physician"), read(spark, root, "treatment_result")
    same_person(physician).write.parquet(f"{out_dir}/same_person")
    people = spark.read.parquet(f"{out_dir}/same_person")
    merged = people.filter("physician_id <> kept_id")
    physician.join(merged, "physician_id", "left_anti").select(*PHYSICIAN.columns).write.parquet(f"{out_dir}/physician")
    (courses.join(merged, "physician_id", "left").withColumn("physician_id", F.coalesce("kept_id", "physician_id"))
     .select(*TREATMENT_RESULT.columns).write.parquet(f"{out_dir}/treatment_result"))
    counts = (courses.groupBy("physician_id")
              .agg(F.count(F.lit(1)).alias("courses"), F.count_if(matches_any("result", ["Effective"])).alias("effective"),
                   F.count_if(matches_any("result", ["Ineffective"])).alias("ineffective")))
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("courses", "effective", "ineffective")]
    others = F.array_sort(F.collect_set(F.when(F.col("physician_id") != F.col("kept_id"), F.col("physician_id"))))
    return (people.join(counts, "physician_id", "left").groupBy("kept_id").agg(others.alias("merged_ids"), *totals)
            .withColumnRenamed("kept_id", "physician_id"))


MERGE_PHYSICIANS_SQL = """
WITH people AS (SELECT physician_id, min(physician_id) OVER (PARTITION BY lower(trim(physician_first_name)), lower(trim(physician_last_name)),
                  lower(trim(specialty)), CASE WHEN coalesce(trim(physician_last_name), '') = '' THEN physician_id END) AS kept FROM physician),
counts AS (SELECT kept, count(*) AS courses, count(*) FILTER (WHERE lower(rtrim(result)) = 'effective') AS effective,
                  count(*) FILTER (WHERE lower(rtrim(result)) = 'ineffective') AS ineffective
           FROM treatment_result JOIN people USING (physician_id) GROUP BY kept)
SELECT kept AS physician_id, coalesce(list(physician_id ORDER BY physician_id) FILTER (WHERE physician_id <> kept), []) AS merged_ids,
       coalesce(any_value(courses), 0) AS courses, coalesce(any_value(effective), 0) AS effective, coalesce(any_value(ineffective), 0) AS ineffective
FROM people LEFT JOIN counts USING (kept) GROUP BY kept
"""
