"""Admission jobs: length of stay, open and emergency admissions, and stay statistics.

Length of stay counts calendar-day boundaries from admission to discharge, or
to the clock while the admission is open; it is 0 when the admission date is
unknown and negative when the discharge precedes the admission.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import clock, day_boundaries, hour_boundaries, length_of_stay
from ..functions.text import canonical, matches_any
from ..model import ADMISSION_TYPES
from .common import REPORT_CLOCK, read

LOS_SQL_EXPR = ("coalesce(date_diff('day', admission_date::DATE, "
                "coalesce(discharge_date, TIMESTAMP '2022-01-01 00:00:00')::DATE), 0)")
ADMISSION_TYPE_SQL_EXPR = ("CASE lower(rtrim(admission_type)) WHEN 'regular' THEN 'Regular' "
                           "WHEN 'emergency' THEN 'Emergency' END")


def with_length_of_stay(admission: DataFrame, as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    return admission.withColumn("length_of_stay", length_of_stay("admission_date", "discharge_date", as_of))


def admission_length_of_stay(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """Every admission with its computed length of stay at ``as_of``."""
    admission = read(spark, root, "admission").select("admission_id", "patient_id", "admission_date",
                                                      "discharge_date")
    return with_length_of_stay(admission, as_of)


ADMISSION_LENGTH_OF_STAY_SQL = f"""
SELECT admission_id, patient_id, admission_date, discharge_date, CAST({LOS_SQL_EXPR} AS INTEGER) AS length_of_stay
FROM admission
"""


def open_admissions(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """Patients still in hospital: admissions without a discharge date, with days open so far."""
    admission = read(spark, root, "admission")
    return (admission.filter(F.col("discharge_date").isNull())
            .select("admission_id", "patient_id", "admission_date", "admission_type",
                    F.coalesce(day_boundaries("admission_date", clock(as_of)), F.lit(0)).cast("int")
                    .alias("days_open")))


OPEN_ADMISSIONS_SQL = f"""
SELECT admission_id, patient_id, admission_date, admission_type, CAST({LOS_SQL_EXPR} AS INTEGER) AS days_open
FROM admission WHERE discharge_date IS NULL
"""


def emergency_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Admissions whose type is Emergency, ignoring case and trailing spaces; the stored spelling is kept."""
    admission = read(spark, root, "admission")
    return (admission.filter(matches_any("admission_type", ["Emergency"]))
            .select("admission_id", "patient_id", "admission_date", "discharge_date", "admission_type"))


EMERGENCY_ADMISSIONS_SQL = """
SELECT admission_id, patient_id, admission_date, discharge_date, admission_type
FROM admission WHERE lower(rtrim(admission_type)) = 'emergency'
"""


def length_of_stay_by_admission_type(spark: SparkSession, root: str,
                                     as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """Count, mean and longest stay, and open admissions, per admission type (unknown types grouped as NULL)."""
    admission = with_length_of_stay(read(spark, root, "admission"), as_of)
    return (admission.groupBy(canonical("admission_type", ADMISSION_TYPES).alias("admission_type"))
            .agg(F.count(F.lit(1)).alias("admissions"),
                 F.avg("length_of_stay").cast("double").alias("mean_length_of_stay"),
                 F.max("length_of_stay").alias("max_length_of_stay"),
                 F.count(F.when(F.col("discharge_date").isNull(), 1)).alias("open_admissions")))


LENGTH_OF_STAY_BY_ADMISSION_TYPE_SQL = f"""
SELECT {ADMISSION_TYPE_SQL_EXPR} AS admission_type, count(*) AS admissions,
       avg({LOS_SQL_EXPR})::DOUBLE AS mean_length_of_stay, CAST(max({LOS_SQL_EXPR}) AS INTEGER) AS max_length_of_stay,
       count(*) FILTER (WHERE discharge_date IS NULL) AS open_admissions
FROM admission GROUP BY 1
"""


def approx_length_of_stay_percentiles(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_CLOCK,
                                      accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of length of stay per admission type.

    ``percentile_approx`` keeps a bounded-size quantile sketch per group and
    merges sketches across partitions, so its memory does not grow with the
    group; its rank error is about ``1 / accuracy`` of the group size.
    """
    admission = with_length_of_stay(read(spark, root, "admission"), as_of)
    q = F.percentile_approx("length_of_stay", [0.5, 0.9], accuracy)
    return (admission.groupBy(canonical("admission_type", ADMISSION_TYPES).alias("admission_type"))
            .agg(F.count(F.lit(1)).alias("admissions"), q.alias("_q"))
            .select("admission_type", "admissions", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def week_start(ts: str) -> F.Column:
    """The Monday of the calendar week of a timestamp, by date arithmetic (no time-zone conversion)."""
    day = F.to_date(F.col(ts))
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def admissions_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Admissions and discharges per calendar week (from Monday) and admission type, to follow the load.

    Each admission contributes an admission event in the week it started and a
    discharge event in the week it ended; one aggregate counts both.
    """
    admission = read(spark, root, "admission").select(
        canonical("admission_type", ADMISSION_TYPES).alias("admission_type"), "admission_date", "discharge_date")
    events = (admission.filter(F.col("admission_date").isNotNull())
              .select(week_start("admission_date").alias("week_start"), "admission_type",
                      F.lit(1).alias("a"), F.lit(0).alias("d"))
              .unionByName(admission.filter(F.col("discharge_date").isNotNull())
                           .select(week_start("discharge_date").alias("week_start"), "admission_type",
                                   F.lit(0).alias("a"), F.lit(1).alias("d"))))
    return (events.groupBy("week_start", "admission_type")
            .agg(F.sum("a").cast("long").alias("admissions"), F.sum("d").cast("long").alias("discharges")))


ADMISSIONS_BY_WEEK_SQL = f"""
WITH a AS (SELECT {ADMISSION_TYPE_SQL_EXPR} AS admission_type, admission_date, discharge_date FROM admission),
adm AS (SELECT date_trunc('week', admission_date)::DATE AS week_start, admission_type, count(*) AS admissions
        FROM a WHERE admission_date IS NOT NULL GROUP BY ALL),
dis AS (SELECT date_trunc('week', discharge_date)::DATE AS week_start, admission_type, count(*) AS discharges
        FROM a WHERE discharge_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(adm.week_start, dis.week_start) AS week_start, coalesce(adm.admission_type, dis.admission_type)
       AS admission_type, coalesce(admissions, 0) AS admissions, coalesce(discharges, 0) AS discharges
FROM adm FULL JOIN dis ON adm.week_start = dis.week_start AND adm.admission_type IS NOT DISTINCT FROM dis.admission_type
"""


def discharge_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per discharged admission, the clock hours from the end of the patient's last bed stay to the recorded discharge.

    Stays are not tied to admissions, so all admissions of a patient share the last
    stay's end.  Stays are reduced to one row per patient before the join.
    """
    last = (read(spark, root, "patient_bed").filter(F.col("end_date").isNotNull())
            .groupBy("patient_id").agg(F.max("end_date").alias("last_stay_end")))
    discharged = read(spark, root, "admission").filter(F.col("discharge_date").isNotNull())
    return (discharged.join(last, "patient_id", "left")
            .select("admission_id", "patient_id", "discharge_date", "last_stay_end",
                    hour_boundaries("last_stay_end", "discharge_date").alias("lag_hours")))


DISCHARGE_LAG_SQL = """
SELECT admission_id, patient_id, discharge_date, last_stay_end, date_diff('hour', last_stay_end, discharge_date) AS lag_hours
FROM admission LEFT JOIN (SELECT patient_id, max(end_date) AS last_stay_end FROM patient_bed GROUP BY patient_id) USING (patient_id)
WHERE discharge_date IS NOT NULL
"""

READMISSION_DAYS = 30


def readmissions(spark: SparkSession, root: str, days: int = READMISSION_DAYS) -> DataFrame:
    """For each patient discharged alive, the next admission and whether it came within ``days`` days.

    A patient's admissions and discharges are put in order of time, where each discharge
    looks ahead to the nearest admission.  As that may be the admission itself, if its
    dates are in the wrong order, every admission also knows the one after it.
    """
    admission = read(spark, root, "admission").select("admission_id", "patient_id", "admission_date", "discharge_date", "discharge_type")
    by_date = Window.partitionBy("patient_id").orderBy("admission_date", "admission_id")
    starts = (admission.filter(F.col("admission_date").isNotNull())
              .select("patient_id", F.col("admission_date").alias("at"), F.struct(
                  F.col("admission_date").alias("at"), F.col("admission_id").alias("id"),
                  F.lead("admission_date").over(by_date).alias("after")).alias("start"), F.lit(None).cast("long").alias("admission_id")))
    ended = admission.filter(F.col("discharge_date").isNotNull() & ~F.coalesce(matches_any("discharge_type", ["Dead"]), F.lit(False)))
    ends = ended.select("patient_id", F.col("discharge_date").alias("at"), F.lit(None).cast(starts.schema["start"].dataType).alias("start"), "admission_id")
    ahead = Window.partitionBy("patient_id").orderBy("at", F.col("admission_id").isNull(), "start.id").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    following = F.first("start", ignorenulls=True).over(ahead)
    found = starts.unionByName(ends).select("*", following.alias("next")).filter(F.col("admission_id").isNotNull())
    date = F.when(F.col("next.id") == F.col("admission_id"), F.col("next.after")).otherwise(F.col("next.at"))
    between = day_boundaries("discharge_date", "next_admission_date")
    return (found.select("admission_id", "patient_id", F.col("at").alias("discharge_date"), date.alias("next_admission_date"))
            .select("*", between.alias("days_between"), F.coalesce(between <= days, F.lit(False)).alias("readmitted")))


READMISSIONS_SQL = f"""
SELECT admission_id, patient_id, discharge_date, next_admission_date,
       CAST(next_admission_date::DATE - discharge_date::DATE AS INTEGER) AS days_between,
       coalesce(next_admission_date::DATE - discharge_date::DATE <= {READMISSION_DAYS}, false) AS readmitted
FROM (SELECT d.admission_id, d.patient_id, d.discharge_date, min(n.admission_date) AS next_admission_date
      FROM admission d LEFT JOIN admission n ON n.patient_id = d.patient_id AND n.admission_id <> d.admission_id
                                             AND n.admission_date >= d.discharge_date
      WHERE d.discharge_date IS NOT NULL AND coalesce(lower(rtrim(d.discharge_type)), '') <> 'dead'
      GROUP BY ALL)
"""
