"""Bed census jobs: open stays, free beds, beds in use and double bookings.

A bed is held only by a stay whose end date is NULL; a stay with any end date,
even one in the future, leaves the bed free.  Stays in beds missing from the
bed table never make a known bed busy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import matches_any
from ..operators.ordering import global_index
from .common import read


def open_stays(spark: SparkSession, root: str) -> DataFrame:
    """Stored stays whose bed is still held."""
    stays = read(spark, root, "patient_bed")
    return stays.filter(F.col("end_date").isNull()).select("patient_bed_id", "bed_id", "patient_id", "start_date")


OPEN_STAYS_SQL = "SELECT patient_bed_id, bed_id, patient_id, start_date FROM patient_bed WHERE end_date IS NULL"


def held_beds(stays: DataFrame) -> DataFrame:
    """Distinct bed ids with at least one open stay (pushes the NULL filter into the scan)."""
    return stays.filter(F.col("end_date").isNull() & F.col("bed_id").isNotNull()).select("bed_id").distinct()


def unoccupied_beds(spark: SparkSession, root: str) -> DataFrame:
    """Beds free for new patients: never used, or used with no open stay.

    Beds never used plus used beds without an open stay is the same set as all
    beds minus beds with an open stay, so it is one anti join that reads each
    table once.
    """
    bed = read(spark, root, "bed")
    return bed.join(held_beds(read(spark, root, "patient_bed")), "bed_id", "left_anti").select("bed_id", "care_level")


def beds_never_used(spark: SparkSession, root: str) -> DataFrame:
    """Beds that no stored stay has ever used, open or closed."""
    bed = read(spark, root, "bed")
    used = read(spark, root, "patient_bed").select("bed_id").filter(F.col("bed_id").isNotNull()).distinct()
    return bed.join(used, "bed_id", "left_anti").select("bed_id", "care_level").distinct()


BEDS_NEVER_USED_SQL = """
SELECT DISTINCT bed_id, care_level FROM bed WHERE bed_id NOT IN (SELECT bed_id FROM patient_bed WHERE bed_id IS NOT NULL)
"""


def beds_in_use(spark: SparkSession, root: str) -> DataFrame:
    """Distinct beds named by stored stays, whether the bed is known, with their stay counts."""
    stays = read(spark, root, "patient_bed").filter(F.col("bed_id").isNotNull())
    counts = stays.groupBy("bed_id").agg(F.count(F.lit(1)).alias("stays"),
                                          F.count(F.when(F.col("end_date").isNull(), 1)).alias("open_stays"))
    known = read(spark, root, "bed").select("bed_id").distinct().withColumn("known", F.lit(True))
    return (counts.join(known, "bed_id", "left")
            .select("bed_id", F.coalesce("known", F.lit(False)).alias("known"), "stays", "open_stays"))


BEDS_IN_USE_SQL = """
SELECT s.bed_id, s.bed_id IN (SELECT bed_id FROM bed) AS known, count(*) AS stays,
       count(*) FILTER (WHERE s.end_date IS NULL) AS open_stays
FROM patient_bed s WHERE s.bed_id IS NOT NULL GROUP BY s.bed_id
"""


def double_booked_beds(spark: SparkSession, root: str) -> DataFrame:
    """Beds held by two or more open stays at once, known beds or not."""
    stays = read(spark, root, "patient_bed").filter(F.col("end_date").isNull() & F.col("bed_id").isNotNull())
    return (stays.groupBy("bed_id")
            .agg(F.count(F.lit(1)).alias("open_stays"), F.countDistinct("patient_id").alias("patients"))
            .filter(F.col("open_stays") >= 2))


DOUBLE_BOOKED_BEDS_SQL = """
SELECT bed_id, count(*) AS open_stays, count(DISTINCT patient_id) AS patients
FROM patient_bed WHERE end_date IS NULL AND bed_id IS NOT NULL GROUP BY bed_id HAVING count(*) >= 2
"""


def patients_with_closed_stays(spark: SparkSession, root: str) -> DataFrame:
    """Patients with at least one finished stay: the condition that lets stay updates reach admissions."""
    stays = read(spark, root, "patient_bed").filter(F.col("end_date").isNotNull())
    return stays.groupBy("patient_id").agg(F.count(F.lit(1)).alias("closed_stays"),
                                           F.max("end_date").alias("last_end"))


PATIENTS_WITH_CLOSED_STAYS_SQL = """
SELECT patient_id, count(*) AS closed_stays, max(end_date) AS last_end
FROM patient_bed WHERE end_date IS NOT NULL GROUP BY patient_id
"""


def free_beds_by_care_level(spark: SparkSession, root: str) -> DataFrame:
    """Beds and free beds per care level (NULL level as its own group; fully held levels show 0)."""
    bed = read(spark, root, "bed")
    held = held_beds(read(spark, root, "patient_bed")).withColumn("_held", F.lit(True))
    return (bed.join(held, "bed_id", "left")
            .groupBy("care_level")
            .agg(F.count(F.lit(1)).alias("beds"), F.count(F.when(F.col("_held").isNull(), 1)).alias("free_beds")))


FREE_BEDS_BY_CARE_LEVEL_SQL = """
SELECT care_level, count(*) AS beds,
       count(*) FILTER (WHERE bed_id NOT IN (SELECT bed_id FROM patient_bed WHERE end_date IS NULL AND bed_id IS NOT NULL))
         AS free_beds
FROM bed GROUP BY care_level
"""


def bed_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per bed named by stored stays: how many stays it held and the idle time between consecutive stays.

    Stays with a start date are put in order per bed (start date, then stay
    id); the idle time after a stay is the next stay's start minus this stay's
    end, in hours, negative when stays overlap.  The order is numbered with
    range slices and the next stay found by a join on the number, so a very busy
    bed is not gathered into one task.
    """
    stays = read(spark, root, "patient_bed").filter(F.col("bed_id").isNotNull())
    timed = stays.filter(F.col("start_date").isNotNull()).select("bed_id", "patient_bed_id", "start_date",
                                                                 "end_date")
    ordered = global_index(timed, ["bed_id", "start_date", "patient_bed_id"], "_g")
    following = ordered.select((F.col("_g") - 1).alias("_g"), F.col("bed_id").alias("_next_bed"),
                               F.col("start_date").alias("_next_start"))
    idle = (ordered.join(following, "_g")
            .filter((F.col("_next_bed") == F.col("bed_id")) & F.col("end_date").isNotNull())
            .select("bed_id", (F.timestamp_diff("MICROSECOND", F.col("end_date"), F.col("_next_start"))
                               / F.lit(3_600_000_000)).alias("idle_hours")))
    gaps = idle.groupBy("bed_id").agg(F.count(F.lit(1)).alias("turnovers"),
                                      F.avg("idle_hours").alias("mean_idle_hours"),
                                      F.min("idle_hours").alias("min_idle_hours"))
    counts = stays.groupBy("bed_id").agg(F.count(F.lit(1)).alias("stays"))
    return (counts.join(gaps, "bed_id", "left")
            .select("bed_id", "stays", F.coalesce("turnovers", F.lit(0)).alias("turnovers"),
                    "mean_idle_hours", "min_idle_hours"))


BED_TURNOVER_SQL = """
WITH ordered AS (
  SELECT bed_id, end_date,
         lead(start_date) OVER (PARTITION BY bed_id ORDER BY start_date, patient_bed_id) AS next_start
  FROM patient_bed WHERE bed_id IS NOT NULL AND start_date IS NOT NULL),
gaps AS (
  SELECT bed_id, count(*) AS turnovers,
         avg(date_diff('microsecond', end_date, next_start) / 3600000000.0) AS mean_idle_hours,
         min(date_diff('microsecond', end_date, next_start) / 3600000000.0) AS min_idle_hours
  FROM ordered WHERE next_start IS NOT NULL AND end_date IS NOT NULL GROUP BY bed_id),
counts AS (SELECT bed_id, count(*) AS stays FROM patient_bed WHERE bed_id IS NOT NULL GROUP BY bed_id)
SELECT c.bed_id, c.stays, coalesce(g.turnovers, 0) AS turnovers, g.mean_idle_hours, g.min_idle_hours
FROM counts c LEFT JOIN gaps g ON c.bed_id = g.bed_id
"""


def stay_admission_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Patients whose open bed stays and open admissions disagree: one without the other.

    ``kind`` is ``stay_without_admission`` for a patient holding a bed with no
    open admission, and ``admission_without_stay`` for an open admission with
    no bed held.  Both sides are first reduced to one row per patient, so the
    full outer join never multiplies rows.
    """
    stays = (read(spark, root, "patient_bed").filter(F.col("end_date").isNull() & F.col("patient_id").isNotNull())
             .groupBy("patient_id").agg(F.count(F.lit(1)).alias("open_stays")))
    admitted = (read(spark, root, "admission")
                .filter(F.col("discharge_date").isNull() & F.col("patient_id").isNotNull())
                .groupBy("patient_id").agg(F.count(F.lit(1)).alias("open_admissions")))
    both = stays.join(admitted, "patient_id", "full")
    kind = (F.when(F.col("open_admissions").isNull(), F.lit("stay_without_admission"))
            .when(F.col("open_stays").isNull(), F.lit("admission_without_stay")))
    return (both.select("patient_id", F.coalesce("open_stays", F.lit(0)).alias("open_stays"),
                        F.coalesce("open_admissions", F.lit(0)).alias("open_admissions"), kind.alias("kind"))
            .filter(F.col("kind").isNotNull()))


STAY_ADMISSION_MISMATCH_SQL = """
WITH s AS (SELECT patient_id, count(*) AS open_stays FROM patient_bed
           WHERE end_date IS NULL AND patient_id IS NOT NULL GROUP BY patient_id),
a AS (SELECT patient_id, count(*) AS open_admissions FROM admission
      WHERE discharge_date IS NULL AND patient_id IS NOT NULL GROUP BY patient_id)
SELECT coalesce(s.patient_id, a.patient_id) AS patient_id, coalesce(open_stays, 0) AS open_stays,
       coalesce(open_admissions, 0) AS open_admissions,
       CASE WHEN a.patient_id IS NULL THEN 'stay_without_admission' ELSE 'admission_without_stay' END AS kind
FROM s FULL JOIN a ON s.patient_id = a.patient_id
WHERE s.patient_id IS NULL OR a.patient_id IS NULL
"""


CENSUS_DAYS = (dt.date(2020, 3, 1), dt.date(2022, 1, 1))


def _daily_counts(stays: DataFrame, key: str, name: str) -> DataFrame:
    """How many distinct ``key``s have a stay per care level and day, as changes from the day before.

    Each stay covers the days ``first`` to ``last``.  A later stay of one key is cut to the
    days that earlier ones do not cover, after which every key counts once a day.
    """
    earlier = Window.partitionBy("care_level", key).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.date_add(F.max("last").over(earlier), 1), F.col("first"))
    days = stays.select("care_level", F.greatest("first", covered).alias("first"), "last").filter("first <= last")
    changes = F.explode(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("n")),
                                F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("n"))))
    return days.select("care_level", changes.alias("c")).groupBy("care_level", "c.day").agg(F.sum("c.n").alias(name))


def daily_bed_census(spark: SparkSession, root: str, days: tuple[dt.date, dt.date] = CENSUS_DAYS) -> DataFrame:
    """Beds held and free, and patients in them, at the start of each day per care level.

    Stays are not multiplied by their days: each adds one where it begins and takes one
    away where it ends, and the counts are running sums over the days.
    """
    bed = read(spark, root, "bed")
    begins, ends = (F.lit(day) for day in days)

    def day_of(moment: str, shift: int) -> Column:
        """The last midnight before (-1) or the first at or after (0) a moment."""
        midnight = F.to_date(moment)
        exact = midnight.cast("timestamp_ntz") == F.col(moment)
        return F.when(exact, F.date_add(midnight, shift)).otherwise(F.date_add(midnight, shift + 1))

    held = (F.col("start_date") < F.col("end_date")) | (F.col("end_date").isNull() & F.col("start_date").isNotNull())
    stays = (read(spark, root, "patient_bed").filter(held).join(bed, "bed_id")
             .select("care_level", "bed_id", "patient_id", F.greatest(day_of("start_date", 0), begins).alias("first"),
                     F.least(F.coalesce(day_of("end_date", -1), ends), ends).alias("last"))
             .filter("first <= last"))
    every = (bed.groupBy("care_level").agg(F.count(F.lit(1)).alias("beds"))
             .select("*", F.explode(F.sequence(begins, ends)).alias("day")))
    level, so_far = "level", Window.partitionBy("level").orderBy("day")
    out = every.withColumn(level, F.coalesce(F.col("care_level").cast("string"), F.lit("none")))
    for key, name in (("bed_id", "occupied_beds"), ("patient_id", "patients")):
        changes = _daily_counts(stays, key, name).withColumn(level, F.coalesce(F.col("care_level").cast("string"), F.lit("none")))
        out = out.join(changes.drop("care_level"), [level, "day"], "left").withColumn(name, F.sum(F.coalesce(name, F.lit(0))).over(so_far))
    return out.select("day", "care_level", "beds", "occupied_beds", (F.col("beds") - F.col("occupied_beds")).alias("free_beds"), "patients")


DAILY_BED_CENSUS_SQL = f"""
WITH held AS (SELECT day, care_level, count(DISTINCT bed_id) AS occupied_beds, count(DISTINCT patient_id) AS patients
              FROM range(DATE '{CENSUS_DAYS[0]}', DATE '{CENSUS_DAYS[1]}' + 1, INTERVAL 1 DAY) d(day)
              JOIN patient_bed s ON s.start_date <= day AND (s.end_date IS NULL OR (s.end_date > day AND s.end_date > s.start_date))
              JOIN bed USING (bed_id) GROUP BY ALL)
SELECT d.day::DATE AS day, b.care_level, b.beds, coalesce(occupied_beds, 0) AS occupied_beds,
       b.beds - coalesce(occupied_beds, 0) AS free_beds, coalesce(patients, 0) AS patients
FROM range(DATE '{CENSUS_DAYS[0]}', DATE '{CENSUS_DAYS[1]}' + 1, INTERVAL 1 DAY) d(day)
CROSS JOIN (SELECT care_level, count(*) AS beds FROM bed GROUP BY care_level) b
LEFT JOIN held h ON h.day = d.day AND h.care_level IS NOT DISTINCT FROM b.care_level
"""


def arrange_beds(spark: SparkSession, root: str) -> DataFrame:
    """Give free beds to admitted patients who hold none, emergencies first, then by the time they have waited.

    Waiting patients and free beds are numbered, and equal numbers go together.
    """
    waiting = (read(spark, root, "admission").filter(F.col("discharge_date").isNull()).groupBy("patient_id")
               .agg(F.max(F.coalesce(matches_any("admission_type", ["Emergency"]), F.lit(False))).alias("emergency"),
                    F.min("admission_date").alias("since")))
    in_bed = read(spark, root, "patient_bed").filter(F.col("end_date").isNull()).select("patient_id").distinct()
    queue = global_index(waiting.join(in_bed, "patient_id", "left_anti"),
                         [F.col("emergency").desc(), F.col("since").asc_nulls_last(), "patient_id"], "queue_position")
    free = global_index(unoccupied_beds(spark, root).select("bed_id"), ["bed_id"], "queue_position")
    return queue.join(free, "queue_position", "left").select("patient_id", "emergency", "queue_position", "bed_id")
