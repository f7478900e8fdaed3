"""Outcomes compared fairly: prognosis by day in hospital, and physicians against what their cases let expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import REPORT_CLOCK, length_of_stay
from ..functions.text import canonical, matches_any
from ..model import EXAM_SEVERITIES
from .common import read


def prognosis_by_day(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_CLOCK) -> DataFrame:
    """Per prior condition and day after admission, the share of admissions that have ended in death or recovery by then.

    Death and recovery compete, and patients still in hospital count as long as they
    have been observed (the Aalen-Johansen estimate).  Admissions are counted by
    condition and length of stay first, so the ordered step sees one row per day.
    """
    stay = length_of_stay("admission_date", "discharge_date", as_of)
    ended = F.col("discharge_date").isNotNull()
    stays = (read(spark, root, "admission").filter(F.col("admission_date").isNotNull())
             .select("patient_id", stay.alias("day"), (ended & matches_any("discharge_type", ["Dead"])).alias("dead"),
                     (ended & matches_any("discharge_type", ["Recover"])).alias("well"))
             .filter("day >= 0").groupBy("patient_id", "day")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("dead").alias("died"), F.count_if("well").alias("recovered")))
    conditions = read(spark, root, "medical_history").select("medical_condition_id", "patient_id").distinct()
    days = (stays.join(conditions, "patient_id").groupBy("medical_condition_id", "day")
            .agg(*(F.sum(c).alias(c) for c in ("n", "died", "recovered"))))
    by_day = Window.partitionBy("medical_condition_id").orderBy("day")
    later, earlier = by_day.rowsBetween(0, Window.unboundedFollowing), by_day.rowsBetween(Window.unboundedPreceding, -1)
    rates = days.withColumn("at_risk", F.sum("n").over(later)).withColumn("_stays", 1 - (F.col("died") + F.col("recovered")) / F.col("at_risk"))
    left = rates.withColumn("_left", F.coalesce(F.product("_stays").over(earlier), F.lit(1.0)))
    shares = [F.sum(F.col("_left") * F.col(c) / F.col("at_risk")).over(by_day).alias(f"{c}_share") for c in ("died", "recovered")]
    return (left.select("medical_condition_id", "day", "at_risk", "died", "recovered", *shares)
            .filter("died + recovered > 0"))


PROGNOSIS_BY_DAY_SQL = """
WITH stays AS (SELECT patient_id, date_diff('day', admission_date, coalesce(discharge_date, TIMESTAMP '2022-01-01')) AS day,
                 CASE WHEN discharge_date IS NOT NULL THEN lower(rtrim(discharge_type)) END AS finish FROM admission WHERE admission_date IS NOT NULL),
days AS (SELECT medical_condition_id, day, count(*) AS n, count(*) FILTER (WHERE finish = 'dead') AS died, count(*) FILTER (WHERE finish = 'recover') AS recovered
         FROM stays JOIN (SELECT DISTINCT medical_condition_id, patient_id FROM medical_history) USING (patient_id) WHERE day >= 0 GROUP BY ALL),
risk AS (SELECT *, sum(n) OVER (PARTITION BY medical_condition_id ORDER BY day DESC) AS at_risk FROM days),
remain AS (SELECT *, coalesce(product(1 - (died + recovered) / at_risk) OVER (PARTITION BY medical_condition_id ORDER BY day
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS remaining FROM risk),
shares AS (SELECT medical_condition_id, CAST(day AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk, died, recovered,
             sum(remaining * died / at_risk) OVER w AS died_share, sum(remaining * recovered / at_risk) OVER w AS recovered_share
           FROM remain WINDOW w AS (PARTITION BY medical_condition_id ORDER BY day))
SELECT * FROM shares WHERE died + recovered > 0
"""


def adjusted_physician_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per physician, the courses that worked next to the number expected from the treatments and how ill the patients were.

    A course is expected to work as often as all courses of its treatment for
    patients with the same worst severity, whoever gave them.  Courses are counted
    per physician, treatment and severity before anything is joined to these groups.
    """
    effective = matches_any("result", ["Effective"])
    courses = (read(spark, root, "treatment_result").filter(matches_any("result", ["Effective", "Ineffective"]))
               .groupBy("physician_id", "treatment_id", "patient_id")
               .agg(F.count(F.lit(1)).alias("courses"), F.count_if(effective).alias("effective")))
    rank = F.array_position(F.array(*map(F.lit, EXAM_SEVERITIES)), canonical("exam_severity", EXAM_SEVERITIES))
    worst = read(spark, root, "patient_examination").groupBy("patient_id").agg(F.max(rank).alias("severity"))
    counted = [F.sum(c).alias(c) for c in ("courses", "effective")]
    given = (courses.join(worst, "patient_id", "left").withColumn("severity", F.coalesce("severity", F.lit(0)))
             .groupBy("physician_id", "treatment_id", "severity").agg(*counted))
    groups = given.groupBy("treatment_id", "severity").agg((F.sum("effective") / F.sum("courses")).alias("share"))
    expected = (given.join(groups, ["treatment_id", "severity"]).groupBy("physician_id")
                .agg(*counted, F.sum(F.col("courses") * F.col("share")).alias("expected_effective")))
    return expected.withColumn("effect_ratio", F.try_divide("effective", "expected_effective"))


ADJUSTED_PHYSICIAN_EFFECT_SQL = """
WITH worst AS (SELECT patient_id, max(CASE lower(rtrim(exam_severity)) WHEN 'severe' THEN 3 WHEN 'moderate' THEN 2 WHEN 'mild' THEN 1 END) AS severity
               FROM patient_examination GROUP BY patient_id),
courses AS (SELECT physician_id, treatment_id, severity, lower(rtrim(result)) = 'effective' AS worked FROM treatment_result LEFT JOIN worst USING (patient_id)
            WHERE lower(rtrim(result)) IN ('effective', 'ineffective')),
rated AS (SELECT *, avg(worked::INT) OVER (PARTITION BY treatment_id, severity) AS expected FROM courses)
SELECT physician_id, count(*) AS courses, count(*) FILTER (WHERE worked) AS effective, sum(expected) AS expected_effective,
       CASE WHEN sum(expected) > 0 THEN count(*) FILTER (WHERE worked) / sum(expected) END AS effect_ratio
FROM rated GROUP BY physician_id
"""
