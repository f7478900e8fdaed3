"""How likely admissions are to end in death, learnt from finished ones."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import canonical, matches_any
from ..model import EXAM_SEVERITIES
from ..sources.tables import read_histories
from .common import read, youngest_age_by_patient

HELD_OUT_FOLDS = 5
FEATURES = [*(f"severity_{s.lower()}" for s in EXAM_SEVERITIES), "abnormal_exams", "ongoing_conditions", "past_conditions", "age", "age_unknown"]


def patient_findings(spark: SparkSession, root: str, key: bytes | str | None = None) -> DataFrame:
    """Per patient: the worst severity found, abnormal examinations, and ongoing and past conditions."""
    severity = canonical("exam_severity", EXAM_SEVERITIES)
    rank = sum((F.when(severity == name, n).otherwise(0) for n, name in enumerate(EXAM_SEVERITIES, 1)), F.lit(0))
    exams = (read(spark, root, "patient_examination").groupBy("patient_id")
             .agg(F.max(rank).alias("severity_rank"), F.count(F.when(matches_any("exam_result", ["Abnormal"]), 1)).alias("abnormal_exams")))
    ongoing = matches_any("current_condition", ["Continue"])
    history = (read_histories(spark, root, key).groupBy("patient_id")
               .agg(F.count(F.when(ongoing, 1)).alias("ongoing_conditions"), F.count(F.when(~ongoing, 1)).alias("past_conditions")))
    return exams.join(history, "patient_id", "full")


def death_risk(spark: SparkSession, root: str, key: bytes | str | None = None) -> DataFrame:
    """The probability of death for every admission, by logistic regression over its patient's findings.

    Admissions whose id is divisible by ``HELD_OUT_FOLDS`` are kept from learning, so that the
    model can be judged on them.  Without deaths or recoveries to learn from, every
    admission gets the same probability.  Over a database that stores condition
    statuses encrypted, ``key`` must be given.
    """
    outcome = F.when(matches_any("discharge_type", ["Dead"]), True).when(matches_any("discharge_type", ["Recover"]), False)
    rank = F.coalesce("severity_rank", F.lit(0))
    rows = (read(spark, root, "admission").select("admission_id", "patient_id", outcome.alias("died"))
            .join(patient_findings(spark, root, key), "patient_id", "left")
            .join(youngest_age_by_patient(read(spark, root, "patient")), "patient_id", "left")
            .select("admission_id", "died", F.element_at(F.array(*map(F.lit, EXAM_SEVERITIES)), F.nullif(rank, F.lit(0))).alias("worst_severity"),
                    (F.pmod("admission_id", F.lit(HELD_OUT_FOLDS)) == 0).alias("held_out"),
                    *((rank == n).cast("double").alias(name) for n, name in enumerate(FEATURES[:len(EXAM_SEVERITIES)], 1)),
                    *(F.log1p(F.coalesce(c, F.lit(0))).alias(c) for c in ("abnormal_exams", "ongoing_conditions", "past_conditions")),
                    (F.greatest(F.lit(0), F.least(F.lit(120), F.coalesce("patient_age", F.lit(50)))) / 100).alias("age"),
                    F.col("patient_age").isNull().cast("double").alias("age_unknown")))
    columns = ["admission_id", "died", "worst_severity", "held_out"]
    learn = rows.filter(~F.col("held_out") & F.col("died").isNotNull())
    deaths, count = learn.agg(F.count(F.when(F.col("died"), 1)), F.count("died")).first()
    if deaths in (0, count):
        return rows.select(*columns, F.lit((deaths + 1) / (count + 2)).alias("death_probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(vectors.transform(learn.withColumn("label", F.col("died").cast("double"))))
    return model.transform(vectors.transform(rows)).select(*columns, vector_to_array("probability")[1].alias("death_probability"))
