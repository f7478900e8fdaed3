"""Reports on all cases: counts that expose nobody, and symptoms that occur together."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import matches_any
from .common import read, youngest_age_by_patient

SMALLEST_GROUP = 10
#: From fine to coarse: the columns that each level groups by.
LEVELS = {"city": ("state", "city", "age_from"), "state": ("state", "age_from"), "age": ("age_from",), "all": ()}


def public_case_counts(spark: SparkSession, root: str, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Admitted patients by home and age, in groups of at least ``smallest`` patients.

    Groups that are too small are merged into those of the next coarser level, and
    what is too small even then is not published.  A patient's home is the known
    address with the smallest id.
    """
    cases = read(spark, root, "admission").select("patient_id").distinct()
    ages = youngest_age_by_patient(read(spark, root, "patient")).withColumn("age_from", (F.floor(F.col("patient_age") / 10) * 10).cast("int"))
    address = read(spark, root, "address").select("address_id", "state", "city")
    homes = (read(spark, root, "patient_address").join(address.select("address_id"), "address_id", "left_semi")
             .groupBy("patient_id").agg(F.min("address_id").alias("address_id")).join(address, "address_id"))
    rest = (cases.join(ages, "patient_id", "left").join(homes, "patient_id", "left")
            .groupBy("state", "city", "age_from").agg(F.count(F.lit(1)).alias("patients")))
    kinds, published = {f.name: f.dataType for f in rest.schema.fields}, []
    for level, columns in LEVELS.items():
        groups = rest.groupBy(*columns).agg(F.sum("patients").alias("patients"))
        every = [F.col(c) if c in columns else F.lit(None).cast(kinds[c]).alias(c) for c in ("state", "city", "age_from")]
        published.append(groups.filter(F.col("patients") >= smallest).select(F.lit(level).alias("level"), *every, "patients"))
        rest = groups.filter(F.col("patients") < smallest)
    return reduce(DataFrame.unionByName, published)


PUBLIC_CASE_COUNTS_SQL = """
WITH ages AS (SELECT patient_id, min(trunc(date_diff('day', coalesce(try_strptime(trim(birth_date), '%Y-%m-%d'), try_strptime(trim(birth_date), '%Y/%m/%d'))::DATE,
                DATE '2022-01-01') * 24 / 8766.0)) AS age FROM patient GROUP BY patient_id),
homes AS (SELECT patient_id, min(address_id) AS address_id FROM patient_address WHERE address_id IN (SELECT address_id FROM address) GROUP BY patient_id),
cases AS (SELECT patient_id, state, city, CAST(floor(age / 10) * 10 AS INTEGER) AS age_from FROM (SELECT DISTINCT patient_id FROM admission)
          LEFT JOIN ages USING (patient_id) LEFT JOIN homes USING (patient_id) LEFT JOIN address USING (address_id)),
a AS (SELECT *, count(*) OVER (PARTITION BY state, city, age_from) AS n FROM cases),
b AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY state, age_from) AS n FROM a WHERE n < 10),
c AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY age_from) AS n FROM b WHERE n < 10),
d AS (SELECT * EXCLUDE (n), count(*) OVER () AS n FROM c WHERE n < 10)
SELECT DISTINCT 'city' AS level, state, city, age_from, n AS patients FROM a WHERE n >= 10
UNION ALL SELECT DISTINCT 'state', state, NULL, age_from, n FROM b WHERE n >= 10
UNION ALL SELECT DISTINCT 'age', NULL, NULL, age_from, n FROM c WHERE n >= 10
UNION ALL SELECT DISTINCT 'all', NULL, NULL, NULL::INTEGER, n FROM d WHERE n >= 10
"""


def symptom_patterns(spark: SparkSession, root: str, percent: int = 1) -> DataFrame:
    """All sets of two or more symptoms that at least ``percent`` of the patients with symptoms have.

    ``patients`` have all symptoms of the set, ``died`` of them died, and ``lift``
    compares their number with the one expected if symptoms were independent.
    Patients with the same symptoms are one row when deaths are counted.
    """
    symptoms = read(spark, root, "patient_symptom").groupBy("patient_id").agg(F.array_sort(F.collect_set("symptom_id")).alias("items"))
    dead = read(spark, root, "admission").filter(matches_any("discharge_type", ["Dead"])).select("patient_id", F.lit(1).alias("dead")).distinct()
    total = symptoms.count()
    least = max(1, -(-total * percent // 100))
    # Half a patient below the limit, so that rounding cannot move it.
    found = FPGrowth(itemsCol="items", minSupport=max(0.0, (least - 0.5) / max(1, total))).fit(symptoms).freqItemsets
    found = found.select(F.array_sort("items").alias("symptom_ids"), F.col("freq").alias("patients"))
    patterns = found.filter(F.size("symptom_ids") > 1)
    alone = found.filter(F.size("symptom_ids") == 1).select(F.col("symptom_ids")[0].alias("symptom"), (F.col("patients") / total).alias("share"))
    expected = (patterns.select("symptom_ids", F.explode("symptom_ids").alias("symptom")).join(alone, "symptom")
                .groupBy("symptom_ids").agg((F.product("share") * total).alias("expected")))
    alike = symptoms.join(dead, "patient_id").groupBy("items").agg(F.count(F.lit(1)).alias("dead"))
    died = (alike.withColumn("first", F.explode("items")).join(patterns.select("symptom_ids", F.col("symptom_ids")[0].alias("first")), "first")
            .filter(F.size(F.array_except("symptom_ids", "items")) == 0).groupBy("symptom_ids").agg(F.sum("dead").alias("died")))
    return (patterns.join(expected, "symptom_ids").join(died, "symptom_ids", "left")
            .select("symptom_ids", "patients", F.coalesce("died", F.lit(0)).alias("died"), (F.col("patients") / F.col("expected")).alias("lift")))
