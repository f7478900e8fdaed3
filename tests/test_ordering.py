"""Range-sliced numbering and running sums against brute-force results, with one hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wardline.operators.identity import assign_identity, next_identity
from wardline.operators.ordering import global_index, running_sum


def test_global_index_is_dense_and_ordered(spark):
    rng = random.Random(7)
    keys = rng.sample(range(1_000_000), 5000)
    df = spark.createDataFrame([(k, k % 3) for k in keys], "k long, g int")
    got = global_index(df, ["g", "k"], "pos", start=10, num_slices=7).toPandas()
    expected = {k: i + 10 for i, (g, k) in enumerate(sorted((k % 3, k) for k in keys))}
    assert dict(zip(got["k"], got["pos"])) == expected


def test_global_index_empty(spark):
    df = spark.createDataFrame([], "k long")
    assert global_index(df, ["k"], "pos").count() == 0


def test_running_sum_with_hot_key(spark):
    rng = random.Random(3)
    data = []
    for i in range(6000):
        key = 1 if i % 3 == 0 else rng.randrange(2, 400)  # key 1 holds a third of the rows
        data.append((key, i, rng.choice([-1, 1, 2])))
    df = spark.createDataFrame(data, "key long, seq long, v long")
    got = running_sum(df, ["key"], ["seq"], "v", "total", num_slices=9).toPandas()
    totals, expected = {}, {}
    for key, seq, v in sorted(data, key=lambda r: (r[0], r[1])):
        totals[key] = totals.get(key, 0) + v
        expected[(key, seq)] = totals[key]
    assert {(k, s): t for k, s, t in zip(got["key"], got["seq"], got["total"])} == expected


def test_identity_continues_above_highest_key(spark):
    table = spark.createDataFrame([(3,), (8,), (5,)], "id long")
    start = next_identity(table, "id")
    assert start == 9
    new = assign_identity(spark.createDataFrame([("b",), ("a",)], "name string"), "id", ["name"], start)
    assert sorted((r["name"], r["id"]) for r in new.collect()) == [("a", 9), ("b", 10)]


def test_identity_independent_of_partitioning(spark):
    df = spark.range(0, 3000).withColumn("name", F.concat(F.lit("n"), F.col("id").cast("string")))
    a = assign_identity(df.repartition(3), "key", ["id"]).select("id", "key").collect()
    b = assign_identity(df.repartition(11), "key", ["id"]).select("id", "key").collect()
    assert sorted(a) == sorted(b)
    assert sorted(r["key"] for r in a) == list(range(1, 3001))
