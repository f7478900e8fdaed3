"""Date arithmetic: day and hour boundaries, truncating division and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardline.functions.dates import age_from_text, day_boundaries, hour_boundaries, int_divide, length_of_stay


def test_boundaries(spark):
    row = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23, 59), dt.datetime(2020, 1, 2, 0, 1))],
                                "a timestamp_ntz, b timestamp_ntz").select(
        day_boundaries("a", "b").alias("d"), hour_boundaries("a", "b").alias("h"),
        day_boundaries("b", "a").alias("back")).first()
    assert (row["d"], row["h"], row["back"]) == (1, 1, -1)


def test_truncating_division(spark):
    got = [r[0] for r in spark.createDataFrame([(-7,), (7,), (-8,), (0,)], "x long")
           .select(int_divide(F.col("x"), 2)).collect()]
    assert got == [-3, 3, -4, 0]


def test_ages(spark):
    clock = dt.datetime(2022, 1, 1)
    rows = [("2004-01-01",), ("2004-01-02",), (" 2004/01/01 ",), ("2030-05-05",), ("00/00/0000",), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "b string").select(age_from_text("b", clock)).collect()]
    assert got == [18, 17, 18, -8, None, None, None]


def test_length_of_stay(spark):
    t = dt.datetime
    rows = [(t(2021, 12, 30, 23, 0), None), (t(2021, 12, 1), t(2021, 11, 28)), (None, t(2021, 1, 1))]
    got = [r[0] for r in spark.createDataFrame(rows, "a timestamp_ntz, d timestamp_ntz")
           .select(length_of_stay("a", "d", t(2022, 1, 1))).collect()]
    assert got == [2, -3, 0]
