"""Approximate reports: distinct-patient estimates within 5% and percentiles within 1% rank error."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardline.functions.text import canonical
from wardline.model import ADMISSION_TYPES
from wardline.plans import admissions, lags, reports
from wardline.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_patients_by_state(spark, folder):
    root = data_dir(folder)
    got = {r["state"]: r["patients_estimate"] for r in reports.approx_distinct_patients_by_state(spark, root).collect()}
    exact = {r["state"]: r["n"] for r in reports.patient_distribution(spark, root).groupBy("state")
             .agg(F.countDistinct("patient_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_of_stay_percentiles(spark, folder):
    root = data_dir(folder)
    got = {r["admission_type"]: r for r in admissions.approx_length_of_stay_percentiles(spark, root).collect()}
    los = admissions.with_length_of_stay(read_table(spark, root, "admission")).select(
        canonical("admission_type", ADMISSION_TYPES).alias("t"), "length_of_stay").toPandas()
    groups: dict = {}
    for kind, value in zip(los["t"], los["length_of_stay"]):
        groups.setdefault(kind if isinstance(kind, str) else None, []).append(value)
    assert set(got) == set(groups)
    for key, values in groups.items():
        n = len(values)
        assert got[key]["admissions"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[key][col]
            assert v in values
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


def test_lag_percentiles_of_any_days_come_from_daily_summaries(spark, tmp_path):
    root = data_dir("sf0.01")
    lags.arrival_lag_percentiles(spark, root, str(tmp_path)).collect()
    statements = lags.bed_arrival_lag(spark, root).toPandas()
    days = [(dt.date(2021, 10, 1), dt.date(2021, 12, 31)), (dt.date(2021, 11, 3), dt.date(2021, 11, 3)), (dt.date(2021, 10, 30), dt.date(2021, 11, 20)),
            (dt.date(2020, 1, 1), dt.date(2020, 1, 2))]
    ranges = spark.createDataFrame(days, "first_day date, last_day date")
    found = {r.first_day: r for r in lags.lag_percentiles(spark.read.parquet(str(tmp_path / "daily_lags")), ranges).collect()}
    for first, last in days:
        day = statements.changed_at.dt.date
        values, got = statements.lag_seconds[(day >= first) & (day <= last)], found[first]
        assert got.statements == len(values)
        for share, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
            if len(values):
                assert value in set(values)
                assert (values < value).sum() <= (share + 0.005) * len(values) and (values <= value).sum() >= (share - 0.005) * len(values)
            else:
                assert value is None
