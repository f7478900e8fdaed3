"""Plan checks: no Python UDFs, filters pushed into scans, and no single-partition windows."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from tests.compare import rows
from tests.conftest import data_dir
from wardline.plans import admissions, beds, integrity, keys, loads, patients, reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = [beds.unoccupied_beds, beds.free_beds_by_care_level, reports.patient_distribution, reports.patients_by_city,
        reports.prognosis_by_condition, patients.admission_patient_ages, admissions.length_of_stay_by_admission_type,
        integrity.orphan_rows, integrity.domain_violations, reports.treatment_effect_by_physician]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_single_partition_window(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text


def test_open_stay_filter_reaches_the_scan(spark):
    text = plan_text(beds.unoccupied_beds(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNull(end_date)" in text
    assert "ReadSchema: struct<bed_id:bigint,end_date:timestamp_ntz>" in text


def test_validation_has_no_python(spark):
    validated = loads.validate_admissions(*(loads.read(spark, data_dir("sf0.001"), t) for t in ("admission", "patient")))
    text = plan_text(validated)
    assert "EvalPython" not in text


def test_replay_has_no_single_partition_step(spark):
    from wardline.plans import stays
    result = stays.replay_feed(spark, data_dir("sf0.001"))
    for df in (result.stays, result.discharges(), result.firings, result.inserts):
        text = plan_text(df)
        assert "SinglePartition" not in text
        assert "EvalPython" not in text


@pytest.mark.parametrize("job", [reports.physicians_without_courses, reports.unused_conditions])
def test_keys_of_a_large_table_are_reduced_before_the_anti_join(spark, job):
    """A physician with a tenth of all courses must not send all of them to one task."""
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "Aggregate" in plan.split("LeftAnti")[1]


def test_tables_stored_by_patient_join_without_a_shuffle(spark, tmp_path):
    """Reports are equal over the database, and jobs that join or group by patient move no rows."""
    root, limit = data_dir("odd"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    keys.recreate_by_patient(spark, root, "by_patient", str(tmp_path), buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange" in plan_text(keys.care_summary(spark, root))
        assert "Exchange" not in plan_text(keys.care_summary(spark, "by_patient"))
        for report in (reports.patient_distribution, reports.conditions_and_prognosis):
            moved, kept = (plan_text(report(spark, place)).count("- Exchange") for place in (root, "by_patient"))
            assert kept < moved
            assert rows(report(spark, "by_patient").toPandas()) == rows(report(spark, root).toPandas())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
