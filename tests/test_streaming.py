"""Streaming jobs over a feed split into several arrival files, compared with the batch jobs.

The feed files are cut from the odd tables in arrival order, so later files
hold late statements and repeated deliveries; a second run over added files
checks that a restart from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.compare import rows
from tests.conftest import data_dir
from wardline.model import BED, PATIENT_BED, STAY_CHANGE, TREATMENT_RESULT
from wardline.plans import loads, stays
from wardline.sources.tables import read_table, stream_table
from wardline.streaming import bed_assignments, sinks, stay_feed, validation

STATIC = ("patient", "bed", "patient_bed", "admission", "physician", "treatment", "medical_condition")


def _split(src: str, dst_dir: str, name: str, parts: int, order: str | None) -> list[str]:
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    if order:
        table = table.sort_by(order)
    os.makedirs(dst_dir, exist_ok=True)
    chunk = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * chunk, chunk), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def feed_root(tmp_path_factory):
    src = data_dir("odd")
    root = str(tmp_path_factory.mktemp("feed"))
    for t in STATIC:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    _split(src, os.path.join(root, "stay_change"), "stay_change", 4, "received_at")
    _split(src, os.path.join(root, "admission_stream"), "admission", 3, None)
    _split(src, os.path.join(root, "treatment_result"), "treatment_result", 3, None)
    return root


def test_bed_assignments_stream(spark, feed_root, tmp_path):
    got = bed_assignments.stream_bed_assignments(spark, feed_root, str(tmp_path / "out"), max_files_per_trigger=1)
    feed = pd.read_parquet(os.path.join(data_dir("odd"), "stay_change.parquet"))
    inserts = feed[feed.change_kind.str.strip().str.lower() == "insert"].drop_duplicates("change_id")
    beds = set(pd.read_parquet(os.path.join(data_dir("odd"), "bed.parquet")).bed_id.dropna())
    assert got.count() == len(inserts)
    accepted = {r["change_id"]: r["accepted"] for r in got.collect()}
    assert accepted == {c: (b == b and b in beds) for c, b in zip(inserts.change_id, inserts.bed_id)}


def test_discharges_and_occupancy_stream_equal_batch(spark, feed_root, tmp_path):
    out = str(tmp_path / "out")
    last = stay_feed.run_stay_feed(spark, feed_root, out, max_files_per_trigger=1)
    assert last >= 3
    streamed = stay_feed.current_admissions(spark, data_dir("odd"), out).toPandas()
    batch = stays.apply_stay_changes(spark, data_dir("odd"), out_dir=str(tmp_path / "batch")).toPandas()
    assert rows(streamed) == rows(batch, streamed.columns)
    counts = stay_feed.stream_bed_occupancy(spark, feed_root, str(tmp_path / "counts"), max_files_per_trigger=2).toPandas()
    expected = stay_feed.bed_occupancy(stays.replay_stays(spark, data_dir("odd")), read_table(spark, data_dir("odd"), "bed")).toPandas()
    assert rows(counts) == rows(expected, counts.columns)
    assert not (tmp_path / "counts" / "current-discharges").exists()


def test_restart_resumes_without_repeats(spark, feed_root, tmp_path):
    partial = str(tmp_path / "partial")
    os.makedirs(partial)
    for t in STATIC:
        shutil.copy(os.path.join(feed_root, f"{t}.parquet"), os.path.join(partial, f"{t}.parquet"))
    os.makedirs(os.path.join(partial, "stay_change"))
    files = sorted(os.listdir(os.path.join(feed_root, "stay_change")))
    for f in files[:2]:
        shutil.copy2(os.path.join(feed_root, "stay_change", f), os.path.join(partial, "stay_change", f))
    out = str(tmp_path / "out")
    first = bed_assignments.stream_bed_assignments(spark, partial, out, max_files_per_trigger=1).count()
    for f in files[2:]:
        shutil.copy2(os.path.join(feed_root, "stay_change", f), os.path.join(partial, "stay_change", f))
    both = bed_assignments.stream_bed_assignments(spark, partial, out, max_files_per_trigger=1)
    full = bed_assignments.stream_bed_assignments(spark, feed_root, str(tmp_path / "full"))
    assert 0 < first < both.count()
    assert rows(both.toPandas()) == rows(full.toPandas())


def test_admission_stream_validation_equals_batch(spark, feed_root, tmp_path):
    root = str(tmp_path / "root")
    os.makedirs(root)
    os.symlink(os.path.join(feed_root, "patient.parquet"), os.path.join(root, "patient.parquet"))
    os.symlink(os.path.join(feed_root, "admission_stream"), os.path.join(root, "admission"))
    got = validation.stream_admission_validation(spark, root, str(tmp_path / "out"), max_files_per_trigger=1)
    expected = loads.load_admissions(spark, data_dir("odd"), out_dir=str(tmp_path / "batch"))
    assert rows(got.toPandas()) == rows(expected.toPandas())


def test_treatment_stream_validation_equals_batch(spark, feed_root, tmp_path):
    got = validation.stream_treatment_result_validation(spark, feed_root, str(tmp_path / "out"),
                                                        max_files_per_trigger=1)
    expected = loads.load_treatment_results(spark, data_dir("odd"), out_dir=str(tmp_path / "batch"))
    assert rows(got.toPandas()) == rows(expected.toPandas())


def test_forgotten_changes_are_found_in_the_log_of_their_day(spark, tmp_path):
    """Made-up new stays; copies of the first day's come in every later file, long after the state has forgotten them."""
    root, out = str(tmp_path / "root"), str(tmp_path / "out")
    os.makedirs(f"{root}/stay_change")
    spark.createDataFrame([(1, 1)], BED.schema).write.parquet(f"{root}/bed.parquet")
    for n in range(4):
        at = [(i, dt.datetime(2021, 10, 1 + i // 10)) for i in (*range(10), *range(10 * n, 10 * n + 10))]
        stays_made = [(i, i, "insert", None, 1, i, t, None, t, t) for i, t in at]
        pq.write_table(spark.createDataFrame(stays_made, STAY_CHANGE.schema).toArrow(), f"{root}/stay_change/{n}.parquet")
        os.utime(f"{root}/stay_change/{n}.parquet", (1_700_000_000 + n,) * 2)
    got = bed_assignments.stream_bed_assignments(spark, root, out, 1, remembered="0 seconds")
    assert sorted(r.change_id for r in got.collect()) == list(range(40))

    stream = sinks.recent_copies_dropped(stream_table(spark, root, "stay_change", 1), "0 seconds")
    query = sinks.run_to_end(stream.writeStream.format("noop"), str(tmp_path / "state"))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 20


def test_a_late_batch_reads_only_its_days_of_the_log(spark, tmp_path):
    path, schema = str(tmp_path / "log"), STAY_CHANGE.schema
    for n in range(3):  # made-up changes, one day each
        at = dt.datetime(2021, 10, 1 + n)
        rows_made = [(100 * n + i, 1, "insert", None, 1, 1, at, None, at, at) for i in range(5)]
        sinks.log_new_changes(spark.createDataFrame(rows_made, schema), path, n)
    for file in os.listdir(f"{path}/batch_id=1/day=2021-10-02"):
        open(f"{path}/batch_id=1/day=2021-10-02/{file}", "w").close()  # reading this day fails from now on
    late = dt.datetime(2021, 10, 1)
    again = spark.createDataFrame([(i, 1, "insert", None, 1, 1, late, None, late, late) for i in (3, 9)], schema)
    assert [r.change_id for r in sinks.log_new_changes(again, path, 3).collect()] == [9]


def test_late_rows_shorten_the_chain():
    chain = [{"horizon": dt.datetime(2021, 10, day), "folder": str(day)} for day in (3, 6, 9)]
    assert stay_feed.valid_links(chain, dt.datetime(2021, 10, 9)) == chain
    assert stay_feed.valid_links(chain, dt.datetime(2021, 10, 8)) == chain[:2]
    assert stay_feed.valid_links(chain, dt.datetime(2021, 10, 2)) == []
    assert stay_feed.valid_links(chain, None) == chain


def test_small_batches_write_few_rows_and_long_chains_are_merged(spark, tmp_path, monkeypatch):
    """Made-up statements, one file a day, over a large stay table; one of them comes days late."""
    monkeypatch.setattr(stay_feed, "LONGEST_CHAIN", 4)
    root, out = str(tmp_path / "root"), str(tmp_path / "out")
    stored = [(i, i % 50, i, dt.datetime(2021, 9, 1), None) for i in range(5000)]
    spark.createDataFrame(stored, PATIENT_BED.schema).write.parquet(f"{root}/patient_bed.parquet")
    spark.createDataFrame([(i, 1) for i in range(50)], BED.schema).write.parquet(f"{root}/bed.parquet")
    os.makedirs(f"{root}/stay_change")
    for n, day in enumerate((1, 2, 3, 4, 5, 6, 7, 3, 8)):
        at, stay = dt.datetime(2021, 10, day, n), (day * 7 if day % 2 else 7)
        row = [(n, n, "update", stay, n, stay, dt.datetime(2021, 9, 1), at, at, at), (n + 100, n + 100, "insert", None, n, 9000 + n, at, None, at, at)]
        pq.write_table(spark.createDataFrame(row, STAY_CHANGE.schema).toArrow(), f"{root}/stay_change/{n}.parquet")
        os.utime(f"{root}/stay_change/{n}.parquet", (1_700_000_000 + n,) * 2)
    stay_feed.run_stay_feed(spark, root, out, 1, dt.timedelta(days=1), kinds=(stay_feed.STAYS,))
    assert rows(stay_feed.current_stays(spark, root, out).toPandas()) == rows(stays.replay_stays(spark, root).toPandas())
    written = spark.read.parquet(f"{out}/current-stays").groupBy("batch_id").count().collect()
    assert max(r["count"] for r in written) < 20
    assert len(stay_feed.read_progress(spark, out)["chain"]) <= 4


def test_repeated_keys_leave_the_accepted_table(spark, feed_root, tmp_path):
    """Made-up courses with keys repeated within one batch, across two, and after a restart."""
    root, out = str(tmp_path / "root"), str(tmp_path / "out")
    os.makedirs(f"{root}/treatment_result")
    for t in ("physician", "treatment", "patient"):
        os.symlink(os.path.join(feed_root, f"{t}.parquet"), f"{root}/{t}.parquet")
    template = read_table(spark, data_dir("odd"), "treatment_result").toPandas()
    good = loads.load_treatment_results(spark, data_dir("odd"), out_dir=str(tmp_path / "batch")).filter("size(violations) = 0").first()
    template = template[template.treatment_result_id == good.treatment_result_id]
    for run in ([[1, 2, 2, 3], [3, 4, 5]], [[5, 6]]):
        for ids in run:
            path = f"{root}/treatment_result/{ids[0]}{ids[-1]}.parquet"
            pd.concat([template.assign(treatment_result_id=i) for i in ids]).to_parquet(path, coerce_timestamps="us")
        validation.stream_treatment_result_validation(spark, root, out, max_files_per_trigger=1)
        accepted = validation.read_sink(spark, f"{out}/accepted", TREATMENT_RESULT.schema).collect()
        refused = spark.read.parquet(f"{out}/quarantine").collect()
        assert sorted(r.treatment_result_id for r in accepted) == ([1, 4, 5] if len(run) == 2 else [1, 4, 6])
        assert all(r.violations == ["primary_key"] for r in refused)


@pytest.mark.parametrize("lateness_days", [1, 10])
def test_short_lateness_still_exact(spark, feed_root, tmp_path, lateness_days):
    out = str(tmp_path / "out")
    stay_feed.run_stay_feed(spark, feed_root, out, max_files_per_trigger=1, lateness=dt.timedelta(days=lateness_days), remembered="0 seconds")
    streamed = stay_feed.current_admissions(spark, data_dir("odd"), out).toPandas()
    batch = stays.apply_stay_changes(spark, data_dir("odd"), out_dir=str(tmp_path / "batch")).toPandas()
    assert rows(streamed) == rows(batch, streamed.columns)
    stays_now = stay_feed.current_stays(spark, data_dir("odd"), out).toPandas()
    expected = stays.replay_stays(spark, data_dir("odd")).toPandas()
    assert rows(stays_now) == rows(expected, stays_now.columns)


def test_discharge_stream_restart_applies_each_statement_once(spark, feed_root, tmp_path):
    partial = str(tmp_path / "partial")
    os.makedirs(os.path.join(partial, "stay_change"))
    for t in ("bed", "patient_bed", "admission"):
        shutil.copy(os.path.join(feed_root, f"{t}.parquet"), os.path.join(partial, f"{t}.parquet"))
    files = sorted(os.listdir(os.path.join(feed_root, "stay_change")))
    for f in files[:2]:
        shutil.copy2(os.path.join(feed_root, "stay_change", f), os.path.join(partial, "stay_change", f))
    out = str(tmp_path / "out")
    first = stay_feed.run_stay_feed(spark, partial, out, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy2(os.path.join(feed_root, "stay_change", f), os.path.join(partial, "stay_change", f))
    last = stay_feed.run_stay_feed(spark, partial, out, max_files_per_trigger=1)
    assert last > first
    streamed = stay_feed.current_admissions(spark, data_dir("odd"), out).toPandas()
    batch = stays.apply_stay_changes(spark, data_dir("odd"), out_dir=str(tmp_path / "batch")).toPandas()
    assert rows(streamed) == rows(batch, streamed.columns)


def test_validation_stream_restart_retracts_late_repeats(spark, feed_root, tmp_path):
    partial = str(tmp_path / "partial")
    os.makedirs(os.path.join(partial, "treatment_result"))
    for t in ("physician", "treatment", "patient"):
        shutil.copy(os.path.join(feed_root, f"{t}.parquet"), os.path.join(partial, f"{t}.parquet"))
    files = sorted(os.listdir(os.path.join(feed_root, "treatment_result")))
    shutil.copy2(os.path.join(feed_root, "treatment_result", files[0]), os.path.join(partial, "treatment_result"))
    out = str(tmp_path / "out")
    validation.stream_treatment_result_validation(spark, partial, out, max_files_per_trigger=1)
    for f in files[1:]:
        shutil.copy2(os.path.join(feed_root, "treatment_result", f), os.path.join(partial, "treatment_result", f))
    got = validation.stream_treatment_result_validation(spark, partial, out, max_files_per_trigger=1)
    expected = loads.load_treatment_results(spark, data_dir("odd"), out_dir=str(tmp_path / "batch"))
    assert rows(got.toPandas()) == rows(expected.toPandas())
