"""The stay-feed replay against a one-statement-at-a-time model, on the odd tables and on built cases."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tests import stay_model
from tests.compare import rows
from tests.conftest import data_dir
from wardline.model import ADMISSION, BED, PATIENT_BED, STAY_CHANGE
from wardline.operators.replay import admissions_changed, apply_discharges, replay_stays
from wardline.plans import stays
from wardline.sources.tables import read_table

INSERT_COLS = ["change_id", "statement_id", "bed_id", "patient_id", "start_date", "end_date", "accepted",
               "patient_bed_id"]
STAY_COLS = ["patient_bed_id", "bed_id", "patient_id", "start_date", "end_date"]
ADMISSION_COLS = list(ADMISSION.columns)
FIRING_COLS = ["statement_id", "changed_at", "patients", "fired", "admissions_changed"]


def _check(spark, feed, stored, bed, admission):
    ins, st, adm, fir = stay_model.replay(feed.toPandas(), stored.toPandas(), bed.toPandas(), admission.toPandas())
    result = replay_stays(feed, stored, bed)
    assert rows(result.inserts.toPandas(), INSERT_COLS) == rows(pd.DataFrame(ins, columns=INSERT_COLS))
    assert rows(result.stays.toPandas(), STAY_COLS) == rows(pd.DataFrame(st, columns=STAY_COLS))
    new_adm = apply_discharges(admission, result.discharges())
    assert rows(new_adm.toPandas(), ADMISSION_COLS) == rows(pd.DataFrame(adm, columns=ADMISSION_COLS))
    audit = admissions_changed(result.firings, result.applied, admission)
    assert rows(audit.toPandas(), FIRING_COLS) == rows(pd.DataFrame(fir, columns=FIRING_COLS))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_replay_matches_model(spark, folder):
    root = data_dir(folder)
    t = {n: read_table(spark, root, n) for n in ("stay_change", "patient_bed", "bed", "admission")}
    _check(spark, t["stay_change"], t["patient_bed"], t["bed"], t["admission"])


def d(month, day):
    return dt.datetime(2020, month, day)


# Made-up stays: patient 51 holds a bed and never left one, 52 left a bed, 53 holds one, 54 left one and came back.
STORED = [  # patient_bed_id, bed_id, patient_id, start, end
    (20, 7, 51, d(3, 2), None), (21, 8, 52, d(3, 5), d(3, 9)), (22, 9, 53, d(4, 1), None),
    (30, 11, 54, d(2, 3), d(2, 20)), (31, 11, 54, d(5, 5), None),
]
ADMISSIONS = [  # admission_id, patient_id, admitted, discharged, type, outcome, frequency
    (1, 51, d(1, 4), d(1, 9), "Emergency", "Recover", 3), (2, 51, d(3, 1), None, "Emergency", None, 4),
    (3, 52, d(3, 4), None, "Regular", None, 0), (4, 53, d(4, 1), d(4, 2), "Regular", "Dead", 0),
    (5, 54, d(2, 1), d(2, 21), "Emergency", "Recover", 1),
]
BEDS = [(b, b % 4 + 1) for b in range(5, 14)]


def _feed(spark, changes):
    """Build a feed; each change is (change_id, statement_id, kind, stay, bed, patient, start, end, minute)."""
    rows_ = [(c, s, k, pb, b, p, st, en, dt.datetime(2021, 10, 2, 0, m), dt.datetime(2021, 10, 2, 0, m))
             for c, s, k, pb, b, p, st, en, m in changes]
    return spark.createDataFrame(rows_, STAY_CHANGE.schema)


CASES = {
    "close_a_stay": [(1, 1, "update", 20, 7, 51, d(3, 2), d(6, 1), 1)],
    "update_leaving_open_without_closed_stay": [(1, 1, "update", 22, 9, 53, d(4, 1), None, 1)],
    "both_in_one_statement": [(1, 1, "update", 20, 7, 51, d(3, 2), d(6, 1), 1),
                              (2, 1, "update", 22, 9, 53, d(4, 1), None, 1)],
    "closed_other_stay_opens_gate": [(1, 1, "update", 31, 11, 54, d(5, 5), None, 1)],
    "end_unchanged": [(1, 1, "update", 21, 8, 52, d(3, 5), d(3, 9), 1)],
    "highest_stay_wins": [(1, 1, "update", 30, 11, 54, d(2, 3), d(2, 20), 1),
                          (2, 1, "update", 31, 11, 54, d(5, 5), None, 1)],
    "insert_free_bed": [(1, 1, "insert", None, 12, 55, d(6, 1), None, 1)],
    "insert_occupied_bed": [(1, 1, "insert", None, 7, 55, d(6, 1), None, 1)],
    "insert_unknown_bed_rejects_statement": [(1, 1, "insert", None, 99, 55, d(6, 1), None, 1),
                                             (2, 1, "insert", None, 12, 56, d(6, 1), None, 1)],
    "two_valid_inserts": [(1, 1, "insert", None, 12, 55, d(6, 1), None, 1),
                          (2, 1, "insert", None, 13, 56, d(6, 1), None, 1)],
    "late_statement_runs_first": [(1, 2, "update", 20, 7, 51, d(3, 2), d(6, 1), 5),
                                  (2, 1, "update", 20, 7, 51, d(3, 2), d(6, 9), 3)],
    "update_of_inserted_stay": [(1, 1, "insert", None, 12, 51, d(6, 1), None, 1),
                                (2, 2, "update", 32, 12, 51, d(6, 1), d(6, 3), 2)],
    "update_before_insert_is_ignored": [(1, 1, "update", 32, 12, 51, d(6, 1), d(6, 3), 1),
                                        (2, 2, "insert", None, 12, 51, d(6, 1), None, 2)],
    "repeated_delivery": [(1, 1, "update", 20, 7, 51, d(3, 2), d(6, 1), 1),
                          (1, 1, "update", 20, 7, 51, d(3, 2), d(6, 1), 1)],
    "stay_moves_to_other_patient": [(1, 1, "update", 21, 8, 54, d(3, 5), None, 1),
                                    (2, 2, "update", 30, 11, 54, d(2, 3), None, 2)],
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_trigger_cases(spark, case):
    feed = _feed(spark, CASES[case])
    stored = spark.createDataFrame(STORED, PATIENT_BED.schema)
    bed = spark.createDataFrame(BEDS, BED.schema)
    admission = spark.createDataFrame(ADMISSIONS, ADMISSION.schema)
    _check(spark, feed, stored, bed, admission)


def test_close_a_stay_discharges_every_admission(spark):
    feed = _feed(spark, CASES["close_a_stay"])
    result = replay_stays(feed, spark.createDataFrame(STORED, PATIENT_BED.schema), spark.createDataFrame(BEDS, BED.schema))
    new = apply_discharges(spark.createDataFrame(ADMISSIONS, ADMISSION.schema), result.discharges())
    by_id = {r["admission_id"]: r["discharge_date"] for r in new.collect()}
    assert by_id == {1: d(6, 1), 2: d(6, 1), 3: None, 4: d(4, 2), 5: d(2, 21)}


def test_jobs_write_what_they_return(spark, tmp_path):
    root = data_dir("odd")
    result = stays.apply_stay_changes(spark, root, out_dir=str(tmp_path / "run")).toPandas()
    written = {part: spark.read.parquet(str(tmp_path / "run" / part)).toPandas() for part in ("patient_bed", "admission", "rejected_inserts")}
    assert rows(written["admission"]) == rows(result, written["admission"].columns)
    assert rows(written["patient_bed"], STAY_COLS) == rows(stays.replay_stays(spark, root).toPandas(), STAY_COLS)

    table = str(tmp_path / "stored_stays")
    stored = read_table(spark, root, "patient_bed")
    stored.write.parquet(table)
    judged = stays.guard_bed_assignments(spark, root, out_dir=str(tmp_path / "guard"), table=table).toPandas()
    refused = spark.read.parquet(str(tmp_path / "guard" / "rejected_statements")).toPandas()
    assert 0 < len(refused) == (~judged.accepted).sum() == len(written["rejected_inserts"])
    grown = pd.concat([stored.toPandas(), judged[judged.accepted]])
    assert rows(spark.read.parquet(table).toPandas(), STAY_COLS) == rows(grown, STAY_COLS)
    stays.guard_bed_assignments(spark, root, out_dir=str(tmp_path / "copy"))
    assert rows(spark.read.parquet(str(tmp_path / "copy" / "patient_bed")).toPandas(), STAY_COLS) == rows(grown, STAY_COLS)
