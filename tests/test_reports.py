"""The four reports, bed arrangement and infection clusters on small invented tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from wardline.model import TABLES
from wardline.plans import beds, loads, patients, reports

KEY = b"made-up-test-key"


def at(month, day=1):
    return dt.datetime(2021, month, day)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up patients: 1 lives at two addresses, 2 repeats, 3 has no address, 4 was never admitted."""
    folder = str(tmp_path_factory.mktemp("hospital"))
    tables = {
        "patient": [(1, "Ida", "Moe", "1981-01-01", "F"), (2, "Per", "Lund", "2000/01/02", "M"), (2, "Per", "Lund", None, "M"),
                    (3, "Ole", "Dahl", "n/a", "M"), (4, "Eva", "Berg", "1950-06-06", "F")],
        "address": [(10, "1 A", "Oslo", "OS", 11111), (11, "2 B", "Moss", "OF", 22222), (12, "3 C", "Moss", "OF", 22222)],
        "patient_address": [(1, 10), (1, 11), (2, 11), (4, 10), (5, 11), (6, 12), (7, 12), (3, None)],
        "admission": [(100, 1, at(1), at(2), "Regular", "Recover", 0), (101, 1, at(3), None, "emergency ", None, 1),
                      (102, 2, at(2), None, "Regular", None, 0), (103, 3, None, None, "Regular", "Dead", 0),
                      (104, 5, at(1, 9), None, None, None, 0), (105, 6, at(4), at(4, 2), "Regular", "Dead", 0)],
        "bed": [(1, 1), (2, 1), (3, 2), (4, None)],
        "patient_bed": [(1, 1, 1, at(1), at(2)), (2, 1, 9, at(3), None), (3, 2, 9, at(1), at(9)), (4, 8, 5, at(1), None)],
        "medical_condition": [(1, "Asthma"), (2, "Gout"), (3, "Unused")],
        "medical_history": [(1, 1, None, None, "Continue"), (2, 3, None, None, None), (2, 4, None, None, "Cured"), (9, 1, None, None, "Cured")],
        "physician": [(1, "Bo", "Vik", "ICU"), (2, "Al", "Nes", None)],
        "treatment": [(1, "Drug", " Saline"), (2, None, "Rest")],
        "treatment_result": [(1, 1, 1, 1, None, None, "Effective"), (2, 1, 1, 9, None, None, None), (3, 1, 7, 1, None, None, "Effective"),
                             (4, 8, 2, 1, None, None, "Effective")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name].schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_patient_distribution(spark, root):
    both = [(1, "F", 40, city, state, code, when) for city, state, code in (("Oslo", "OS", 11111), ("Moss", "OF", 22222)) for when in (at(1), at(3))]
    assert rows(reports.patient_distribution(spark, root)) == sorted(
        [*both, (2, "M", 21, "Moss", "OF", 22222, at(2)), (2, "M", None, "Moss", "OF", 22222, at(2))], key=str)
    assert rows(reports.patients_by_city(spark, root)) == [("OF", "Moss", 2, 4, 3), ("OS", "Oslo", 1, 2, 2)]


def test_free_beds_and_who_gets_them(spark, root):
    assert rows(beds.unoccupied_beds(spark, root)) == [(2, 1), (3, 2), (4, None)]
    # Patient 5 holds an (unknown) bed; 1 is an emergency; 3 has no admission date and comes last.
    out = {r.patient_id: (r.emergency, r.queue_position, r.bed_id) for r in beds.arrange_beds(spark, root).collect()}
    assert {p: x[:2] for p, x in out.items()} == {1: (True, 1), 2: (False, 2), 3: (False, 3)}
    assert {x[2] for x in out.values()} == {2, 3, 4}


def test_treatment_effect(spark, root):
    assert rows(reports.physician_treatment_effect(spark, root)) == [
        ("Bo", "Vik", "ICU", " Saline", "Effective"), ("Bo", "Vik", "ICU", " Saline", None)]
    assert rows(reports.physicians_without_courses(spark, root)) == [(2, "Al", "Nes", None)]
    assert rows(reports.unused_conditions(spark, root)) == [(3, "Unused")]


def test_infection_clusters(spark, root):
    """Patients 1, 2 and 5 share Moss; 4 was never admitted; 6 shares a home with nobody admitted."""
    assert rows(patients.infection_clusters(spark, root)) == [
        (1, 1, 3, at(1)), (2, 1, 3, at(1)), (3, 3, 1, None), (5, 1, 3, at(1)), (6, 6, 1, at(4))]


def test_loaded_tables_feed_the_reports(spark, root, tmp_path):
    for name, load in (("patient", loads.import_patients), ("address", loads.load_addresses), ("admission", loads.load_admissions)):
        load(spark, root, out_dir=f"{tmp_path}/{name}")
    spark.read.parquet(f"{root}/patient_address.parquet").write.parquet(f"{tmp_path}/patient_address")
    # Patient 2 repeats and 3 has an unreadable birth date, so only 1 and 4 were accepted.
    assert rows(patients.patient_ages(spark, str(tmp_path))) == [(1, dt.date(1981, 1, 1), 40), (4, dt.date(1950, 6, 6), 71)]
    assert {r.patient_id for r in reports.patient_distribution(spark, str(tmp_path)).collect()} == {1}
