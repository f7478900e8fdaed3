"""Loading a whole database from files, on invented records with counts worked out by hand."""

from __future__ import annotations

import pytest

from tests.test_plans import plan_text
from wardline.model import TABLES
from wardline.plans import patients
from wardline.plans.loads import LOAD_ORDER, load_hospital, validate_table
from wardline.sources.tables import find_table, read_table

KEY = b"made-up-test-key"

# Invented records.  Patient 3 is listed twice, and so is every physician.
RECORDS = {
    "patient": [(1, "Ann", "Lee", "1980-01-01", "F"), (2, "Bo", "Kim", "1990/02/02", "M"), (3, "Cy", "Ng", "1970-01-01", "M"),
                (3, "Cy", "Ng", "1970-01-01", "M"), (4, "Di", "Roe", "soon", "F")],
    "examination": [(1, "Blood", "Count")],
    "medical_condition": [(1, "Asthma"), (2, "Diabetes")],
    "clinical_symptom": [(1, "Cough")],
    "bed": [(10, 1), (11, 1), (12, 2)],
    "address": [(1, "1 Main St", "Troy", "NY", 12180), (2, "2 Main St", "Boston", "MA", 2115)],
    "physician": [(1, "Flo", "Day", "ICU"), (1, "Flo", "Day", "ICU"), (2, "Gus", "Poe", None), (2, "Gus", "Poe", None)],
    "treatment": [(1, "Drug", " Remedy")],
    "patient_examination": [(1, 1, None, "normal", None), (1, 3, None, "Normal", None)],
    "admission": [(1, 1, None, None, "Regular", "Dead", 0), (2, 2, None, None, "Emergency", None, 0), (3, 3, None, None, "Regular", None, 0)],
    "patient_symptom": [(1, 1, None, None), (2, 1, None, None)],
    "medical_history": [(1, 1, None, None, "Cured"), (2, 1, None, None, "Continue"), (1, 2, None, None, "Unsure"), (1, 4, None, None, None)],
    "treatment_result": [(1, 1, 1, 1, None, None, "Effective"), (2, 2, 1, 2, None, None, None)],
    "patient_bed": [(1, 10, 1, None, None), (2, 11, 3, None, None), (3, 99, 1, None, None)],
    "patient_address": [(1, 1), (2, 2), (3, 1)],
}
# Per table: input rows, rejected rows.
REJECTED = {"patient": (5, 3), "examination": (1, 0), "medical_condition": (2, 0), "clinical_symptom": (1, 0), "bed": (3, 0),
            "address": (2, 1), "physician": (4, 4), "treatment": (1, 0), "patient_examination": (2, 1), "admission": (3, 1),
            "patient_symptom": (2, 0), "medical_history": (4, 2), "treatment_result": (2, 2), "patient_bed": (3, 2),
            "patient_address": (3, 2)}
# Only Ann has an address left; beds 11 and 12 are free; Ann has two conditions and one admission.
REPORT_ROWS = {"patient_distribution": 1, "unoccupied_beds": 2, "conditions_and_prognosis": 2, "physician_treatment_effect": 0}


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    files, out = tmp_path_factory.mktemp("files"), tmp_path_factory.mktemp("database") / "new"
    for name, rows in RECORDS.items():
        spark.createDataFrame(rows, TABLES[name].schema).write.parquet(str(files / f"{name}.parquet"))
    counts = {r.name: tuple(r)[1:] for r in load_hospital(spark, str(files), KEY, str(out)).collect()}
    return str(out), counts


def test_counts(database):
    _, counts = database
    expected = {name: (rows, bad, rows - bad) for name, (rows, bad) in REJECTED.items()}
    assert counts == expected | {name: (None, None, rows) for name, rows in REPORT_ROWS.items()}


def test_every_table_can_be_read(spark, database):
    root, counts = database
    for name in LOAD_ORDER:
        assert read_table(spark, root, name).count() == counts[name][2]
        assert spark.read.parquet(f"{root}/{name}/load_status=quarantined").count() == counts[name][1]


def test_references_are_checked_without_moving_rows(spark, database):
    root, _ = database
    for name in ("patient_examination", "patient_symptom", "patient_bed", "patient_address"):
        text = plan_text(validate_table(spark, name, read_table(spark, root, name), root))
        assert "hashpartitioning" not in text and "Sort" not in text


def test_rejected_rows_are_never_a_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "bed" / "load_status=quarantined"))
    assert find_table(spark, str(tmp_path), "bed") is None
