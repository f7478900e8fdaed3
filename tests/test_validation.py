"""Key and reference rules must not shuffle or sort whole rows, and must hold for large key sets too."""

from __future__ import annotations

import pytest

from tests.test_plans import plan_text
from wardline.model import PATIENT, PHYSICIAN, TREATMENT, TREATMENT_RESULT
from wardline.operators import validation
from wardline.plans.loads import validate_treatment_results

# Invented courses of treatment: id, physician, treatment, patient, start, end, result.
COURSES = [(1, 1, 1, 1, None, None, "Effective"), (2, 9, 1, 1, None, None, None), (2, 1, 9, 2, None, None, None), (3, 1, 1, 9, None, None, "None"),
           (None, 1, 1, 2, None, None, None), (None, 1, 1, None, None, None, None)]
FOUND = [(1, []), (2, ["fk_physician", "primary_key"]), (2, ["fk_treatment", "primary_key"]), (3, ["chk_result", "fk_patient"]),
         (None, ["not_null"]), (None, ["not_null"])]


@pytest.fixture
def validated(spark):
    def build():
        return validate_treatment_results(spark.createDataFrame(COURSES, TREATMENT_RESULT.schema),
                                          spark.createDataFrame([(1, "Flo", "Day", None)], PHYSICIAN.schema),
                                          spark.createDataFrame([(1, "Drug", "Remedy")], TREATMENT.schema),
                                          spark.createDataFrame([(1, "Ann", "Lee", None, "F"), (2, "Bo", "Kim", None, "M"),
                                                                 (2, "Bo", "Kim", None, "M")], PATIENT.schema))
    return build


def found(df) -> list:
    return sorted(((r.treatment_result_id, r.violations) for r in df.collect()), key=str)


def test_rows_are_neither_shuffled_nor_sorted(validated):
    text = plan_text(validated())
    assert "BroadcastHashJoin" in text
    assert "hashpartitioning" not in text and "Sort" not in text


def test_large_key_sets_give_the_same_violations(validated, monkeypatch):
    assert found(validated()) == sorted(FOUND, key=str)
    monkeypatch.setattr(validation, "BROADCAST_KEY_LIMIT", 0)
    monkeypatch.setattr(validation, "KEYS_A_TASK", 1)
    assert found(validated()) == sorted(FOUND, key=str)


def test_parts_grow_with_the_number_of_keys(spark):
    assert validation.key_parts(spark, 1_000 * validation.KEYS_A_TASK) == 1_000
    assert validation.key_parts(spark, 0) == spark.sparkContext.defaultParallelism
