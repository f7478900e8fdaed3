"""Rule cases: for each rule a passing value, a failing value and NULL, on rows the tests build."""

from __future__ import annotations

import datetime as dt

from wardline.model import ADDRESS, ADMISSION, MEDICAL_HISTORY, PATIENT, TREATMENT, TREATMENT_RESULT
from wardline.operators.validation import validate
from wardline.plans.loads import (validate_addresses, validate_admissions, validate_medical_history,
                                  validate_patients)


def _violations(df, key="id"):
    return {r[0]: r["violations"] for r in df.collect()}


def test_patient_rules(spark):
    # Invented patients.
    rows = [(1, "Ann", "Lee", "1990-01-01", "M"), (2, "Bo", "Kim", "1990/01/01", "f"), (3, None, None, None, None),
            (4, "X" * 51, "Y", " 2001-02-03 ", "X"), (5, "C", "D", "1870-01-01", ""), (6, "E", "F", "unknown", " M"),
            (7, "G", "H", "2030-01-01", "F "), (7, "G", "H", "2030-01-01", "F "), (None, "I", "J", "2000-01-01", "M"),
            (8, "K", "L", "2004-01-02", "female")]
    got = validate_patients(spark.createDataFrame(rows, PATIENT.schema))
    v = {(r["patient_id"], r["sex"]): r["violations"] for r in got.collect()}
    assert v[(1, "M")] == [] and v[(2, "f")] == [] and v[(3, None)] == []
    assert v[(4, "X")] == ["chk_gender", "max_length"]
    assert v[(5, "")] == ["chk_age", "chk_gender"]
    assert v[(6, " M")] == ["bad_date", "chk_gender"]
    assert v[(7, "F ")] == ["primary_key"]
    assert v[(None, "M")] == ["not_null"]
    assert v[(8, "female")] == ["chk_gender"]
    dates = {r["patient_id"]: r["birth_date"] for r in got.collect()}
    assert dates[2] == dt.date(1990, 1, 1) and dates[4] == dt.date(2001, 2, 3) and dates[6] is None


def test_zip_length_rule(spark):
    rows = [(1, "a", "b", "c", 98116), (2, "a", "b", "c", -1234), (3, "a", "b", "c", None), (4, "a", "b", "c", 2115),
            (5, "a", "b", "c", 981160), (6, "s" * 101, "b" + " " * 60, "c", 12345)]
    got = {r["address_id"]: r["violations"] for r in validate_addresses(spark.createDataFrame(rows, ADDRESS.schema))
           .collect()}
    assert got == {1: [], 2: [], 3: [], 4: ["chk_length"], 5: ["chk_length"], 6: ["max_length"]}


def test_admission_rules_and_age(spark):
    patients = spark.createDataFrame([(1, "a", "b", "2008-08-19", "M"), (2, "a", "b", "2012-06-01", "F"),
                                      (2, "a", "b", "1950-06-01", "F"), (3, "a", "b", None, "M")], PATIENT.schema)
    t = dt.datetime(2020, 1, 1)
    rows = [(1, 1, t, None, "Emergency", "Dead", 0), (2, 2, t, None, "regular ", "null", 0),
            (3, 3, t, None, None, None, 0), (4, 9, t, None, "Elective", "Transfer", 0),
            (5, 1, t, None, "null", "recover", 0), (6, 1, t, None, " Regular", "Recover", 0)]
    got = {r["admission_id"]: r["violations"]
           for r in validate_admissions(spark.createDataFrame(rows, ADMISSION.schema), patients,
                                        dt.datetime(2020, 8, 19)).collect()}
    assert got[1] == [] and got[3] == []
    assert got[2] == ["bankids"]  # the younger of the two rows for patient 2 counts
    assert got[4] == ["chk_admissiontype", "chk_dischargetype", "fk_patient"]
    assert got[5] == ["chk_admissiontype"]
    assert got[6] == ["chk_admissiontype"]


def test_condition_and_result_rules(spark):
    conds = spark.createDataFrame([(1, "Asthma")], "medical_condition_id long, description string")
    patients = spark.createDataFrame([(1, "a", "b", None, None)], PATIENT.schema)
    rows = [(1, 1, None, None, "Cured"), (77, 1, None, None, "null"), (1, 2, None, None, "Chronic"),
            (1, 1, None, None, None)]
    got = validate_medical_history(spark.createDataFrame(rows, MEDICAL_HISTORY.schema), conds, patients).collect()
    by = sorted((r["medical_condition_id"], r["patient_id"], r["current_condition"] or "", tuple(r["violations"]))
                for r in got)
    assert by == [(1, 1, "", ("primary_key",)), (1, 1, "Cured", ("primary_key",)),
                  (1, 2, "Chronic", ("chk_condition", "fk_patient")), (77, 1, "null", ("fk_condition",))]
    tr = spark.createDataFrame([(1, 1, 1, 1, None, None, "Effective"), (2, 1, 1, 1, None, None, "Partial"),
                                (3, 1, 1, 1, None, None, None), (4, 1, 1, 1, None, None, "ineffective ")],
                               TREATMENT_RESULT.schema)
    got = {r["treatment_result_id"]: r["violations"] for r in validate(tr, TREATMENT_RESULT).collect()}
    assert got == {1: [], 2: ["chk_result"], 3: [], 4: []}


def test_treatment_names_kept(spark):
    rows = [(1, "Drug", " Remdesivir"), (2, "Drug", "Tocilizumab Ω"), (3, None, "n" * 201)]
    got = {r["treatment_id"]: (r["name"], r["violations"])
           for r in validate(spark.createDataFrame(rows, TREATMENT.schema), TREATMENT).collect()}
    assert got[1] == (" Remdesivir", []) and got[2] == ("Tocilizumab Ω", []) and got[3][1] == ["max_length"]


def test_examination_rules(spark):
    from wardline.model import PATIENT_EXAMINATION
    from wardline.plans.loads import validate_table
    t = dt.datetime(2020, 7, 1)
    rows = [(1, 1, t, "abnormal", "Severe"), (2, 1, t, "Normal ", None), (3, 1, t, " Normal", "Mild"),
            (4, 1, t, "Normal", "Critical"), (4, 1, t, "Abnormal", "Moderate")]
    got = validate_table(spark, "patient_examination", spark.createDataFrame(rows, PATIENT_EXAMINATION.schema))
    v = {(r["examination_id"], r["exam_result"]): r["violations"] for r in got.collect()}
    assert v[(1, "abnormal")] == [] and v[(2, "Normal ")] == []
    assert v[(3, " Normal")] == ["chk_examresult"]
    assert v[(4, "Normal")] == ["chk_severity", "primary_key"] and v[(4, "Abnormal")] == ["primary_key"]


def test_hot_physician_and_orphans(spark):
    from wardline.model import PHYSICIAN, TREATMENT
    from wardline.plans.loads import validate_treatment_results
    # Made-up courses: physician 7 holds a third of them; physician 99 and treatment 50 do not exist.
    physicians = spark.createDataFrame([(7, "A", "B", "ICU"), (8, "C", "D", "ICU")], PHYSICIAN.schema)
    treatments = spark.createDataFrame([(1, "Drug", " X"), (2, "Drug", "Y")], TREATMENT.schema)
    patients = spark.createDataFrame([(1, "a", "b", None, None)], PATIENT.schema)
    rows = []
    for i in range(1, 601):
        physician = 7 if i % 3 == 0 else (99 if i % 50 == 1 else 8)
        treatment = 50 if i % 97 == 0 else 1 + i % 2
        rows.append((i, physician, treatment, 1 if i % 5 else 2, None, None, "Effective"))
    got = {r["treatment_result_id"]: r["violations"] for r in validate_treatment_results(
        spark.createDataFrame(rows, TREATMENT_RESULT.schema), physicians, treatments, patients).collect()}
    for tid, physician, treatment, patient, *_ in rows:
        expected = [rule for rule, broken in (("fk_patient", patient == 2), ("fk_physician", physician == 99),
                                              ("fk_treatment", treatment == 50)) if broken]
        assert got[tid] == expected
