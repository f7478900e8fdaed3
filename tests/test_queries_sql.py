"""Each job against SQL that states its result, on the small tables and on the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from wardline.plans import (admissions, beds, cases, integrity, keys, lags, loads, outcomes, parents, patients, physicians, reports,
                            spread)

CASES = {
    "patient_ages": (patients.patient_ages, patients.PATIENT_AGES_SQL),
    "implausible_ages": (patients.implausible_ages, patients.IMPLAUSIBLE_AGES_SQL),
    "admission_patient_ages": (patients.admission_patient_ages, patients.ADMISSION_PATIENT_AGES_SQL),
    "underage_admissions": (patients.underage_admissions, patients.UNDERAGE_ADMISSIONS_SQL),
    "admission_length_of_stay": (admissions.admission_length_of_stay, admissions.ADMISSION_LENGTH_OF_STAY_SQL),
    "open_admissions": (admissions.open_admissions, admissions.OPEN_ADMISSIONS_SQL),
    "emergency_admissions": (admissions.emergency_admissions, admissions.EMERGENCY_ADMISSIONS_SQL),
    "length_of_stay_by_admission_type": (admissions.length_of_stay_by_admission_type,
                                         admissions.LENGTH_OF_STAY_BY_ADMISSION_TYPE_SQL),
    "open_stays": (beds.open_stays, beds.OPEN_STAYS_SQL),
    "bed_turnover": (beds.bed_turnover, beds.BED_TURNOVER_SQL),
    "stay_admission_mismatch": (beds.stay_admission_mismatch, beds.STAY_ADMISSION_MISMATCH_SQL),
    "admissions_by_week": (admissions.admissions_by_week, admissions.ADMISSIONS_BY_WEEK_SQL),
    "beds_never_used": (beds.beds_never_used, beds.BEDS_NEVER_USED_SQL),
    "beds_in_use": (beds.beds_in_use, beds.BEDS_IN_USE_SQL),
    "double_booked_beds": (beds.double_booked_beds, beds.DOUBLE_BOOKED_BEDS_SQL),
    "patients_with_closed_stays": (beds.patients_with_closed_stays, beds.PATIENTS_WITH_CLOSED_STAYS_SQL),
    "free_beds_by_care_level": (beds.free_beds_by_care_level, beds.FREE_BEDS_BY_CARE_LEVEL_SQL),
    "treatment_effect_by_physician": (reports.treatment_effect_by_physician,
                                      reports.TREATMENT_EFFECT_BY_PHYSICIAN_SQL),
    "treatment_effect_by_treatment": (reports.treatment_effect_by_treatment,
                                      reports.TREATMENT_EFFECT_BY_TREATMENT_SQL),
    "prognosis_by_condition": (reports.prognosis_by_condition, reports.PROGNOSIS_BY_CONDITION_SQL),
    "patients_missing_address": (reports.patients_missing_address, reports.PATIENTS_MISSING_ADDRESS_SQL),
    "physicians_without_courses": (reports.physicians_without_courses, reports.PHYSICIANS_WITHOUT_COURSES_SQL),
    "discharge_lag": (admissions.discharge_lag, admissions.DISCHARGE_LAG_SQL),
    "readmissions": (admissions.readmissions, admissions.READMISSIONS_SQL),
    "daily_bed_census": (beds.daily_bed_census, beds.DAILY_BED_CENSUS_SQL),
    "patient_timeline": (patients.patient_timeline, patients.PATIENT_TIMELINE_SQL),
    "unused_conditions": (reports.unused_conditions, reports.UNUSED_CONDITIONS_SQL),
    "orphan_rows": (integrity.orphan_rows, integrity.ORPHAN_ROWS_SQL),
    "duplicate_keys": (integrity.duplicate_keys, integrity.DUPLICATE_KEYS_SQL),
    "column_width_violations": (integrity.column_width_violations, integrity.COLUMN_WIDTH_VIOLATIONS_SQL),
    "domain_violations": (integrity.domain_violations, integrity.DOMAIN_VIOLATIONS_SQL),
    "import_patients": (loads.import_patients, loads.IMPORT_PATIENTS_SQL),
    "load_addresses": (loads.load_addresses, loads.LOAD_ADDRESSES_SQL),
    "load_patient_addresses": (loads.load_patient_addresses, loads.LOAD_PATIENT_ADDRESSES_SQL),
    "load_admissions": (loads.load_admissions, loads.LOAD_ADMISSIONS_SQL),
    "load_beds": (loads.load_beds, loads.LOAD_BEDS_SQL),
    "load_physicians": (loads.load_physicians, loads.LOAD_PHYSICIANS_SQL),
    "load_treatments": (loads.load_treatments, loads.LOAD_TREATMENTS_SQL),
    "load_medical_conditions": (loads.load_medical_conditions, loads.LOAD_MEDICAL_CONDITIONS_SQL),
    "load_treatment_results": (loads.load_treatment_results, loads.LOAD_TREATMENT_RESULTS_SQL),
    "load_patient_beds": (loads.load_patient_beds, loads.LOAD_PATIENT_BEDS_SQL),
    "reload_admission_keys": (keys.reload_admission_keys, keys.RELOAD_ADMISSION_KEYS_SQL),
    "reload_parents": (parents.reload_parents, parents.RELOAD_PARENTS_SQL),
    "spread_by_month": (spread.spread_by_month, spread.SPREAD_BY_MONTH_SQL),
    "public_case_counts": (cases.public_case_counts, cases.PUBLIC_CASE_COUNTS_SQL),
    "prognosis_by_day": (outcomes.prognosis_by_day, outcomes.PROGNOSIS_BY_DAY_SQL),
    "adjusted_physician_effect": (outcomes.adjusted_physician_effect, outcomes.ADJUSTED_PHYSICIAN_EFFECT_SQL),
    "care_summary": (keys.care_summary_by_patient, keys.CARE_SUMMARY_SQL),
    "merge_physicians": (physicians.merge_physicians, physicians.MERGE_PHYSICIANS_SQL),
    "bed_arrival_lag": (lags.bed_arrival_lag, lags.BED_ARRIVAL_LAG_SQL),
    "recreate_patient_beds": (keys.recreate_patient_beds, keys.RECREATE_PATIENT_BEDS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck_for, folder, name):
    job, sql = CASES[name]
    root = data_dir(folder)
    got = job(spark, root).toPandas()
    expected = duck_for(root).execute(sql).df()
    assert_same(got, expected)

