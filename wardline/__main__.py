"""Run one job from the command line and write its result.

    python -m wardline unoccupied_beds /data/hospital --out /data/reports/unoccupied_beds
    python -m wardline conditions_and_prognosis_from_store /data/hospital --key-file /secure/history.key \\
        --store /data/hospital/medical_history_encrypted --out /data/reports/prognosis

    python -m wardline load_hospital /data/files --key-file /secure/history.key --tables /data/hospital

Without ``--out`` the first rows are printed.  Keys are read from a file, never
from the command line, so they do not appear in process listings.
"""

from __future__ import annotations

import argparse
from inspect import signature

from .plans import (admissions, beds, cases, integrity, keys, lags, loads, outcomes, parents, patients, physicians, reports, risk,
                    spread, stays)
from .session import build_session
from .streaming import bed_assignments, stay_feed, validation

JOBS = {
    f.__name__: f for f in (
        admissions.admission_length_of_stay, admissions.admissions_by_week, admissions.approx_length_of_stay_percentiles,
        admissions.emergency_admissions, admissions.length_of_stay_by_admission_type, admissions.open_admissions,
        admissions.discharge_lag, admissions.readmissions, beds.arrange_beds, beds.daily_bed_census,
        loads.load_patient_examinations, patients.infection_clusters, patients.patient_timeline, risk.death_risk,
        beds.bed_turnover, beds.beds_in_use, beds.beds_never_used, beds.double_booked_beds,
        beds.free_beds_by_care_level, beds.open_stays, beds.patients_with_closed_stays, beds.stay_admission_mismatch,
        beds.unoccupied_beds, integrity.column_width_violations, integrity.domain_violations,
        integrity.duplicate_keys, integrity.orphan_rows, keys.recreate_patient_beds, keys.reload_admission_keys,
        loads.import_patients, loads.load_addresses, loads.load_admissions, loads.load_beds,
        loads.load_medical_conditions, loads.load_patient_addresses, loads.load_patient_beds, loads.load_physicians,
        loads.load_treatment_results, loads.load_treatments, patients.admission_patient_ages,
        patients.implausible_ages, patients.patient_ages, patients.underage_admissions,
        reports.approx_distinct_patients_by_state, reports.conditions_and_prognosis, reports.patient_distribution,
        reports.patients_by_city, reports.patients_missing_address, reports.physician_treatment_effect,
        reports.physicians_without_courses, reports.prognosis_by_condition, reports.treatment_effect_by_physician,
        reports.treatment_effect_by_treatment, reports.unused_conditions, stays.apply_stay_changes,
        stays.guard_bed_assignments, stays.replay_stays, stays.trigger_firings,
        bed_assignments.stream_bed_assignments, stay_feed.stream_bed_occupancy, stay_feed.stream_discharges,
        validation.stream_admission_validation, validation.stream_treatment_result_validation,
        loads.load_hospital, loads.load_verdicts, parents.reload_parents, spread.spread_by_month, lags.bed_arrival_lag,
        lags.arrival_lag_percentiles, physicians.merge_physicians, cases.public_case_counts, cases.symptom_patterns,
        outcomes.prognosis_by_day, outcomes.adjusted_physician_effect, keys.care_summary)
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wardline", description="Run one hospital-records job.")
    parser.add_argument("job", choices=sorted([*JOBS, "conditions_and_prognosis_from_store"]))
    parser.add_argument("root", help="folder holding one Parquet table per name")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--tables", help="folder for the tables that the job writes (a new one), such as a loaded database")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--partitions", type=int, help="shuffle partitions; by default spark.sql.shuffle.partitions as submitted, or Spark's own")
    parser.add_argument("--key-file", help="file holding the 16, 24 or 32 byte AES key, for keyed jobs")
    parser.add_argument("--store", help="encrypted medical-history table, for conditions_and_prognosis_from_store")
    args = parser.parse_args(argv)
    takes = signature(JOBS[args.job]).parameters if args.job in JOBS else {}
    if args.tables and "out_dir" not in takes:
        parser.error(f"{args.job} writes no tables")
    if args.job == "load_hospital" and not args.tables:
        parser.error("load_hospital needs --tables, the folder that becomes the database")

    spark = build_session(master=args.master, shuffle_partitions=args.partitions, extra={"spark.ui.showConsoleProgress": "false"})
    key = open(args.key_file, "rb").read().strip() if args.key_file else None
    if args.job == "conditions_and_prognosis_from_store":
        result = reports.conditions_and_prognosis_from_store(spark, spark.read.parquet(args.store), args.root, key)
    else:
        given = {"key": key, "out_dir": args.tables}
        result = JOBS[args.job](spark, args.root, **{name: value for name, value in given.items() if name in takes})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
