"""A brute-force, one-statement-at-a-time model of the stay feed, used to check the Spark replay.

It follows the rules literally with Python dictionaries, so it is only fit for
small inputs.
"""

from __future__ import annotations

import pandas as pd


def _none(v):
    if v is None or v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def replay(feed: pd.DataFrame, stays: pd.DataFrame, beds: pd.DataFrame, admissions: pd.DataFrame):
    """Returns (inserts, stays, admissions, firings) as lists of dicts / dicts after replaying ``feed``."""
    feed = feed.drop_duplicates(subset=["change_id"]).copy()
    feed["kind"] = feed["change_kind"].str.strip().str.lower()
    known_beds = {int(b) for b in beds["bed_id"].dropna()}
    table = {int(r.patient_bed_id): {"bed_id": _none(r.bed_id), "patient_id": _none(r.patient_id),
                                     "start_date": _none(r.start_date), "end_date": _none(r.end_date)}
             for r in stays.itertuples()}
    adm = {int(r.admission_id): {c: _none(getattr(r, c)) for c in admissions.columns} for r in admissions.itertuples()}
    adm_by_patient: dict[int, list[int]] = {}
    for aid, row in adm.items():
        adm_by_patient.setdefault(row["patient_id"], []).append(aid)
    next_id = max(table) + 1 if table else 1
    statement_time = feed.groupby("statement_id")["changed_at"].min()
    order = sorted(statement_time.index, key=lambda s: (statement_time[s], s))
    inserts_out, firings = [], []
    for sid in order:
        rows = feed[feed["statement_id"] == sid]
        ins = rows[rows["kind"] == "insert"].sort_values("change_id")
        bad = any(_none(b) is None or int(b) not in known_beds for b in ins["bed_id"])
        for r in ins.itertuples():
            rec = {"change_id": r.change_id, "statement_id": sid, "bed_id": _none(r.bed_id),
                   "patient_id": _none(r.patient_id), "start_date": _none(r.start_date),
                   "end_date": _none(r.end_date), "accepted": not bad, "patient_bed_id": None}
            if not bad:
                rec["patient_bed_id"] = next_id
                table[next_id] = {k: rec[k] for k in ("bed_id", "patient_id", "start_date", "end_date")}
                next_id += 1
            inserts_out.append(rec)
        ups = rows[rows["kind"] == "update"].sort_values("change_id")
        applied = []
        for r in ups.itertuples():
            pid = _none(r.patient_bed_id)
            if pid is None or int(pid) not in table:
                continue
            table[int(pid)] = {"bed_id": _none(r.bed_id), "patient_id": _none(r.patient_id),
                               "start_date": _none(r.start_date), "end_date": _none(r.end_date)}
            applied.append((int(pid), r.change_id, _none(r.patient_id), _none(r.end_date)))
        if not applied:
            continue
        patients = {p for _, _, p, _ in applied if p is not None}
        fired = any(v["patient_id"] in patients and v["end_date"] is not None for v in table.values())
        changed = 0
        if fired:
            for p in patients:
                best = max((a for a in applied if a[2] == p), key=lambda a: (a[0], a[1]))
                for aid in adm_by_patient.get(p, []):
                    adm[aid]["discharge_date"] = best[3]
                    changed += 1
        firings.append({"statement_id": sid, "changed_at": statement_time[sid], "patients": len(patients),
                        "fired": fired, "admissions_changed": changed})
    stays_out = [{"patient_bed_id": k, **v} for k, v in table.items()]
    return inserts_out, stays_out, list(adm.values()), firings
