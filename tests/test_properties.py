"""Property tests: validation against a plain-Python statement of the rules, on generated rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wardline.model import ADDRESS, PATIENT
from wardline.operators.validation import load_validated
from wardline.plans.loads import validate_addresses, validate_patients

CLOCK = dt.datetime(2022, 1, 1)

texts = st.one_of(st.none(), st.sampled_from(["M", "F", "m", "f ", " M", "X", "", "female", "F  "]))
names = st.one_of(st.none(), st.text(alphabet="ab ", max_size=55))
births = st.one_of(st.none(), st.sampled_from(["", "unknown", "00/00/0000"]),
                   st.dates(min_value=dt.date(1850, 1, 1), max_value=dt.date(2030, 12, 31)).flatmap(
                       lambda d: st.sampled_from([d.isoformat(), d.strftime("%Y/%m/%d"), f" {d.isoformat()} "])))
patients = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 30)), names, names, births, texts), max_size=40)


def expected_patient_rules(rows):
    """The patient rules written out row by row."""
    counts = {}
    for r in rows:
        if r[0] is not None:
            counts[r[0]] = counts.get(r[0], 0) + 1
    out = []
    for pid, first, last, birth, sex in rows:
        v = set()
        if pid is None:
            v.add("not_null")
        if pid is not None and counts[pid] > 1:
            v.add("primary_key")
        if any(x is not None and len(x.rstrip(" ")) > 50 for x in (first, last)) or (
                sex is not None and len(sex.rstrip(" ")) > 10):
            v.add("max_length")
        parsed = None
        if birth is not None:
            text = birth.strip()
            for fmt in ("%Y-%m-%d", "%Y/%m/%d"):
                try:
                    if len(text) == 10:
                        parsed = dt.datetime.strptime(text, fmt).date()
                        break
                except ValueError:
                    pass
            if parsed is None:
                v.add("bad_date")
        if parsed is not None:
            hours = (CLOCK.date() - parsed).days * 24
            age = int(hours / 8766)
            if age >= 150:
                v.add("chk_age")
        if sex is not None and sex.rstrip(" ").lower() not in ("m", "f"):
            v.add("chk_gender")
        out.append((pid, first, last, parsed, sex, tuple(sorted(v))))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=patients)
def test_patient_rules_match_plain_statement(spark, rows):
    got = validate_patients(spark.createDataFrame(rows, PATIENT.schema), CLOCK).collect()
    got_rows = sorted((tuple(r[:5]) + (tuple(r["violations"]),) for r in got), key=repr)
    assert got_rows == sorted(expected_patient_rules(rows), key=repr)


zips = st.one_of(st.none(), st.integers(-99999, 999999))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(1, 20), names, names, names, zips), max_size=30))
def test_quarantine_and_table_together_equal_input(spark, rows):
    out = load_validated(validate_addresses(spark.createDataFrame(rows, ADDRESS.schema)),
                         tempfile.mkdtemp(prefix="run-") + "/address")
    written = sorted((tuple(r[:5]) for r in out.collect()), key=repr)
    assert written == sorted(rows, key=repr)
    for r in out.collect():
        zip_ok = r["zip_code"] is None or len(str(r["zip_code"])) == 5
        assert ("chk_length" in r["violations"]) == (not zip_ok)
