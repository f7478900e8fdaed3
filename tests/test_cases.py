"""Symptoms that occur together, against counting every set of every patient."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import prod

import pandas as pd
import pytest

from tests.conftest import data_dir
from wardline.plans.cases import symptom_patterns


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_symptom_patterns_equal_brute_force(spark, folder):
    root = data_dir(folder)
    rows, admissions = (pd.read_parquet(f"{root}/{t}.parquet") for t in ("patient_symptom", "admission"))
    dead = set(admissions.patient_id[admissions.discharge_type.fillna("").str.rstrip(" ").str.lower() == "dead"])
    patients = {p: sorted(set(s)) for p, s in rows.groupby("patient_id").symptom_id}
    have, died = Counter(), Counter()
    for patient, symptoms in patients.items():
        for size in range(1, len(symptoms) + 1):
            for pattern in combinations(symptoms, size):
                have[pattern] += 1
                died[pattern] += patient in dead
    total = len(patients)
    want = {p: (n, died[p], n / (total * prod(have[s,] / total for s in p))) for p, n in have.items() if len(p) > 1 and 100 * n >= total}
    got = {tuple(r.symptom_ids): (r.patients, r.died, r.lift) for r in symptom_patterns(spark, root).collect()}
    assert got.keys() == want.keys() and len(want) > 0
    assert all(got[p] == pytest.approx(want[p]) for p in want)
