import math
import random

import numpy as np
import pytest

from tests.conftest import data_dir
from wardline.llm.whitening import deviations, largest_eigenpairs, whiten, whitening_report

SCHEMA = "vec_id long, embedding array<float>, label int"


def check(got, rows, components=4):
    """Compares with numpy's own eigenvectors of the covariance matrix."""
    whole = {i: tuple(math.floor(256 * x) for x in v) for i, v in rows}
    fit = np.array(sorted(set(whole.values())), dtype=float)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    sums = [sum(int(x) for x in column) for column in fit.T]
    found = {(r.vec_id, r.component): r for r in got}
    assert len(got) == len(found) == len(whole) * components
    signs = {}
    for (i, component), r in found.items():
        at = component - 1
        want = (np.array(whole[i]) - fit.mean(axis=0)) @ axes[:, at] / math.sqrt(values[at])
        if abs(want) > 0.1:
            signs.setdefault(component, math.copysign(1, want * r.whitened))
            assert r.whitened == pytest.approx(signs[component] * want, abs=1e-9)
        assert r.n == len(fit) and r.deviation == sum((len(fit) * x - s) ** 2 for x, s in zip(whole[i], sums, strict=True))
        assert r.explained == pytest.approx(values[at] / fit.var(axis=0).sum(), rel=1e-10)
        assert r.identity_error < 1e-10


def test_report_equals_a_plain_eigenvalue_solver(spark):
    root = data_dir("sf0.001")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    check(whitening_report(spark, root).collect(), rows)


def test_odd_vectors(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.1 * (k + 1)) for k in range(6)], 1) for i in range(200)]
    repeated = [(200 + i, rows[0][1], None) for i in range(100)]
    odd = [(-1, None, 1), (-2, [None] * 6, 1), (-3, [float("nan")] * 6, 2), (-4, [float("inf")] * 6, 2), (-5, [], 1)]
    vectors = spark.createDataFrame(rows + repeated + odd, SCHEMA).selectExpr("*", "1 AS x", "2 AS n")
    check(whiten(vectors, 3).collect(), [(i, v) for i, v, _ in rows + repeated], 3)
    assert whiten(vectors.filter("vec_id >= 200")).count() == 0
    assert whiten(vectors.limit(0)).count() == 0


def test_vectors_in_a_plane_have_two_components(spark):
    rng = random.Random(6)
    rows = [(None, [rng.randrange(9) / 256, 0.0, rng.randrange(5) / 256, 0.5], 1) for _ in range(80)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component for r in got} == {1, 2} and len(got) == 160


@pytest.mark.parametrize("values", [[5.0] * 3 + [1.0] * 97, [2.0 ** -i for i in range(90)], [1e9, 1.0, 1.0, 0.5] + [0.1] * 60, [3.0, 2.0]])
def test_eigenpairs_with_ties_and_wide_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(7).normal(size=(len(values),) * 2))[0]
    full = turn * values @ turn.T
    found, axes = largest_eigenpairs(lambda block: full @ block, len(values), 4)
    assert found == pytest.approx(values[:4], abs=1e-12 * values[0])
    assert abs(full @ axes - axes * found).max() < 1e-12 * values[0]
    assert abs(axes.T @ axes - np.eye(len(found))).max() < 1e-10


def test_deviations_beyond_a_long_are_null():
    x, sums = np.array([[2 ** 22, 0], [0, 1]]), np.array([0, 0])
    assert deviations(x, 1 << 10, sums) == [None, 1 << 20]
    assert deviations(x, 3, sums) == [9 * 2 ** 44, 9]
