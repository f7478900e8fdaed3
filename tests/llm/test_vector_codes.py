import hashlib
import math
import random

import numpy as np

from tests.conftest import data_dir
from wardline.llm.vector_codes import SlicedEntries, compress, decode, learn_codebooks, vector_code_report

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts, size, rounds):
    """Expected rows, by comparing each part with every entry."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda at: kept[at][0])[:size]
    books = [[cut[at][p] for at in first] for p in range(parts)]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), at) for at, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            own = [nearest(c[p], p)[1] for c in cut]
            means = []
            for at, entry in enumerate(books[p]):
                near = [c[p] for c, o in zip(cut, own, strict=True) if o == at]
                means.append([sum(column) // len(near) for column in zip(*near, strict=True)] if near else entry)
            books[p] = means
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [[nearest(c[p], p) for p in range(parts)] for c in cut]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {}
    for (_, _, label), error in zip(kept, errors, strict=True):
        by_label[label] = by_label.get(label, 0) + error
    return sorted((i, "".join(f"{at:02x}" for _, at in f), error, by_label[label], digest)
                  for (i, _, label), f, error in zip(kept, found, errors, strict=True))


def test_nearest_entries_equal_brute_force():
    rng = np.random.default_rng(1)
    for size, spread in [(1, 5), (2, 3), (64, 2), (64, 300), (40, 5000)]:
        entries, points = rng.integers(-spread, spread, (size, 3)), rng.integers(-2 * spread, 2 * spread, (400, 3))
        distance = ((points[:, None] - entries) ** 2).sum(axis=2)
        entry, found = SlicedEntries(entries).nearest(points)
        assert (entry == distance.argmin(axis=1)).all() and (found == distance.min(axis=1)).all()


def test_few_candidates_are_compared():
    rng = np.random.default_rng(2)
    masks = SlicedEntries(rng.integers(-100, 100, (64, 4))).candidates(rng.integers(-100, 100, (1000, 4)))
    assert np.bitwise_count(masks).mean() < 16


def test_odd_vectors_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.5, rng.gauss(0, 0.2), -0.0, 3.99]) for _ in range(8)], rng.choice([None, 1, 2])) for i in range(150)]
    rows += [(150 + i, rows[i][1], None) for i in range(30)]
    rows += [(-1, None, 1), (-2, [None] * 8, 1), (-3, [float("nan")] * 8, 2), (-4, [float("-inf")] + [0.0] * 7, None), (-5, [], 1), (-6, [0.5], 1)]
    rng.shuffle(rows)
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS code", "2 AS error")
    got = sorted(map(tuple, compress(vectors, parts=2, entries=20).collect()))
    want = plain_codes([(i, None if v is not None and len(v) < 8 else v, label) for i, v, label in rows], 2, 20, 2)
    assert got == want
    assert compress(vectors.limit(0)).count() == 0


def test_report_equals_brute_force(spark):
    root = data_dir("sf0.001")
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    assert sorted(map(tuple, vector_code_report(spark, root).collect())) == plain_codes(rows, 16, 64, 2)


def test_codes_stand_for_near_vectors(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(16)], 1) for i in range(300)] + [(300, [1e30] * 16, 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    books = learn_codebooks(vectors, parts=8)
    codes = {r.vec_id: r for r in compress(vectors, parts=8).collect()}
    for (i, vector, _), found in zip(rows[:300], decode([codes[i].code for i in range(300)], books), strict=True):
        assert sum((math.floor(256 * a) - 256 * b) ** 2 for a, b in zip(vector, found, strict=True)) == codes[i].error
    assert codes[300].error >= 0
