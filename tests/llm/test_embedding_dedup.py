import numpy as np
import pytest

from tests.conftest import data_dir
from wardline.llm.embedding_dedup import near_vector_report, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_groups(rows, least):
    """Expected ``(n_links, component_id)`` by id, from all pairs."""
    usable = {i: (np.array(v, np.float32).astype(float), label) for i, v, label in rows
              if v is not None and label is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    links = {i: set() for i, _, _ in rows}
    ids = list(usable)
    unit = np.stack([usable[i][0] / np.linalg.norm(usable[i][0]) for i in ids])
    for a, b in np.argwhere(unit @ unit.T >= least):
        if ids[a] != ids[b] and usable[ids[a]][1] == usable[ids[b]][1]:
            links[ids[a]].add(ids[b])
    out = {}
    for start in sorted(links):
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in out:
                out[at] = (len(links[at]), start)
                todo.extend(links[at])
    return out


def near(rng, vector, noise):
    return [float(x) for x in np.array(vector) + rng.normal(0, noise / np.sqrt(len(vector)), len(vector))]


@pytest.mark.parametrize("block", [1024, 16])
def test_groups_equal_brute_force(spark, block):
    """Dense groups, loose ones, chains, exact copies and scaled copies, with whole groups and with groups cut into blocks."""
    rng = np.random.default_rng(1)
    rows = []

    def add(vector, label):
        rows.append((int(rng.integers(1 << 40)), [float(x) for x in vector], label))

    for size, noise in [(1, 0)] * 150 + [(2, 0.14)] * 40 + [(60, 0.05), (70, 0.1), (40, 0.14), (30, 0.2), (50, 0)]:
        centre = rng.normal(size=32)
        centre /= np.linalg.norm(centre)
        for _ in range(size):
            add(near(rng, centre, noise), int(rng.integers(2)))
    at = rng.normal(size=32) / 6
    for _ in range(40):
        at = np.array(near(rng, at, 0.12))
        add(at * rng.uniform(0.1, 9), 1)
    rows += [(-i, v, label) for i, (v, label) in enumerate([(None, 1), ([None] * 32, 1), ([0.0] * 32, 1), ([0.0] * 32, 1),
                                                            ([float("nan")] * 32, 2), (rows[0][1], None), (rows[0][1], None), ([], 1)])]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS part", "2 AS component_id"), block=block).collect()
    want = plain_groups([(i, v or None, label) for i, v, label in rows], 0.98)
    assert len(got) == len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    same = sum((r.n_links, r.component_id) == want[r.vec_id] for r in got)
    assert same == len(rows)


def test_report_finds_the_links_of_all_pairs(spark):
    root = data_dir("odd")
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_vector_report(spark, root).collect()} == plain_groups(rows, 0.98)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    vector = [0.5, -0.25, 1.0]
    rows = [(5, vector, 1), (5, vector, 1), (None, vector, 1), (3, [2 * x for x in vector], 1), (4, vector, 2), (6, [1.0, 2.0], 1)]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or -1, r.n_links, r.component_id or -1) for r in got) == [
        (-1, 0, -1), (3, 1, 3), (4, 0, 4), (5, 1, 3), (5, 1, 3), (6, 0, 6)]
    assert near_vectors(spark.createDataFrame(rows, SCHEMA).limit(0)).count() == 0
