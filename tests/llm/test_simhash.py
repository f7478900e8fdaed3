import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.llm.texts import ODD_TEXTS, documents, sentence
from wardline.llm.simhash import forest, keep_one_of_each_group, near_duplicates, near_links


def plain_fingerprint(text, size):
    tokens = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not tokens:
        return 0
    shingles = [b" ".join(tokens[i:i + size]) for i in range(max(1, len(tokens) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """Smallest id reachable, by id."""
    out = {}
    for start in sorted(prints):
        if start in out:
            continue
        todo, out[start] = [start], start
        while todo:
            at = todo.pop()
            for other in prints:
                if other not in out and (prints[at] ^ prints[other]).bit_count() <= distance:
                    out[other] = start
                    todo.append(other)
    return out


def test_documents_equal_brute_force(spark):
    rng = random.Random(7)
    texts = [sentence(rng, rng.choice([1, 2, 3, 4, 30, 300])) for _ in range(60)]
    for base in list(texts[:40]):
        edited = base.split()
        edited[rng.randrange(len(edited))] = "New word É"
        texts += [" \t".join(edited), base.upper()]
    texts += ODD_TEXTS
    rng.shuffle(texts)
    prints = {i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    for distance in (0, 3, 8):
        rows = near_duplicates(documents(spark, texts), max_distance=distance).collect()
        assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
        assert {r.doc_id: r.component_id for r in rows} == plain_components(prints, distance)


def test_links_connect_all_near_fingerprints(spark):
    """Made-up fingerprints in dense groups, chains and pairs at each distance, also all zeros and ones."""
    rng = random.Random(8)
    values = {0, 2**64 - 1, 7, 2**64 - 8}
    for size in [2] * 100 + [30, 400]:
        at = rng.getrandbits(64)
        for _ in range(size):
            values.add(at)
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                at ^= 1 << bit
    prints = dict(enumerate(sorted(values)))
    rows = [(i, int(np.uint64(p).astype(np.int64))) for i, p in prints.items()]
    nodes = spark.createDataFrame(rows, "node long, fingerprint long")
    for distance in (1, 2, 3, 5):
        links = [(r.a, r.b) for r in near_links(nodes, distance).collect()]
        assert all((prints[a] ^ prints[b]).bit_count() <= distance for a, b in links)
        near = {(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= distance}
        assert groups(prints, links) == groups(prints, near)


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_forest_of_a_large_group_is_not_quadratic():
    prints = np.array([1 << i for i in range(60)] + [0], dtype=np.uint64)
    assert len(list(forest(prints, np.arange(61), 2))) == 60


def test_repeated_rows_null_ids_empty_tables_and_clashing_columns(spark):
    large = 1152921504606846977
    assert {r.doc_id for r in near_duplicates(documents(spark, [(large, "a"), (None, "b")], parts=1)).collect()} == {large, None}
    dotted = documents(spark, ["a b", "a b"]).withColumn("a.b", F.lit(1))
    assert [r["a.b"] for r in keep_one_of_each_group(dotted).collect()] == [1]
    texts = [(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (3, "A b\tc d"), (None, "q r s"), (4, None)]
    docs = documents(spark, texts).selectExpr("*", "1 AS node", "2 AS fingerprint", "3 AS component_id")
    rows = near_duplicates(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows) == [(-1, -1), (-1, 3), (3, 3), (4, 4), (5, 3), (5, 3)]
    assert near_duplicates(docs.limit(0)).count() == 0
