import random

from wardline.operators.components import connected_components


def expected(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root if find(x) != x}


def components(spark, pairs):
    rows = connected_components(spark.createDataFrame(pairs, "x long, y long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_equals_union_find_on_random_links(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    assert components(spark, pairs) == expected(pairs)


def test_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 160)] + [(99, 159)]
    rng = random.Random(6)
    pairs = [p if rng.random() < 0.5 else p[::-1] for p in chain + star]
    rng.shuffle(pairs)
    assert components(spark, pairs) == expected(pairs)


def test_no_links_self_links_and_nulls(spark):
    assert components(spark, []) == {}
    assert components(spark, [(4, 4), (None, 3), (3, None)]) == {}
