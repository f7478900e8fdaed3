import random
from collections import defaultdict

from tests.llm.texts import ODD_TEXTS, documents
from wardline.llm.line_dedup import CuckooFilter, LineIndex, dedup_lines, drop_lines


def brute_force(texts, min_documents, min_chars):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or len(holders[key(line)]) < min_documents
                or max(holders[key(line)]) == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def corpus(seed, first_id=0):
    rng = random.Random(seed)
    lines = ["é" * 7, "É" * 8, "short", "", " " * 12, *(f"line number {i}" for i in range(40))]
    texts = ["\n".join(rng.choice(["{}", " {}\t", "\r{}", " {}"]).format(rng.choice([str, str.upper])(rng.choice(lines)))
                       for _ in range(rng.randrange(6))) for _ in range(60)]
    return {first_id + i: t for i, t in enumerate(texts + ODD_TEXTS)}


def result(rows):
    return {r.doc_id: (r.text, *r.lines) for r in rows.collect()}


def test_equals_brute_force(spark):
    texts = corpus(1)
    want = brute_force(texts, 4, 8)
    assert sum(n for _, _, n in want.values()) > 30
    assert result(dedup_lines(documents(spark, texts.items()), 4, 8)) == want


def test_documents_can_be_added_and_deleted(spark):
    old, new = corpus(2), corpus(3, 1000)
    gone = dict(list(old.items())[::3] + list(new.items())[::4])
    index = LineIndex.empty(spark, 4, 8).insert(documents(spark, old.items())).insert(documents(spark, new.items()))
    both = documents(spark, [*old.items(), *new.items()])
    assert result(drop_lines(both, index.surplus(), 8)) == brute_force(old | new, 4, 8)
    index = index.delete(documents(spark, gone.items()))
    left = {i: t for i, t in (old | new).items() if i not in gone}
    assert result(drop_lines(documents(spark, left.items()), index.surplus(), 8)) == brute_force(left, 4, 8)


def test_filter_never_forgets_a_key_and_grows():
    rng = random.Random(4)
    keys = [rng.randbytes(16) for _ in range(3000)]
    table = CuckooFilter(buckets=256)
    table.insert(keys)
    table = CuckooFilter(table.state())
    assert table.contains(keys).all() and len(table.tables) > 1
    assert table.contains([rng.randbytes(16) for _ in range(10_000)]).mean() < 0.01
    table.delete(keys[:1500])
    assert table.contains(keys[1500:]).all()
    assert table.contains(keys[:1500]).mean() < 0.01
    table.delete(keys[1500:])
    assert not table.tables.any()


def test_repeated_rows_null_ids_empty_tables_and_clashing_columns(spark):
    line = "the same line of text"
    docs = documents(spark, [(1, line), (1, line), (None, line), (2, line), (3, None)]).selectExpr("*", "1 AS key", "2 AS n_lines")
    rows = dedup_lines(docs, 2, 8).collect()
    assert sorted((r.doc_id or 0, r.text, r.lines.n_dropped) for r in rows) == [(0, line, 0), (1, "", 1), (1, "", 1), (2, line, 0), (3, "", 0)]
    assert dedup_lines(docs.limit(0), 2, 8).count() == 0
