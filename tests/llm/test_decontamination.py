import random
import re

from tests.llm.texts import ODD_TEXTS, documents, sentence
from wardline.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(texts, items, size):
    out = {}
    for doc_id, text in texts:
        tokens, hit, found = split(text), set(), set()
        for item_id, item in items:
            want = split(item)
            for window in {tuple(want[i:i + size]) for i in range(max(1, len(want) - size + 1))} - {()}:
                for at in range(len(tokens) - len(window) + 1):
                    if tuple(tokens[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item_id))
        out[doc_id] = (len(tokens), sorted(hit), sorted(found))
    return out


def test_equals_brute_force_in_one_block_and_in_many(spark):
    rng = random.Random(3)
    items = [(i, sentence(rng, n, 30)) for i, n in enumerate([1, 2, 4, 5, 6, 9, 14, 30, 30])]
    items += [(9, None), (10, ""), (11, "--"), (3, sentence(rng, 7, 30)), (12, "Ünder É ünder É ünder")]
    texts = [sentence(rng, rng.randrange(60), 30) for _ in range(120)]
    texts += [f"{sentence(rng, 9)}. {items[k][1].upper()}, {sentence(rng, 9)}" for k in (4, 5, 6, 7, 8)]
    texts += ["xx, Ünder É Ünder É Ünder É ünder", *ODD_TEXTS]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    want = brute_force(list(enumerate(texts)), items, 5)
    assert sum(bool(hit) for _, hit, _ in want.values()) > 10
    for block_windows in (10**6, 20):
        rows = find_contamination(docs, benchmark, size=5, block_windows=block_windows).collect()
        assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in rows} == want
        assert len(rows) == len(texts)


def test_empty_tables_and_clashing_columns(spark):
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    docs = documents(spark, ["x a b c"]).selectExpr("*", "1 AS hit", "2 AS n_words", "3 AS body")
    assert find_contamination(docs, benchmark).first().hit == [1, 2, 3]
    assert find_contamination(docs, benchmark.limit(0)).first().hit == []
    assert find_contamination(docs.limit(0), benchmark).count() == 0
