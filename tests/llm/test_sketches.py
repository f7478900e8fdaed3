import random

from pyspark.sql import functions as F

from tests.llm.texts import ODD_TEXTS, documents, sentence
from wardline.llm.sketches import as_text, containment, sketch, with_next


def shingles(text, size=5):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def test_full_share_gives_exact_containment(spark):
    rng = random.Random(1)
    texts = [sentence(rng, rng.choice([1, 4, 5, 6, 50])) for _ in range(30)] + ODD_TEXTS
    pairs = [(a, b if rng.random() < 0.5 else f"{a or ''}\t\n {b or ''}") for a in texts for b in rng.sample(texts, 3)]
    frame = spark.createDataFrame(pairs, "a string, b string").fillna("")
    whole = [sketch(F.col(c), share=1) for c in "ab"]
    rows = frame.select("a", "b", containment(*whole).alias("share"), F.size(whole[0]).alias("n")).collect()
    for r in rows:
        a, b = shingles(r.a), shingles(r.b)
        assert r.share == len(a & b) / min(len(a), len(b))
        assert r.n == len(a)


def test_threshold_estimates_and_merges(spark):
    rng = random.Random(2)
    long, other = sentence(rng, 20_000, 10**6), sentence(rng, 4000, 10**6)
    frame = spark.createDataFrame([(long, " ".join(long.split()[:2000]), other)], "a string, b string, c string")
    a, b, c = (sketch(F.col(x)) for x in "abc")
    row = frame.select(containment(a, b).alias("inside"), containment(a, c).alias("apart"), F.size(a).alias("n"),
                       sketch(F.concat_ws(" ", "a", "c")).alias("both"), F.array_union(a, c).alias("merged"),
                       (as_text(a) == as_text(sketch(F.upper("a")))).alias("same")).first()
    assert row.inside > 0.99 and row.apart < 0.01 and 9700 < row.n < 10_300 and row.same
    assert len(set(row.both) ^ set(row.merged)) <= 4  # the shingles across the seam


def test_likeness_of_short_texts_is_close_to_exact_containment(spark):
    rng = random.Random(4)
    texts = [sentence(rng, rng.randrange(12, 51), 10**6).split() for _ in range(1000)]
    pairs = [(" ".join(t), " ".join(t[:-(len(t) // 4)] + sentence(rng, len(t) // 4, 10**6).split())) for t in texts]
    a, b = (sketch(F.col(c)) for c in "ab")
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", containment(a, b).alias("share")).collect()
    exact = [len(shingles(r.a) & shingles(r.b)) / min(len(shingles(r.a)), len(shingles(r.b))) for r in rows]
    errors = [abs(r.share - e) for r, e in zip(rows, exact, strict=True)]
    assert sum(r.share == 0 for r in rows) < 50 and sum(errors) / len(errors) < 0.15


def test_next_document_for_any_slices(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-50, 10**6), 97)
    docs = documents(spark, [(i, f"text {i}") for i in ids])
    following = dict(zip(sorted(ids), [*sorted(ids)[1:], min(ids)], strict=True))
    for slices in (1, 2, 7, 300):
        rows = with_next(docs, ["doc_id", "text"], slices).collect()
        assert {r.doc_id: r.next.doc_id for r in rows} == following and len(rows) == 97


def test_next_of_single_rows_repeated_ids_and_empty_table(spark):
    one = with_next(documents(spark, ["a"]).selectExpr("*", "1 AS slice"), ["text"]).collect()
    assert [r.next.text for r in one] == ["a"]
    rows = with_next(documents(spark, [(1, "a"), (1, "a"), (None, "n"), (2, "b")]), ["text"], 3).collect()
    assert sorted((r.text, r.next.text) for r in rows)[-1] == ("n", "a") and len(rows) == 4
    assert with_next(documents(spark, []), ["text"]).count() == 0
