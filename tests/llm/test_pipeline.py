import random

import pytest

import corpus_pipeline
from tests.llm.texts import DOCS, ODD_TEXTS, sentence
from wardline.llm.tables import read_corpus

BENCHMARK = "one two three four five six seven eight nine ten eleven"
LINE = "a line of text that every one of these documents has"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A made-up corpus: 0-199 clean, 200-299 junk, 300-309 copies, 310-319 leaked benchmark text, then odd texts."""
    rng = random.Random(1)
    clean = [sentence(rng, 60, 5000) for _ in range(200)]
    junk = [sentence(rng, 30).replace(" ", "!! ") for _ in range(100)]
    copies = [f"{LINE}\n{text}" for text in clean[:10]]
    leaks = [f"{sentence(rng, 30, 5000)} {BENCHMARK.upper()} {sentence(rng, 30, 5000)}" for _ in range(10)]
    texts = [*clean, *junk, *copies, *leaks, *ODD_TEXTS]
    rows = [(i, t, None, "s" if i % 2 else None, None) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, (None, clean[5], None, None, None)], DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in range(0, 300, 2)]
    spark.createDataFrame([*labels, (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, BENCHMARK), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_out_its_cases(spark, root):
    docs = read_corpus(spark, root, "documents")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == DOCS.names
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = set(range(200))
    assert clean <= set(left["quality"]) and not set(range(200, 300)) & set(left["quality"])
    assert [LINE in left["lines"][i] for i in range(300, 310)] == [False] * 9 + [True]
    assert clean <= set(left["near_duplicates"]) and not set(range(300, 309)) & set(left["near_duplicates"])
    assert set(range(310, 320)) <= set(left["near_duplicates"]) and not set(range(310, 320)) & set(left["benchmarks"])
    assert clean <= set(left["benchmarks"])


def test_run_packs_what_is_left_and_takes_empty_tables(spark, root, tmp_path):
    pieces = corpus_pipeline.run(spark, root)
    assert set(range(200)) <= {r.doc_id for r in pieces.collect()}
    for name in ("documents", "labels", "benchmark"):
        read_corpus(spark, root, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_leave_extra_columns_alone(spark, root):
    docs = read_corpus(spark, root, "documents").filter("doc_id < 30").selectExpr("*", "1 AS keys", "2 AS body", "3 AS result", "4 AS node")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
    assert docs.agg({"keys": "max", "body": "max", "result": "max", "node": "min"}).first()[0] is not None
    assert docs.columns[-4:] == ["keys", "body", "result", "node"]
