"""Small invented corpora for the tests."""

import random

from pyspark.sql import types as T

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                     T.StructField("n_chars", T.LongType())])


def documents(spark, texts, first_id=0, parts=3):
    """Texts as a documents table with ids from ``first_id`` on, or (id, text) pairs as given."""
    rows = [t if isinstance(t, tuple) else (first_id + i, t) for i, t in enumerate(texts)]
    rows = [(i, t, "en", "src", None if t is None else len(t)) for i, t in rows]
    return spark.createDataFrame(rows, DOCS).repartition(parts) if rows else spark.createDataFrame([], DOCS)


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


ODD_TEXTS = [None, "", " ", "\n\n", "a", "É", "...", "word " * 30_000, "x" * 200_000, "same text", "same text"]
