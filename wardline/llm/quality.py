"""Scores text quality by logistic regression over hashed word n-grams.

The weights are trained one document at a time with follow-the-regularised-leader
updates, which give each feature its own learning rate and keep the weights of
rare features at zero.  A text's score is the sparse dot product of its features
with the weights, so scoring is one pass over the texts without a shuffle.

Training takes at most ``TRAINING_DOCUMENTS`` labelled documents, chosen by a hash of
their ids, and none over ``TRAINING_BYTES``; that bounds what the driver holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashing import chunks, word_features
from .tables import read_corpus, text_bytes

BITS = 18
TRAINING_DOCUMENTS = 10_000
TRAINING_BYTES = 100_000
PASSES = 3
THRESHOLD = 0.3


class FollowTheRegularisedLeader:
    """Logistic regression with an intercept, at the last place of its weights."""

    def __init__(self, size: int, rate: float = 30.0, smoothing: float = 1.0, l1: float = 0.001, l2: float = 0.01):
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2
        self.pull, self.squares = np.zeros(size + 1), np.zeros(size + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        pull = self.pull[at]
        scale = (self.smoothing + np.sqrt(self.squares[at])) / self.rate + self.l2
        return -np.sign(pull) * np.maximum(0, np.abs(pull) - self.l1) / scale

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        at, values = np.append(features, len(self.pull) - 1), np.append(values, 1.0)
        weights = self.weights(at)
        slope = (probability(weights @ values) - label) * values
        squares = self.squares[at] + slope**2
        self.pull[at] += slope - (np.sqrt(squares) - np.sqrt(self.squares[at])) / self.rate * weights
        self.squares[at] = squares


def probability(logit):
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def sparse(bodies: list[bytes], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each document's features, once each, with their summed shares."""
    for body in bodies:
        _, features, shares = word_features([body], bits)
        features, place = np.unique(features, return_inverse=True)
        yield features, np.bincount(place, weights=shares, minlength=len(features))


def train_quality(docs: DataFrame, labels: DataFrame, bits: int = BITS, documents: int = TRAINING_DOCUMENTS,
                  most_bytes: int = TRAINING_BYTES) -> np.ndarray:
    """Weights learnt from ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``; others are ignored.

    The sample is bounded: about ``documents`` of them, and none of more than ``most_bytes`` bytes.
    """
    known = labels.filter("label IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "label")
    part = min(1.0, documents / max(1, known.count()))
    spot = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    chosen = known.filter(spot < int(part * 1_000_000)).withColumn("spot", F.xxhash64("id", F.lit(1)))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(sparse(batch["body"].tolist(), bits))
            yield pd.DataFrame({"spot": batch["spot"], "label": batch["label"],
                                "features": [f.astype("<u4").tobytes() for f, _ in found],
                                "values": [v.astype("<f4").tobytes() for _, v in found]})

    examples = (text_bytes(docs).join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
                .filter(F.length("body") <= most_bytes).select("spot", "label", "body")
                .mapInPandas(extract, "spot long, label int, features binary, values binary").collect())
    model = FollowTheRegularisedLeader(1 << bits)
    examples = [(np.frombuffer(r.features, "<u4").astype(np.int64), np.frombuffer(r["values"], "<f4").astype(float), r.label)
                for r in sorted(examples)]
    for _ in range(PASSES):
        for features, values, label in examples:
            model.learn(features, values, label)
    return model.weights().astype(np.float32)


def quality_score(spark: SparkSession, weights: np.ndarray) -> Callable[[Column], Column]:
    """A function from a text column to the probability of label 1; a text without words gets the base rate."""
    shared = spark.sparkContext.broadcast(weights)
    bits = (len(weights) - 1).bit_length() - 1

    def score(texts: pd.Series) -> pd.Series:
        table, logits = shared.value, [np.empty(0)]
        for bodies in chunks(texts.tolist()):
            document, features, shares = word_features(bodies, bits)
            logits.append(np.bincount(document, weights=table[features] * shares, minlength=len(bodies)) + table[-1])
        return pd.Series(probability(np.concatenate(logits)))

    scored = F.pandas_udf(score, "double")
    return lambda text: scored(F.coalesce(text.cast("binary"), F.lit(b"")))


def held_out(folds: int, fold: int):
    """True for the ids kept from training: those whose decimal text has a CRC-32 equal to ``fold`` modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learnt from four fifths of the labelled ones."""
    docs, labels = read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels")
    weights = train_quality(docs, labels.filter(~held_out(5, 0)).select("doc_id", F.col("quality").alias("label")))
    scored = docs.select("doc_id", quality_score(spark, weights)(F.col("text")).alias("score"))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
