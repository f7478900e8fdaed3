"""Identifies languages by error-correcting output codes.

Every language gets a codeword of bits.  For each bit a binary classifier over
letter trigrams tells the languages with a 1 from those with a 0 there, and the
language whose codeword costs the least, each bit weighted by how sure its
classifier is, is chosen.  As codewords differ in many bits, some classifiers may
err without changing the answer.  Texts whose two best languages cost nearly the
same are flagged as ambiguous.

The classifiers are naive Bayes models, whose only parameters are trigram counts
per language: Spark sums them over the sample, and the driver receives one
fixed-size row per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashing import chunks, letter_trigrams
from .quality import held_out
from .tables import read_corpus

TRIGRAMS = 1 << 16
CODE_BITS = 15
TRAINING_DOCUMENTS = 2_000  # per language, about
SHARPNESS = 8.0  # turns mean log odds, which lie between -1 and 1, into margins
AMBIGUOUS = 0.7
UNDETERMINED = "und"

_NOT_LETTER = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def letters(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "replace").translate(_NOT_LETTER)


def codewords(languages: int, bits: int = CODE_BITS, seed: int = 1) -> np.ndarray:
    """Codewords of -1 and 1 (a row per language): of many random sets that in which the closest two differ most.

    No column is constant unless there is only one language.
    """
    rng, best, most = np.random.default_rng(seed), None, -1
    bits = max(bits, 2 * languages.bit_length())
    for _ in range(500):
        code = rng.choice([-1, 1], size=(languages, bits))
        code[0, np.abs(code.sum(axis=0)) == languages] *= -1
        apart = (bits - code @ code.T) // 2 + bits * np.eye(languages, dtype=int)
        if apart.min() > most:
            best, most = code, apart.min()
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # bits x trigrams: how much more likely a trigram is if the bit is 1

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Each language's share of belief (rows add up to 1), from the classifiers' margins (texts x bits)."""
        loss = np.logaddexp(0, -margins[:, None, :] * self.code).sum(axis=2)
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return belief / belief.sum(axis=1, keepdims=True)


def train_languages(docs: DataFrame, documents: int = TRAINING_DOCUMENTS, bits: int = CODE_BITS) -> LanguageModel:
    """Learns from ``text`` and ``lang``; each language gives about ``documents`` whole texts, chosen by a hash of their ids."""
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").count().select("lang", (F.lit(documents) / F.col("count")).alias("part"))
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                grams, _ = letter_trigrams([letters(text)])
                seen[lang] = seen.get(lang, 0) + np.bincount(grams, minlength=TRIGRAMS)
        if seen:
            yield pd.DataFrame({"lang": list(seen), "counts": [c.astype("<i8").tobytes() for c in seen.values()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, "<i8") for c in rows["counts"])
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "counts": [total.tobytes()]})

    schema = "lang string, counts binary"
    summed = (known.join(F.broadcast(sizes), "lang").filter(spot < F.col("part")).mapInPandas(count, schema)
              .groupBy("lang").applyInPandas(add, schema).collect())
    rows = sorted((r.lang, np.frombuffer(r.counts, "<i8")) for r in summed)
    languages = [lang for lang, _ in rows]
    if not rows:
        return LanguageModel([], np.empty((0, 0)), np.empty((0, TRIGRAMS)))
    shares = np.stack([(c + 0.5) / (c.sum() + 0.5 * TRIGRAMS) for _, c in rows])
    code = codewords(len(rows), bits)
    weights = []
    for bit in code.T:
        ones, zeros = shares[bit > 0], shares[bit < 0]
        odds = np.log(ones.mean(axis=0) / zeros.mean(axis=0)) if len(ones) and len(zeros) else np.full(TRIGRAMS, bit[0])
        weights.append(np.clip(odds, -1, 1))  # so that in a mixed text most of it decides, not a few rare letters
    return LanguageModel(languages, code, np.stack(weights).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` per row; a NULL text or one without letters is ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(*shared.value)
        for batch in batches:
            texts = batch["text"].tolist()
            believed = []
            for bodies in chunks([letters(text) for text in texts]) if model.languages else ():
                grams, starts = letter_trigrams(bodies)
                lengths = np.diff(np.append(starts, len(grams)))
                sums = [np.add.reduceat(weights[grams], starts, dtype=np.float64) for weights in model.weights]
                believed.append(model.decode(SHARPNESS * np.stack(sums, axis=1) / lengths[:, None]))
            belief = np.concatenate(believed) if believed else np.zeros((len(texts), 1))
            known = batch["has_letter"].to_numpy(dtype=bool) & bool(model.languages)
            names = np.array(model.languages or [UNDETERMINED], dtype=object)
            score = np.where(known, belief.max(axis=1, initial=0), 0.0)
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "lang_pred": np.where(known, names[belief.argmax(axis=1)], UNDETERMINED),
                                "score": score, "ambiguous": score < AMBIGUOUS})

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))  # signs such as fractions and Roman numerals are none
    rows = docs.select(F.col("doc_id").cast("string"), "text", has_letter.alias("has_letter"))  # pandas rounds large ids beside a NULL
    return (rows.mapInPandas(identify, "doc_id string, lang_pred string, score double, ambiguous boolean")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = read_corpus(spark, root, "documents")
    found = identify_languages(docs, train_languages(docs.filter(~held_out(3, 1))))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "ambiguous")
