"""Document fingerprints that keep a fixed share of all shingle hashes.

A sketch holds every hash of a document's word shingles that lies below a fixed
threshold.  Whether a hash is kept depends on nothing else, so a long text keeps
more than a short one, sketches merge by union, and how much of one document lies
in another can be estimated however different their lengths are.  A text without
any hash below the threshold keeps its smallest one, so that no sketch is empty.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_corpus

SHINGLE_WORDS = 5
SHARE = 1 / 2  # at much less, short texts keep too few hashes to be compared
WHITE_SPACE = "\t\n\v\f\r"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def word_array(text: Column) -> Column:
    """Lower-cased words, split at white space."""
    return F.array_remove(F.split(F.translate(F.lower(text), WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, share: float = SHARE) -> Column:
    """The sketch of a text as a sorted array of 32-bit hashes.

    A text with fewer words than a shingle is one shingle; so is a text without words.
    """
    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (shingle_words - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(words, i, shingle_words)), 32))

    def keep(values: Column) -> Column:
        kept = F.array_sort(F.array_distinct(F.filter(values, lambda h: h < int(share * 2**32))))
        return once(kept, lambda k: F.when(F.size(k) > 0, k).otherwise(F.array(F.array_min(values))))

    return once(word_array(text), lambda words: once(hashes(words), keep))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the smaller document's shingles that the other one has, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def as_text(sketch_: Column) -> Column:
    return F.lower(F.array_join(F.transform(sketch_, lambda h: F.lpad(F.hex(h), 8, "0")), ""))


def with_next(docs: DataFrame, columns: list[str], slices: int | None = None) -> DataFrame:
    """Adds ``next``, a struct of ``columns`` from the row with the next larger ``doc_id``; after the last comes the first.

    Rows are dealt into slices of similar size by ``doc_id``, whose bounds are ids from
    the table.  The first row of each slice is also sent to the slice before it.
    """
    count = slices or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", [i / count for i in range(1, count)] or [0.5], 100 * count)).first()
    firsts = sorted({i for i in (found[0], *(found[1] or ())) if i is not None})
    bounds = F.array(*(F.lit(i).cast("long") for i in firsts)) if firsts else F.array().cast("array<long>")
    own = F.greatest(F.size(F.filter(bounds, lambda first: first <= F.col("doc_id"))), F.lit(1))
    before = F.when(own > 1, own - 1).otherwise(F.lit(max(1, len(firsts))))
    is_first = F.coalesce(F.array_contains(bounds, F.col("doc_id")), F.lit(False))
    places = F.when(is_first, F.array(F.struct(own.alias("slice"), F.lit(False).alias("guest")),
                                      F.struct(before.alias("slice"), F.lit(True).alias("guest")))
                    ).otherwise(F.array(F.struct(own.alias("slice"), F.lit(False).alias("guest"))))
    order = Window.partitionBy("place.slice").orderBy("place.guest", "doc_id")
    return (docs.withColumn("place", F.explode(places))
            .withColumn("next", F.lead(F.struct(*columns)).over(order))
            .filter("NOT place.guest").drop("place"))


def fingerprint_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint next to that of an edited copy and its likeness to the following document.

    The edited copy has its last quarter replaced by the beginning of the next document.
    """
    docs = read_corpus(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs, ["text"])  # sketches are made afterwards, as hashes are large to shuffle
    length = F.char_length("text")
    cut = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - cut), F.substring("next.text", F.lit(1), cut))
    compared = (pairs.select("doc_id", length.cast("long").alias("n_chars"), sketch(F.col("text")).alias("sketch"),
                             sketch(F.col("next.text")).alias("next"), edited.alias("edited"))
                .select("*", sketch(F.col("edited")).alias("edited_sketch")))
    return compared.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                           as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                           containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                           containment(F.col("sketch"), F.col("next")).alias("near_next"))
