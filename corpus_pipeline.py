"""Turns crawled documents into packed training sequences, in stages that each write a table.

Every stage works on all rows that the stage before it kept, and all but the last
return the columns of the documents table.  As each result is written to the shared
work folder before the next stage reads it, a lost executor costs one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.decontamination import drop_contaminated
from wardline.llm.line_dedup import dedup_lines
from wardline.llm.packing import pack_documents
from wardline.llm.quality import THRESHOLD, quality_score, train_quality
from wardline.llm.simhash import keep_one_of_each_group
from wardline.llm.tables import read_corpus, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier, trained on the labelled ones, rejects."""
    labels = read_corpus(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return docs.filter(quality_score(spark, train_quality(docs, labels))(F.col("text")) >= THRESHOLD)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out long lines that many documents share, and brings ``n_chars`` up to date."""
    return dedup_lines(docs).drop("lines").withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return keep_one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmarks", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
