"""Reading corpus tables, and writing tables that later steps of one job read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``body``, the text's UTF-8 bytes; a NULL text is empty."""
    return docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("body"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
