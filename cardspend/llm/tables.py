"""Readers of the corpus tables."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART_ROWS = 1000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents that have an id; null texts become empty."""
    return docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )


def in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, ``PART_ROWS`` at a time, so that a task never holds what it makes of a whole batch."""
    for batch in batches:
        for first in range(0, len(batch), PART_ROWS):
            yield batch.iloc[first : first + PART_ROWS]
