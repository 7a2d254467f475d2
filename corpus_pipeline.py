"""Corpus preparation from raw documents to packed training sequences.

``run`` applies the stages in order. Each stage reads what its predecessor kept from a stored
table, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.llm import decontamination, linededup, neardup, packing, tables, toxicity
from cardspend.settings import materialize

TOXIC_SCORE = 0.5
# Near copies share this part of their shingles, in hundredths. The sketches miss fewer than 1 in 100,000 such pairs.
NEAR_PERCENT = 80
SCRAP_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC_SCORE``; the model learns from the labels in ``sf_dir``."""
    model = toxicity.train(docs, tables.labels(spark, sf_dir))
    toxic = toxicity.score_documents(docs, model).where(F.col("score") >= TOXIC_SCORE)
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines repeated from earlier documents.

    Documents with no other lines go. So do those of which a scrap is left, a few altered lines of a
    copy: under a fifth of the lines and fewer than ``SCRAP_WORDS`` words.
    """
    edited = linededup.without_repeated_lines(docs)
    deleted, left = F.size("deleted_lines"), F.size(F.split("text", "\n"))
    scrap = (deleted > 4 * left) & (F.size(F.split(F.trim("text"), r"\s+")) < SCRAP_WORDS)
    emptied = (deleted > 0) & (F.trim("text") == "")
    kept = edited.where(~F.coalesce(emptied | scrap, F.lit(False))).drop("deleted_lines")
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id from each group of near duplicates."""
    others = neardup.near_duplicate_groups(docs, percent=NEAR_PERCENT).where("doc_id != component_id")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark in ``sf_dir``."""
    found = decontamination.benchmark_passages(docs, tables.benchmark(spark, sf_dir))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and places in training sequences."""
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the last one's rows are returned."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
