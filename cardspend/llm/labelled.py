"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(column: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text, which splits documents into folds."""
    return F.crc32(F.col(column).cast("string")) % modulus


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_documents: int) -> pd.DataFrame:
    """About ``max_documents`` labelled documents at most, as pandas columns ``text`` and ``label``.

    Labels are drawn by a hash of their id until the expected number is within the bound, so the
    broadcast side and the result stay small whatever the corpus size. Null labels are left out.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    share = min(1.0, max_documents / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
