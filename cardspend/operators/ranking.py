"""Top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    buckets: int = 64,
    bucket_key: Sequence[str] | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order_by`` order, numbered 1..k in ``rank_col``.

    A plain window would send every row of a group to one task, which fails for a group holding
    a large share of the rows. Here rows are first spread over ``buckets`` sub-groups by a hash
    of ``bucket_key`` (default: all columns), each sub-group keeps its own top ``k``, and only
    those ``k * buckets`` candidates per group are ranked together. The group's top ``k`` is
    always among the candidates, so the result is exact. ``order_by`` must be a total order for
    the result to be deterministic.
    """
    keys = list(bucket_key or df.columns)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in keys]), F.lit(buckets))
    local = Window.partitionBy(*group_by, "__bucket").orderBy(*order_by)
    candidates = (
        df.withColumn("__bucket", bucket)
        .withColumn("__local", F.row_number().over(local))
        .where(F.col("__local") <= k)
        .drop("__bucket", "__local")
    )
    final = Window.partitionBy(*group_by).orderBy(*order_by)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k. Each partition keeps its own top ``k`` before
    the merge, so only ``k`` rows per partition move."""
    head = df.orderBy(*order_by).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
