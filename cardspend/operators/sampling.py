"""Reproducible fixed-size random samples."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_UNIT = 1 << 53


def _uniform(seed: int, *cols) -> F.Column:
    """A draw in (0, 1) from a 64-bit hash of the seed and ``cols``."""
    return (F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_UNIT)) + F.lit(0.5)) / F.lit(float(_UNIT))


def fixed_size_sample(df: DataFrame, n: int, seed: int, row_id: Sequence[str] = ()) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df``, every row equally likely to be chosen.

    Each row gets an independent exponential draw and the ``n`` smallest draws win, which picks
    a uniformly random set of ``n`` rows. The result depends only on the seed and the data, not
    on how the input is split into partitions. Bernoulli sampling cannot promise an exact size.

    ``row_id`` names columns that tell every stored row apart, such as the file path and row
    index of a Parquet scan. Then every row, copies included, is drawn from a hash of its id
    with no shuffle: each partition keeps its own ``n`` best rows and only those move to the
    final merge. The id columns are dropped from the result.

    Without ``row_id``, identical rows cannot be told apart, so copies are counted first. A
    group of ``k`` copies stands for ``k`` independent draws; the smallest ``min(k, n)`` of them
    are generated directly as order statistics (the ``i``-th smallest of ``k`` exponentials is
    the sum of ``E_j / (k - j + 1)`` for ``j <= i``), so a hot copy group yields at most ``n``
    candidates and the copies are neither drawn together nor sent through one task whole.
    """
    if row_id:
        values = [c for c in df.columns if c not in row_id]
        draw = _uniform(seed, *[F.col(c) for c in row_id])
        ordered = df.withColumn("__draw", draw).orderBy("__draw", *row_id)
        return ordered.limit(n).select(*values)

    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__k"))
    drawn = counted.withColumn("__j", F.explode(F.sequence(F.lit(1), F.least(F.col("__k"), F.lit(n)))))
    step = -F.log(_uniform(seed, F.col("__j"), *[F.col(c) for c in cols])) / (F.col("__k") - F.col("__j") + 1)
    upto = Window.partitionBy(*cols).orderBy("__j").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    drawn = drawn.withColumn("__draw", F.sum(step).over(upto))
    return drawn.orderBy("__draw", *cols).limit(n).select(*cols)
