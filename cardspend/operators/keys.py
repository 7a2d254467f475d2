"""Key and relationship checks, and consecutive surrogate keys.

The checks are grouped aggregations and anti-joins, so each costs one shuffle on its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_per_key(
    df: DataFrame, key: str, value: str, out: str, violations_only: bool = False
) -> DataFrame:
    """Distinct non-null ``value``s per ``key`` (null keys form one group). With
    ``violations_only``, only keys with more than one value."""
    res = df.groupBy(key).agg(F.count_distinct(value).alias(out))
    return res.where(F.col(out) > 1) if violations_only else res


def key_repeats(df: DataFrame, key: str) -> DataFrame:
    """Per key: distinct non-null values of the key itself (1, or 0 for the null group) and the
    number of rows, repeats included."""
    known = F.max(F.col(key).isNotNull().cast("long"))
    return df.groupBy(key).agg(known.alias("n_distinct"), F.count(F.lit(1)).alias("n_rows"))


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose ``key`` is null or matches no ``parent`` row."""
    pk = parent_key or key
    return child.join(parent.select(F.col(pk).alias("__parent_key")), F.col(key) == F.col("__parent_key"), "left_anti")


def dangling(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` with a non-null ``key`` that matches no ``parent`` row. A null foreign
    key is allowed."""
    return orphans(child.where(F.col(key).isNotNull()), parent, key)


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is null or appears on more than one row; every row of a repeated key
    is returned."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows")).where(
        F.col(key).isNotNull() & (F.col("__rows") > 1)
    )
    repeated = df.join(counts.select(key), key, "left_semi")
    return repeated.unionByName(df.where(F.col(key).isNull()))


def consecutive_keys(
    df: DataFrame,
    order_by: Sequence[str],
    out: str,
    start: int = 1,
    buckets: int | None = None,
    chunk: int = 1 << 20,
) -> DataFrame:
    """Add ``out`` = ``start``, ``start + 1``, ... in the order of ``order_by`` with no gaps.

    Rows are ordered by ``order_by`` and then by their remaining columns; strings compare as
    UTF-8 bytes and nulls sort first. Identical rows are interchangeable, so the result depends
    only on the rows, never on how the input is split. All columns must be sortable.

    A global ``row_number`` would sort every row in one task, and range partitioning alone would
    put every copy of a repeated row into one partition. Instead, copies are first counted into
    one weighted row each (combined map-side, so a row repeated a billion times moves as a few
    partial counts). The distinct rows are range-partitioned and numbered within their
    partition by a running sum of the weights, and each partition's offset comes from the
    per-partition totals, one row per partition. Each distinct row then holds a block of
    consecutive keys. Blocks are cut into pieces of at most ``chunk`` keys, and the pieces are
    spread over the cluster before they are expanded back into rows, so no task expands more
    than ``chunk`` keys of one block.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rest = [c for c in df.columns if c not in order_by]
    order = [F.col(c).asc_nulls_first() for c in [*order_by, *rest]]
    weighted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    ranged = weighted.repartitionByRange(n, *order).select("*", F.spark_partition_id().alias("__part"))
    earlier = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = ranged.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    sizes = ranged.groupBy("__part").agg(F.sum("__n").alias("__size"))
    offsets = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    blocks = numbered.join(F.broadcast(offsets), "__part").withColumn(
        "__first", (F.lit(start) + F.col("__offset") + F.col("__before")).cast("long")
    )
    step = F.lit(chunk).cast("long")
    pieces = blocks.withColumn("__piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__n") - 1, step)))
    spread = pieces.repartition(n, "__first", "__piece")
    last = F.least(F.col("__piece") + step, F.col("__n")) - 1
    rows = spread.withColumn("__i", F.explode(F.sequence(F.col("__piece"), last)))
    key = (F.col("__first") + F.col("__i")).alias(out)
    return rows.select(key, *df.columns)
