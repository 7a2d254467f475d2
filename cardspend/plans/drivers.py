"""Why the total amount changed from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardspend.plans.base import base_from_dir


def change_drivers(base: DataFrame) -> DataFrame:
    """Split each month's change of the total amount into four effects that add up to it.

    Cells are segments and merchant types. With the customers ``c``, purchases per customer ``f`` and
    ticket ``t`` of a cell before (0) and now (1): more customers at the old mix, another mix of cells,
    ``c1 (f1 - f0) t0`` from frequency and ``c1 f1 (t1 - t0)`` from tickets. A cell missing in one month
    has no customers there and the other month's frequency and ticket. Months without the calendar month
    before them are left out.
    """
    cells = base.groupBy("month", "segment", "merchant_type").agg(
        F.count_distinct("customer_id").alias("c"), F.count("*").alias("n"), F.sum("amount").alias("a")
    )
    # Every cell counts in its own month, and as the earlier one in the next.
    none = [F.lit(None).alias(x) for x in ("c", "n", "a")]
    now = cells.select("month", "segment", "merchant_type", *[F.col(x).alias(f"{x}1") for x in "cna"], *[x.alias(f"{y}0") for x, y in zip(none, "cna")])
    before = cells.select(
        F.add_months("month", 1).alias("month"), "segment", "merchant_type",
        *[x.alias(f"{y}1") for x, y in zip(none, "cna")], *[F.col(x).alias(f"{x}0") for x in "cna"],
    )
    pairs = now.unionByName(before).groupBy("month", "segment", "merchant_type").agg(
        *[F.max(x).alias(x) for x in ("c1", "n1", "a1", "c0", "n0", "a0")]
    )
    month = Window.partitionBy("month")
    f1, f0 = F.col("n1") / F.col("c1"), F.col("n0") / F.col("c0")
    t1, t0 = (F.col(f"a{i}").cast("double") / F.col(f"n{i}") for i in (1, 0))
    parts = pairs.select(
        "month", "a1", "a0",
        F.coalesce("c1", F.lit(0)).alias("c1"),
        F.coalesce("c0", F.lit(0)).alias("c0"),
        F.coalesce(f1, f0).alias("f1"),
        F.coalesce(f0, f1).alias("f0"),
        F.coalesce(t1, t0).alias("t1"),
        F.coalesce(t0, t1).alias("t0"),
        F.sum("c1").over(month).alias("all1"),
        F.sum("c0").over(month).alias("all0"),
    ).where("all1 > 0 and all0 > 0")
    zero = F.lit(0).cast("decimal(22,2)")
    total1, total0 = (F.coalesce(F.sum(f"a{i}"), zero) for i in (1, 0))
    growth = F.first("all1") / F.first("all0")
    return parts.groupBy("month").agg(
        (total1 - total0).cast("decimal(22,2)").alias("amount_change"),
        ((growth - 1) * total0.cast("double")).alias("customers_effect"),
        F.sum((F.col("c1") - F.col("c0") * F.col("all1") / F.col("all0")) * F.col("f0") * F.col("t0")).alias("mix_effect"),
        F.sum(F.col("c1") * (F.col("f1") - F.col("f0")) * F.col("t0")).alias("frequency_effect"),
        F.sum(F.col("c1") * F.col("f1") * (F.col("t1") - F.col("t0"))).alias("ticket_effect"),
    )


def amount_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_drivers(base_from_dir(spark, data_dir))
