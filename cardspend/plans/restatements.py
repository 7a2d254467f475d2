"""Monthly KPIs as they stood at every month-end close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardspend.functions import month_start, utc_date
from cardspend.plans.base import analytic_base
from cardspend.plans.kpis import CELL
from cardspend.sources import raw_tables


def kpi_versions(base: DataFrame) -> DataFrame:
    """One row per month, segment, merchant type and close at which rows entered the cell.

    A month first closes at 00:00 UTC on the first of the next month, and again on every later first.
    A row enters at the earliest close after its ``loaded_at``. Each version covers all rows entered so
    far, so rows that land later add versions and never change an earlier one. ``restated_amount`` is
    the change since the version before, null in the first.

    A customer counts from its first close in the cell on. Rows are summed up by cell, close and
    customer first; the running sums then see one row per close.
    """
    next_first = F.add_months(month_start(utc_date("loaded_at")), 1)
    by_customer = (
        base.withColumn("close_date", F.greatest(F.add_months("month", 1), next_first))
        .groupBy(*CELL, "customer_id", "close_date")
        .agg(F.count("txn_id").alias("transactions"), F.sum("amount").alias("entered"))
    )
    first_close = F.min("close_date").over(Window.partitionBy(*CELL, "customer_id"))
    by_close = (
        by_customer.withColumn("new", F.col("close_date") == first_close)
        .groupBy(*CELL, "close_date")
        .agg(F.count_if("new").alias("new"), F.sum("transactions").alias("transactions"), F.sum("entered").alias("entered"))
    )
    closes = Window.partitionBy(*CELL).orderBy("close_date")
    return by_close.select(
        *CELL,
        "close_date",
        F.sum("new").over(closes).alias("active_customers"),
        F.sum("transactions").over(closes).alias("transactions"),
        F.sum("entered").over(closes).cast("decimal(22,2)").alias("total_amount"),
        F.when(F.row_number().over(closes) > 1, F.col("entered")).cast("decimal(22,2)").alias("restated_amount"),
    )


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return kpi_versions(analytic_base(t.purchases, t.accounts, t.segments, t.merchants, more=["loaded_at"]))
