"""The whole spending analysis from one stored analytic base."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.plans.base import analytic_base_build
from cardspend.plans.kpis import kpi_table
from cardspend.plans.rft import rft_by_customer, rft_by_segment
from cardspend.sources import write_table


def spending_analysis_run(spark: SparkSession, data_dir: str, base: DataFrame | None = None) -> DataFrame:
    """Store the base, the KPI table and the R/F/T tables of customers and segments, and return the
    number of rows of each.

    The four-way join runs once, for the base; the other tables read what was stored. Pass ``base``
    to use one that is stored already, such as ``spark.table("cardspend.analytic_base")``; raw
    tables are then not read. A rerun replaces the tables.
    """
    base = analytic_base_build(spark, data_dir) if base is None else base
    customers = write_table(rft_by_customer(base), "customer_rft")
    written = {
        "base": base,
        "kpis": write_table(kpi_table(base), "monthly_kpis"),
        "customer_rft": customers,
        "segment_rft": write_table(rft_by_segment(customers), "segment_rft"),
    }
    counts = [t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, t in written.items()]
    return reduce(DataFrame.union, counts)
