"""Recency, frequency and ticket (R/F/T) metrics over the analytic base.

These are raw metrics: no scores, quantiles or tiers. A customer in two segments gets one row per
segment, each with the same purchases, because the base repeats the purchases for each segment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.functions import round_cents, truncated_mean
from cardspend.plans.base import base_from_dir
from cardspend.settings import RECENCY_AS_OF


def rft_by_customer(base: DataFrame, as_of: dt.date = RECENCY_AS_OF) -> DataFrame:
    """Per (customer_id, segment): days from the last purchase to ``as_of``, base rows, and the
    mean amount rounded to cents with halves away from zero."""
    per = base.groupBy("customer_id", "segment").agg(
        F.max("purchase_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("total"),
    )
    return per.select(
        "customer_id",
        "segment",
        F.datediff(F.lit(as_of), "last_purchase").cast("long").alias("recency"),
        "frequency",
        round_cents("total", "frequency").alias("avg_ticket"),
    )


def rft_by_segment(customers: DataFrame, integer_means: bool = True) -> DataFrame:
    """Per segment over customer rows: mean recency and frequency (truncated to integers, as an
    integer average does, unless ``integer_means`` is False), the mean of the rounded tickets
    rounded to cents, and the number of customer rows."""
    per = customers.groupBy("segment").agg(
        F.sum("recency").alias("sum_recency"),
        F.sum("frequency").alias("sum_frequency"),
        F.sum("avg_ticket").alias("sum_ticket"),
        F.count(F.lit(1)).alias("customers"),
    )
    if integer_means:
        recency = truncated_mean("sum_recency", "customers")
        frequency = truncated_mean("sum_frequency", "customers")
    else:
        recency = round_cents("sum_recency", "customers")
        frequency = round_cents("sum_frequency", "customers")
    return per.select(
        "segment",
        recency.alias("avg_recency"),
        frequency.alias("avg_frequency"),
        round_cents("sum_ticket", "customers").alias("avg_ticket"),
        "customers",
    )


def customer_rft_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rft_by_customer(base_from_dir(spark, data_dir))


def segment_rft_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rft_by_segment(rft_by_customer(base_from_dir(spark, data_dir)))
