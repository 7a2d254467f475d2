"""Distinct customers for any range of days, from stored daily summaries.

Counts of distinct customers cannot be added up: whoever buys in two months counts in both. Each
day therefore keeps a sketch of its customers for every segment. Sketches merge, so any range is
answered from the summaries alone, without the purchases.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.plans.base import base_from_dir
from cardspend.settings import ANALYSIS_PERIOD, Period
from cardspend.sources import write_table

# 2^14 registers: a standard error of 0.8 %, and exact counts while customers are few.
SKETCH_BITS = 14
DAILY_TABLE = "daily_customer_sketches"


def whole_weeks(period: Period) -> list[tuple[dt.date, dt.date]]:
    """First and last day of every run of whole weeks, Monday to Sunday, inside the period."""
    monday = period.start + dt.timedelta(days=-period.start.weekday() % 7)
    weeks = ((period.end - monday).days) // 7
    day = dt.timedelta(days=1)
    return [(monday + 7 * i * day, monday + 7 * j * day - day) for i in range(weeks) for j in range(i + 1, weeks + 1)]


def daily_summaries(base: DataFrame) -> DataFrame:
    """Per day and segment: a sketch of the customers and the exact number of transactions."""
    return base.groupBy(F.col("purchase_date").alias("day"), "segment").agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"),
        F.count("txn_id").alias("transactions"),
    )


def customers_in_ranges(summaries: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Per range and segment with purchases in it: estimated distinct customers and transactions.

    Ranges are the first and last day, both included. Days that start at a multiple of a power of
    two are first merged into blocks of that length, so that a range takes few blocks, not all days.
    """
    spark = summaries.sparkSession
    blocks = [(first, last, *block) for first, last in dict.fromkeys(ranges) for block in _blocks(first, last)]
    wanted = spark.createDataFrame(blocks, "from_date date, to_date date, size int, number int")
    sizes = F.explode(F.array(*map(F.lit, sorted({b[2] for b in blocks})))) if blocks else F.lit(1)
    merged = (
        summaries.withColumn("size", sizes)
        .withColumn("number", F.expr("unix_date(day) div size").cast("int"))
        .join(wanted.select("size", "number").distinct(), ["size", "number"], "left_semi")
        .groupBy("size", "number", "segment")
        .agg(F.hll_union_agg("customers").alias("customers"), F.sum("transactions").alias("transactions"))
    )
    return (
        merged.join(wanted, ["size", "number"])
        .groupBy("from_date", "to_date", "segment")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
            F.sum("transactions").alias("transactions"),
        )
    )


def _blocks(first: dt.date, last: dt.date) -> list[tuple[int, int]]:
    """``(size, number)`` of the fewest blocks that make up the days: days ``number * size`` and on."""
    epoch = dt.date(1970, 1, 1)
    start, end = (first - epoch).days, (last - epoch).days + 1
    out = []
    while start < end:
        size = 1
        while start % (2 * size) == 0 and start + 2 * size <= end:
            size *= 2
        out.append((size, start // size))
        start += size
    return out


def customers_in_date_range(
    spark: SparkSession, data_dir: str, ranges: Sequence[tuple[dt.date, dt.date]] | None = None
) -> DataFrame:
    """Store the daily summaries of the analysis period and answer ``ranges`` from them; by default
    all runs of whole weeks."""
    stored = write_table(daily_summaries(base_from_dir(spark, data_dir)), DAILY_TABLE)
    return customers_in_ranges(stored, whole_weeks(ANALYSIS_PERIOD) if ranges is None else ranges)
