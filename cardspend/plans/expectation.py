"""Expected purchases of each customer in the months ahead.

If customers buy at steady rates of their own, and these rates follow a gamma distribution, then the
purchases expected in the next period are a straight line over those of the last one: customers with
unusually many will make fewer, those with few will make more. The line is fitted to what customers
did in the two latest periods of equal length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.functions import in_period
from cardspend.settings import ANALYSIS_PERIOD, Period
from cardspend.sources import raw_tables, write_table

NEXT_MONTHS = Period(dt.date(2023, 7, 1), dt.date(2024, 1, 1))
EARLIER_MONTHS = Period(dt.date(2022, 7, 1), dt.date(2023, 1, 1))
ERRORS_TABLE = "expected_purchase_errors"


def customer_counts(purchases: DataFrame, accounts: DataFrame, periods: dict[str, Period]) -> DataFrame:
    """``customer_id`` and its purchases in each period, for customers with any.

    Purchases are counted by account before they meet the holders; repeated rows multiply.
    """
    within = {name: in_period("purchase_date", p) for name, p in periods.items()}
    start, end = min(p.start for p in periods.values()), max(p.end for p in periods.values())
    by_account = (
        purchases.where(in_period("purchase_date", Period(start, end)) & (F.col("amount") > 0))
        .groupBy("account_id")
        .agg(*[F.count_if(test).alias(name) for name, test in within.items()])
    )
    holders = accounts.select("account_id", "customer_id")
    return by_account.join(holders, "account_id").groupBy("customer_id").agg(*[F.sum(n).alias(n) for n in periods])


def expect_purchases(counts: DataFrame) -> DataFrame:
    """``customer_id, recent_purchases, expected_purchases`` from the counts ``earlier`` and ``recent``.

    Customers with recent purchases are returned. If the earlier counts allow no line, because there
    are none or all are equal, the recent purchases are expected again.
    """
    before = F.when(F.col("earlier") > 0, F.col("earlier"))
    slope, start = counts.agg(F.regr_slope("recent", before), F.regr_intercept("recent", before)).first()
    if slope is None or slope != slope:
        slope, start = 1.0, 0.0
    expected = F.greatest(F.lit(0.0), F.col("recent") * F.lit(float(slope)) + F.lit(float(start)))
    return counts.where("recent > 0").select(
        "customer_id", F.col("recent").alias("recent_purchases"), expected.alias("expected_purchases")
    )


def expectation_errors(expected: DataFrame, later: DataFrame) -> DataFrame:
    """Mean squared error of the expectation, and of repeating the recent purchases, against the
    purchases ``made`` in ``later``; customers missing there made none."""
    made = F.coalesce("made", F.lit(0))
    return expected.join(later.select("customer_id", "made"), "customer_id", "left").agg(
        F.count("*").alias("customers"),
        F.avg((F.col("expected_purchases") - made) ** 2).alias("expected_error"),
        F.avg((F.col("recent_purchases") - made) ** 2).alias("repeated_error"),
    )


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases expected of each recent customer in the six months after the analysis period.

    Both errors over the months that followed are stored in ``expected_purchase_errors``.
    """
    t = raw_tables(spark, data_dir)
    counts = customer_counts(t.purchases, t.accounts, {"earlier": EARLIER_MONTHS, "recent": ANALYSIS_PERIOD})
    expected = expect_purchases(counts)
    write_table(expectation_errors(expected, customer_counts(t.purchases, t.accounts, {"made": NEXT_MONTHS})), ERRORS_TABLE)
    return expected
