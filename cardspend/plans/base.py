"""The cleaned analytic base: valid purchases joined to customer, segment and merchant type.

A base row is one match of a purchase to an accounts row (on ``account_id``), a segments row (on
that account's ``customer_id``) and a merchants row (on ``merchant_id``), kept when the purchase
falls in the period, its amount is positive and the customer's age at purchase is plausible.
Repeated dimension keys multiply rows, and nothing is deduplicated: the quality reports measure
those effects instead of hiding them. Inactive customers stay unless a status is requested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.functions import age_at, in_period, label_matches, month_start
from cardspend.settings import ANALYSIS_PERIOD, VALID_AGES, Period
from cardspend.sources import raw_tables, write_table

BASE_COLUMNS = ["month", "customer_id", "segment", "merchant_type", "txn_id", "purchase_date", "amount"]
BASE_TABLE = "analytic_base"


def customer_profile(accounts: DataFrame, segments: DataFrame, status: str | None = None) -> DataFrame:
    """Accounts joined to their customer's segment rows: one row per account row x segment row.

    Joining the two dimensions first means the purchase fact is shuffled once for both.
    """
    acc = accounts
    if status is not None:
        acc = acc.where(label_matches("status", status))
    acc = acc.select("account_id", "customer_id", "birth_date").where(
        F.col("account_id").isNotNull() & F.col("birth_date").isNotNull()
    )
    seg = segments.select("customer_id", "segment")
    return acc.join(seg, "customer_id")


def analytic_base(
    purchases: DataFrame,
    accounts: DataFrame,
    segments: DataFrame,
    merchants: DataFrame,
    period: Period = ANALYSIS_PERIOD,
    ages: tuple[int, int] = VALID_AGES,
    status: str | None = None,
    more: Sequence[str] = (),
) -> DataFrame:
    """Base rows with columns month, customer_id, segment, merchant_type, txn_id, purchase_date,
    amount. ``status`` keeps only purchases through accounts whose status matches it. ``more`` names
    further columns of purchases to keep.
    """
    tx = purchases.where(in_period("purchase_date", period) & (F.col("amount") > 0)).select(
        "txn_id", "account_id", "merchant_id", "purchase_date", "amount", *more
    )
    profile = customer_profile(accounts, segments, status)
    lo, hi = ages
    with_customer = tx.join(profile, "account_id").where(
        age_at("birth_date", "purchase_date").between(lo, hi)
    )
    mer = merchants.select("merchant_id", "merchant_type")
    joined = with_customer.join(mer, "merchant_id")
    return joined.select(
        month_start("purchase_date").alias("month"),
        "customer_id",
        "segment",
        "merchant_type",
        "txn_id",
        "purchase_date",
        "amount",
        *more,
    )


def base_from_dir(
    spark: SparkSession, data_dir: str, period: Period = ANALYSIS_PERIOD, status: str | None = None
) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return analytic_base(t.purchases, t.accounts, t.segments, t.merchants, period, status=status)


def analytic_base_build(
    spark: SparkSession,
    data_dir: str,
    period: Period = ANALYSIS_PERIOD,
    path: str | None = None,
) -> DataFrame:
    """Build the base and store it as a table partitioned by month, replacing any earlier base.

    Later analyses can read the stored table instead of repeating the four-way join.
    """
    base = base_from_dir(spark, data_dir, period)
    return write_table(base, BASE_TABLE, path, partition_by=["month"])
