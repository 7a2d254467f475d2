"""Customer cohort counts and simple profile queries.

The flagship question: how many distinct active customers, born in a target range, bought at a
restaurant in a given month? Transactions carry only the account, so every customer count is a
distinct count after joining accounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.functions import age_at, in_period, label_matches, month_start
from cardspend.settings import (
    ACTIVE,
    COHORT_AGES,
    COHORT_BIRTHS,
    COHORT_MERCHANT_TYPE,
    COHORT_PERIOD,
    COHORT_YEAR,
    Period,
)
from cardspend.sources import raw_tables


def _cohort_accounts(accounts: DataFrame, status: str) -> DataFrame:
    return accounts.where(label_matches("status", status)).select(
        "account_id", "customer_id", "birth_date"
    )


def cohort_matches(
    purchases: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    period: Period = COHORT_PERIOD,
    merchant_type: str = COHORT_MERCHANT_TYPE,
    status: str = ACTIVE,
    born_between: tuple[dt.date, dt.date] = COHORT_BIRTHS,
) -> DataFrame:
    """``customer_id`` of every purchase in ``period`` at a merchant of ``merchant_type`` through
    an account of ``status`` born in ``born_between``. Works on batch and streaming purchases.

    Amounts are ignored. A repeated merchant id qualifies if any of its rows does (a semi-join,
    so merchant repeats never multiply purchases). The date test is a range, so it reaches the
    Parquet scan.
    """
    tx = purchases.where(in_period("purchase_date", period)).select("account_id", "merchant_id")
    mer = merchants.where(label_matches("merchant_type", merchant_type)).select("merchant_id")
    lo, hi = born_between
    acc = _cohort_accounts(accounts, status).where(F.col("birth_date").between(lo, hi))
    return tx.join(mer, "merchant_id", "left_semi").join(acc, "account_id").select("customer_id")


def cohort_customer_count(
    purchases: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    period: Period = COHORT_PERIOD,
    merchant_type: str = COHORT_MERCHANT_TYPE,
    status: str = ACTIVE,
    born_between: tuple[dt.date, dt.date] = COHORT_BIRTHS,
) -> DataFrame:
    """One row, ``unique_customers``: distinct customers among ``cohort_matches``; 0 on empty
    input."""
    matched = cohort_matches(purchases, accounts, merchants, period, merchant_type, status, born_between)
    return matched.agg(F.count_distinct("customer_id").alias("unique_customers"))


def cohort_count_by_age_band(
    purchases: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    period: Period = COHORT_PERIOD,
    merchant_type: str = COHORT_MERCHANT_TYPE,
    status: str = ACTIVE,
    ages: tuple[int, int] = COHORT_AGES,
) -> DataFrame:
    """Like ``cohort_customer_count`` with the band taken as completed years on the purchase
    date instead of a fixed birth range."""
    tx = purchases.where(in_period("purchase_date", period)).select(
        "account_id", "merchant_id", "purchase_date"
    )
    mer = merchants.where(label_matches("merchant_type", merchant_type)).select("merchant_id")
    lo, hi = ages
    matched = (
        tx.join(mer, "merchant_id", "left_semi")
        .join(_cohort_accounts(accounts, status), "account_id")
        .where(age_at("birth_date", "purchase_date").between(lo, hi))
    )
    return matched.agg(F.count_distinct("customer_id").alias("unique_customers"))


def cohort_series(
    purchases: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    period: Period = COHORT_YEAR,
    status: str = ACTIVE,
    born_between: tuple[dt.date, dt.date] = COHORT_BIRTHS,
) -> DataFrame:
    """Cohort count for every month of ``period`` and every merchant type as stored."""
    tx = purchases.where(in_period("purchase_date", period)).select(
        "account_id", "merchant_id", "purchase_date"
    )
    lo, hi = born_between
    acc = _cohort_accounts(accounts, status).where(F.col("birth_date").between(lo, hi))
    mer = merchants.select("merchant_id", "merchant_type")
    matched = tx.join(acc, "account_id").join(mer, "merchant_id")
    return matched.groupBy(month_start("purchase_date").alias("month"), "merchant_type").agg(
        F.count_distinct("customer_id").alias("unique_customers")
    )


def transactions_per_month_label(purchases: DataFrame) -> DataFrame:
    """Raw purchase rows per ``yyyy-MM`` label of the purchase date, without any filter."""
    return purchases.groupBy(F.date_format("purchase_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions")
    )


def customer_ids(accounts: DataFrame) -> DataFrame:
    """Distinct customer ids present in accounts."""
    return accounts.select("customer_id").distinct()


# Jobs over a data folder.


def restaurant_cohort_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return cohort_customer_count(t.purchases, t.accounts, t.merchants)


def cohort_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return cohort_count_by_age_band(t.purchases, t.accounts, t.merchants)


def cohort_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return cohort_series(t.purchases, t.accounts, t.merchants)


def monthly_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions_per_month_label(raw_tables(spark, data_dir).purchases)


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_ids(raw_tables(spark, data_dir).accounts)
