"""Customer activity, retention, rankings, profiles and household grouping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardspend.functions import age_at, in_period, label_matches, month_start, ratio, whole_months_between
from cardspend.functions.labels import with_canonical
from cardspend.operators.components import hub_components
from cardspend.operators.ranking import top_k, top_k_per_group
from cardspend.settings import (
    ACTIVE,
    AGE_AS_OF,
    ANALYSIS_PERIOD,
    HISTORY_PERIOD,
    INACTIVE,
    Period,
)
from cardspend.sources import raw_tables


def active_months(purchases: DataFrame, accounts: DataFrame, period: Period = HISTORY_PERIOD) -> DataFrame:
    """Distinct (customer_id, month) pairs with a positive purchase dated in ``period`` through
    one of the customer's accounts rows. Purchases are first reduced to distinct
    (account, month) pairs, so the join with accounts moves far fewer rows."""
    acct_months = (
        purchases.where(in_period("purchase_date", period) & (F.col("amount") > 0))
        .select("account_id", month_start("purchase_date").alias("month"))
        .distinct()
    )
    return acct_months.join(accounts.select("account_id", "customer_id"), "account_id").select(
        "customer_id", "month"
    ).distinct()


def retention(active: DataFrame) -> DataFrame:
    """Per month: active customers, those also active the previous calendar month, and the
    retained share of the previous month's active customers."""
    months = Window.partitionBy("customer_id").orderBy("month")
    before = F.lag("month").over(months) == F.add_months("month", -1)
    counts = (
        active.select("month", (before & F.col("customer_id").isNotNull()).alias("retained"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.count_if("retained").alias("retained_customers"))
    )
    series = Window.orderBy("month")  # over one row a month
    known = F.lag("month").over(series) == F.add_months("month", -1)
    return counts.select(
        "month",
        "active_customers",
        "retained_customers",
        F.when(known, ratio("retained_customers", F.lag("active_customers").over(series))).alias("retention_rate"),
    )


def acquisition_cohorts(active: DataFrame) -> DataFrame:
    """Customers by month of first activity, counted in each later month they are active."""
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = active.join(first, "customer_id").select(
        "cohort_month", whole_months_between("cohort_month", "month").alias("months_since")
    )
    return since.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))


def dormant_customers(
    purchases: DataFrame, accounts: DataFrame, period: Period = ANALYSIS_PERIOD, status: str = ACTIVE
) -> DataFrame:
    """Customers with an account row of ``status`` and no purchase in ``period`` through any of
    their accounts rows, whatever the amount."""
    candidates = accounts.where(label_matches("status", status)).select("customer_id").distinct()
    bought_accounts = purchases.where(in_period("purchase_date", period)).select("account_id").distinct()
    buyers = accounts.join(bought_accounts, "account_id", "left_semi").select("customer_id")
    return candidates.join(buyers, "customer_id", "left_anti")


def customer_spend(purchases: DataFrame, accounts: DataFrame, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Total positive in-period spend per customer; repeated rows multiply. Purchases are summed
    per account before the join, so the join moves one row per account."""
    per_account = (
        purchases.where(in_period("purchase_date", period) & (F.col("amount") > 0))
        .groupBy("account_id")
        .agg(F.sum("amount").alias("spend"))
    )
    joined = per_account.join(accounts.select("account_id", "customer_id"), "account_id")
    return joined.groupBy("customer_id").agg(F.sum("spend").cast("decimal(22,2)").alias("total_amount"))


def top_spenders(spend: DataFrame, k: int = 100) -> DataFrame:
    ranked = top_k(spend, [F.desc("total_amount"), F.asc("customer_id")], k)
    return ranked.select(F.col("rank").cast("int"), "customer_id", "total_amount")


def merchant_month_totals(purchases: DataFrame, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    return (
        purchases.where(
            in_period("purchase_date", period)
            & (F.col("amount") > 0)
            & F.col("merchant_id").isNotNull()
        )
        .groupBy(month_start("purchase_date").alias("month"), "merchant_id")
        .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("purchases"))
    )


def top_merchants(totals: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(
        totals, ["month"], [F.desc("total_amount"), F.asc("merchant_id")], k, bucket_key=["merchant_id"]
    )
    return ranked.select(
        "month", F.col("rank").cast("int"), "merchant_id", "total_amount", "purchases"
    )


def age_band(age: F.Column) -> F.Column:
    """Band of a completed age; null ages are "unknown"."""
    return (
        F.when(age.isNull(), "unknown")
        .when(age < 18, "under_18")
        .when(age < 30, "18_29")
        .when(age < 40, "30_39")
        .when(age < 50, "40_49")
        .when(age < 60, "50_59")
        .when(age < 70, "60_69")
        .when(age <= 80, "70_80")
        .otherwise("over_80")
    )


def age_bands(accounts: DataFrame, as_of: dt.date = AGE_AS_OF) -> DataFrame:
    """Accounts rows and distinct customers per age band as of ``as_of``."""
    banded = accounts.select("customer_id", age_band(age_at("birth_date", F.lit(as_of))).alias("band"))
    return banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_distinct("customer_id").alias("customers")
    )


def status_disagreements(accounts: DataFrame, segments: DataFrame) -> DataFrame:
    """Customers whose sorted distinct canonical statuses differ between accounts and segments.
    Only customers with a non-null status in both tables are compared."""

    def statuses(df: DataFrame) -> DataFrame:
        canon = with_canonical(df.select("customer_id", "status").where(F.col("status").isNotNull()), "status")
        return canon.select("customer_id", "status").distinct().groupBy("customer_id").agg(
            F.array_sort(F.collect_list("status")).alias("statuses")
        )

    a = statuses(accounts).withColumnRenamed("statuses", "account_statuses")
    s = statuses(segments).withColumnRenamed("statuses", "segment_statuses")
    return a.join(s, "customer_id").where(F.col("account_statuses") != F.col("segment_statuses"))


def segment_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Customers whose canonical segments differ between two snapshots of the segment table.

    ``from_segments`` and ``to_segments`` are sorted and distinct, since a customer can have
    several. Customers without a segment in one of the snapshots are left out.
    """

    def segments(df: DataFrame, out: str) -> DataFrame:
        folded = with_canonical(df.select("customer_id", "segment"), "segment")
        held = folded.where(F.col("segment").isNotNull())
        return held.groupBy("customer_id").agg(F.array_sort(F.collect_set("segment")).alias(out))

    both = segments(earlier, "from_segments").join(segments(later, "to_segments"), "customer_id")
    return both.where("from_segments != to_segments")


def inactive_spend(purchases: DataFrame, accounts: DataFrame, period: Period = HISTORY_PERIOD) -> DataFrame:
    """Monthly positive spend through accounts rows whose status is inactive."""
    tx = purchases.where(in_period("purchase_date", period) & (F.col("amount") > 0)).select(
        "account_id", month_start("purchase_date").alias("month"), "amount"
    )
    inactive = accounts.where(label_matches("status", INACTIVE)).select("account_id", "customer_id")
    return tx.join(inactive, "account_id").groupBy("month").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
    )


def households(accounts: DataFrame) -> DataFrame:
    """Every distinct customer with ``group_id``, the smallest customer id reachable through
    shared accounts, and ``group_size``. Only accounts held by several customers carry links;
    everyone else is a group of one without entering the iteration."""
    pairs = accounts.select("account_id", "customer_id").distinct()
    shared = pairs.groupBy("account_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    links = pairs.join(shared.select("account_id"), "account_id", "left_semi")
    comps = hub_components(links, "customer_id", "account_id")
    customers = accounts.select("customer_id").distinct()
    grouped = customers.join(comps, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def merchant_conflicts(merchants: DataFrame) -> DataFrame:
    """Merchant ids on several rows that are not all identical, with row and label counts."""
    per_id = merchants.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("merchant_name").alias("n_names"),
        F.count_distinct("merchant_type").alias("n_types"),
    )
    distinct_rows = merchants.distinct().groupBy("merchant_id").agg(F.count(F.lit(1)).alias("variants"))
    return per_id.join(distinct_rows.where(F.col("variants") > 1), "merchant_id", "left_semi").select(
        "merchant_id", "n_rows", "n_names", "n_types"
    )


# Jobs over a data folder.


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return retention(active_months(t.purchases, t.accounts))


def first_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return acquisition_cohorts(active_months(t.purchases, t.accounts))


def dormant_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return dormant_customers(t.purchases, t.accounts)


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return top_spenders(customer_spend(t.purchases, t.accounts))


def top_merchants_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_merchants(merchant_month_totals(raw_tables(spark, data_dir).purchases))


def age_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_bands(raw_tables(spark, data_dir).accounts)


def status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return status_disagreements(t.accounts, t.segments)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return segment_changes(t.segments_prior, t.segments)


def inactive_spend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return inactive_spend(t.purchases, t.accounts)


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return households(raw_tables(spark, data_dir).accounts)


def merchant_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant_conflicts(raw_tables(spark, data_dir).merchants)
