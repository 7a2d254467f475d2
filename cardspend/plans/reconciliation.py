"""Where every raw purchase ends up on its way into the analytic base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.functions import age_at, in_period
from cardspend.settings import ANALYSIS_PERIOD, VALID_AGES, Period
from cardspend.sources import raw_tables

OUTCOMES = [
    "missing_date",
    "out_of_period",
    "invalid_amount",
    "unknown_account",
    "unknown_merchant",
    "no_segment",
    "implausible_age",
    "kept",
]


def purchase_outcomes(
    purchases: DataFrame,
    accounts: DataFrame,
    segments: DataFrame,
    merchants: DataFrame,
    period: Period = ANALYSIS_PERIOD,
    ages: tuple[int, int] = VALID_AGES,
) -> DataFrame:
    """Purchases and amount per outcome, the first of ``OUTCOMES`` that applies; all are listed.

    ``base_rows`` are the rows that kept purchases have in the base, where repeated dimension keys
    multiply them. Purchases are counted by account, merchant and day before the joins. Those that
    their own columns rule out shrink to one group for each reason.
    """
    date, amount = F.col("purchase_date"), F.col("amount")
    early = (
        F.when(date.isNull(), "missing_date")
        .when(~in_period(date, period), "out_of_period")
        .when(amount.isNull() | (amount <= 0), "invalid_amount")
    )
    keys = ["account_id", "merchant_id", "purchase_date"]
    grouped = (
        purchases.withColumn("early", early)
        .select("early", "amount", *(F.when(F.col("early").isNull(), F.col(k)).alias(k) for k in keys))
        .groupBy("early", *keys)
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total_amount"))
    )
    sellers = merchants.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("sellers"))
    by_account = (
        grouped.join(sellers, "merchant_id", "left")
        .groupBy("early", "account_id", "purchase_date", F.col("sellers").isNotNull().alias("sold"))
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("total_amount").alias("total_amount"),
            F.sum(F.col("purchases") * F.col("sellers")).alias("matches"),
        )
    )
    per_customer = segments.groupBy("customer_id").agg(F.count(F.lit(1)).alias("segments"))
    holders = accounts.join(per_customer, "customer_id", "left").select(
        "account_id", "birth_date", "segments", F.lit(True).alias("known")
    )
    valid_age = age_at("birth_date", "purchase_date").between(*ages)
    judged = (
        by_account.join(holders, "account_id", "left")
        .groupBy(*by_account.columns)
        .agg(
            F.max("known").alias("known"),
            F.max("segments").alias("segments"),
            F.sum(F.when(valid_age, F.col("segments"))).alias("profiles"),
        )
    )
    outcome = (
        F.when(F.col("early").isNotNull(), F.col("early"))
        .when(F.col("known").isNull(), "unknown_account")
        .when(~F.col("sold"), "unknown_merchant")
        .when(F.col("segments").isNull(), "no_segment")
        .when(F.col("profiles").isNull(), "implausible_age")
        .otherwise("kept")
    )
    counted = judged.select(
        outcome.alias("outcome"),
        "purchases",
        "total_amount",
        F.when(outcome == "kept", F.col("matches") * F.col("profiles")).alias("base_rows"),
    )
    nothing = purchases.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, OUTCOMES))), F.lit(0), F.lit(0), F.lit(0)
    )
    return counted.union(nothing).groupBy("outcome").agg(
        F.sum("purchases").cast("long").alias("purchases"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"),
        F.sum("base_rows").cast("long").alias("base_rows"),
    )


def base_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return purchase_outcomes(t.purchases, t.accounts, t.segments, t.merchants)
