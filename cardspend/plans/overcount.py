"""How much of the analytic base comes from repeated rows and repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.functions import age_at, in_period, month_start
from cardspend.settings import ANALYSIS_PERIOD, VALID_AGES, Period
from cardspend.sources import raw_tables

MATCH = ["account_id", "merchant_id", "purchase_date"]


def _once(df: DataFrame) -> DataFrame:
    """Each distinct row with the number of its ``copies``; nulls equal each other."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def base_levels(
    purchases: DataFrame,
    accounts: DataFrame,
    segments: DataFrame,
    merchants: DataFrame,
    period: Period = ANALYSIS_PERIOD,
    ages: tuple[int, int] = VALID_AGES,
) -> DataFrame:
    """Rows and amount of each month's base, counted at four levels.

    ``as_built``: all base rows. ``purchases_once``: without exact repeats in purchases.
    ``tables_once``: without exact repeats in any table, so only repeated keys still multiply.
    ``matched_once``: each distinct purchase once, whatever it matches.

    What a purchase matches depends on its account, merchant and day alone. The joins therefore carry
    one row for each of these, with the number of matches instead of the matches themselves.
    """
    valid = purchases.where(in_period("purchase_date", period) & (F.col("amount") > 0))
    bought = (
        _once(valid)
        .groupBy(*MATCH)
        .agg(
            F.sum("copies").alias("all_rows"),
            F.sum(F.col("amount") * F.col("copies")).alias("all_amount"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("amount").alias("amount"),
        )
    )
    counts = [F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("once")]
    sellers = _once(merchants).groupBy("merchant_id").agg(*counts)
    per_customer = _once(segments).groupBy("customer_id").agg(*counts)
    holders = (
        _once(accounts)
        .withColumnRenamed("copies", "accounts")
        .join(per_customer, "customer_id")
        .groupBy("account_id", "birth_date")
        .agg(F.sum(F.col("accounts") * F.col("copies")).alias("profiles"), F.sum("once").alias("profiles_once"))
    )
    sold = bought.join(sellers, "merchant_id")
    matched = (
        sold.join(holders, "account_id")
        .where(age_at("birth_date", "purchase_date").between(*ages))
        .groupBy(*sold.columns)
        .agg(F.sum("profiles").alias("profiles"), F.sum("profiles_once").alias("profiles_once"))
    )
    every, once = F.col("copies") * F.col("profiles"), F.col("once") * F.col("profiles_once")
    levels = {
        "as_built": ("all_rows", "all_amount", every),
        "purchases_once": ("rows", "amount", every),
        "tables_once": ("rows", "amount", once),
        "matched_once": ("rows", "amount", F.lit(1)),
    }
    sums = [
        F.struct(
            F.lit(level).alias("level"),
            F.sum(F.col(rows) * times).cast("long").alias("rows"),
            F.sum(F.col(amount).cast("decimal(22,2)") * times.cast("decimal(10,0)")).cast("decimal(22,2)").alias("total_amount"),
        )
        for level, (rows, amount, times) in levels.items()
    ]
    return (
        matched.groupBy(month_start("purchase_date").alias("month"))
        .agg(F.array(*sums).alias("levels"))
        .select("month", F.inline("levels"))
    )


def base_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return base_levels(t.purchases, t.accounts, t.segments, t.merchants)
