"""How long customers take to buy again, and their spells of activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardspend.functions import in_period
from cardspend.plans.base import base_from_dir
from cardspend.settings import HISTORY_PERIOD, RECENCY_AS_OF, Period
from cardspend.sources import raw_tables


def waiting_curve(base: DataFrame, last_day: dt.date = RECENCY_AS_OF) -> DataFrame:
    """Per segment and number of days: waits that ended after just so long, waits of at least that
    length, and the share of customers still waiting then.

    A customer's wait starts on each day with purchases and ends on the next one. The last wait is
    unfinished and runs to ``last_day``. It counts among the others up to its length (Kaplan-Meier), so
    customers who have not come back yet do not make the waits look short. Waits are counted by length
    first, so the running sums see at most one row per segment and day of the period.
    """
    days = base.select("customer_id", "segment", "purchase_date").distinct()
    following = F.lead("purchase_date").over(Window.partitionBy("customer_id", "segment").orderBy("purchase_date"))
    waits = days.withColumn("next", following).select(
        "segment",
        F.datediff(F.coalesce("next", F.lit(last_day)), "purchase_date").alias("days"),
        F.col("next").isNotNull().alias("done"),
    )
    lengths = waits.groupBy("segment", "days").agg(F.count("*").alias("n"), F.count_if("done").alias("ended"))
    by_length = Window.partitionBy("segment").orderBy("days")
    left = F.lit(1) - F.col("ended") / F.col("at_risk")
    return (
        lengths.withColumn("at_risk", F.sum("n").over(by_length.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("still_waiting", F.product(left).over(by_length.rowsBetween(Window.unboundedPreceding, 0)))
        .where("ended > 0")
        .select("segment", "days", "at_risk", "ended", "still_waiting")
    )


def next_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return waiting_curve(base_from_dir(spark, data_dir))


def activity_spells(purchases: DataFrame, accounts: DataFrame, period: Period = HISTORY_PERIOD, pause: int = 4) -> DataFrame:
    """Each customer's purchases cut where a wait is longer than ``pause`` times its median wait.

    A purchase belongs to every holder of its account, once. Purchases are summed up by account and
    day before they meet the holders.
    """
    daily = (
        purchases.where(in_period("purchase_date", period) & (F.col("amount") > 0))
        .groupBy("account_id", "purchase_date")
        .agg(F.count("*").alias("purchases"), F.sum("amount").alias("total_amount"))
    )
    own = Window.partitionBy("customer_id")
    by_day = own.orderBy("purchase_date")
    wait = F.datediff("purchase_date", F.lag("purchase_date").over(by_day))
    pauses = F.count_if(F.col("wait") > pause * F.col("usual"))
    return (
        daily.join(accounts.select("account_id", "customer_id").distinct(), "account_id")
        .groupBy("customer_id", "purchase_date")
        .agg(F.sum("purchases").alias("purchases"), F.sum("total_amount").alias("total_amount"))
        .withColumn("wait", wait)
        .withColumn("usual", F.median("wait").over(own))
        .withColumn("spell", pauses.over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("purchase_date").alias("spell_start"),
            F.max("purchase_date").alias("spell_end"),
            F.count("*").alias("active_days"),
            F.sum("purchases").alias("purchases"),
            F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"),
        )
        .drop("spell")
    )


def customer_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return activity_spells(t.purchases, t.accounts)
