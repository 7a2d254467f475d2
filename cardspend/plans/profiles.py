"""A conformed customer dimension: one cleaned row per customer.

Accounts and segment rows disagree: a customer can carry several statuses, segments, birth dates
or sexes, in several spellings. Here labels are folded to their canonical form, and each attribute
takes its most frequent value (ties go to the smallest value, or the earliest date), so the choice
is deterministic and does not depend on row order. Status comes from the segment table, which
keeps it per customer; a customer without one there is active if any of its accounts is active and
inactive if any is inactive. Other account labels say nothing. ``conflicts`` counts the attributes that had more than one candidate value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.functions import with_canonical
from cardspend.settings import ACTIVE, INACTIVE
from cardspend.sources import raw_tables


def most_frequent(df: DataFrame, key: str, value: Column | str, out: str) -> DataFrame:
    """Per ``key``: the most frequent non-null ``value`` (ties: smallest) as ``out``, and
    ``<out>_choices``, the number of distinct candidates. Both aggregations merge map-side."""
    v = F.col(value) if isinstance(value, str) else value
    counts = (
        df.select(key, v.alias("__v"))
        .where(F.col("__v").isNotNull())
        .groupBy(key, "__v")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return counts.groupBy(key).agg(
        F.min_by("__v", F.struct(-F.col("__n"), F.col("__v"))).alias(out),
        F.count(F.lit(1)).alias(f"{out}_choices"),
    )


def conformed_customers(accounts: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per customer found in accounts or segments with a single segment, status, birth
    date and sex, the number of distinct accounts, where the customer was found, and the number
    of conflicting attributes."""
    seg = with_canonical(with_canonical(segments, "segment"), "status")
    acc = with_canonical(accounts, "status")
    segment = most_frequent(seg, "customer_id", "segment", "segment")
    seg_status = most_frequent(seg, "customer_id", "status", "seg_status")
    birth = most_frequent(acc, "customer_id", "birth_date", "birth_date")
    sex_value = F.upper(F.trim(F.col("sex")))
    sex = most_frequent(
        acc.where(sex_value.isin("F", "M")), "customer_id", sex_value, "sex"
    )
    acc_flags = acc.groupBy("customer_id").agg(
        F.count_distinct("account_id").alias("accounts"),
        F.max(F.col("status") == ACTIVE.lower()).alias("any_active_account"),
        F.max(F.col("status") == INACTIVE.lower()).alias("any_inactive_account"),
    )
    in_segments = segments.select("customer_id").distinct().withColumn("in_segments", F.lit(True))
    people = acc_flags.join(in_segments, "customer_id", "full")
    out = (
        people.join(segment, "customer_id", "left")
        .join(seg_status, "customer_id", "left")
        .join(birth, "customer_id", "left")
        .join(sex, "customer_id", "left")
    )
    account_status = F.when(F.col("any_active_account"), F.lit(ACTIVE)).when(
        F.col("any_inactive_account"), F.lit(INACTIVE)
    )
    status = F.coalesce(F.initcap("seg_status"), account_status)
    conflicts = sum(
        (F.coalesce(F.col(f"{c}_choices"), F.lit(0)) > 1).cast("int")
        for c in ["segment", "seg_status", "birth_date", "sex"]
    )
    return out.select(
        "customer_id",
        F.initcap("segment").alias("segment"),
        status.alias("status"),
        "birth_date",
        "sex",
        F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
        F.col("accounts").isNotNull().alias("in_accounts"),
        F.coalesce("in_segments", F.lit(False)).alias("in_segments"),
        conflicts.cast("int").alias("conflicts"),
    )


def conformed_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return conformed_customers(t.accounts, t.segments)
