"""The usual order in which customers use merchant types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.functions import with_canonical
from cardspend.plans.base import base_from_dir
from cardspend.settings import materialize

MIN_SUPPORT = 0.05


def frequent_sequences(base: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Sequences of two or more merchant types that at least ``min_support`` of the customers follow.

    A customer follows a sequence with purchases of its types in this order on strictly later days
    each; other purchases may lie between. Types are compared in canonical form, and nulls are left out,
    though their customers count in the whole.

    Sequences grow by one type at a time. For each customer and sequence only the earliest day on which
    it can end is kept: whatever follows a later end also follows this one. A sequence that too few
    customers follow is dropped at once, since no longer one that begins with it can be frequent.
    Customers' days are stored as one row per type, so a customer with very many purchases has no more
    rows than types.
    """
    customers = base.agg(F.count_distinct("customer_id")).first()[0]
    visits = base.select("customer_id", "merchant_type", "purchase_date").distinct()
    visits = materialize(
        with_canonical(visits, "merchant_type", "type")
        .where("type is not null")
        .groupBy("customer_id", "type")
        .agg(F.sort_array(F.collect_set("purchase_date")).alias("days"))
    )

    def frequent(followed: DataFrame) -> DataFrame:
        counts = followed.groupBy("sequence").agg(F.count(F.lit(1)).alias("customers"))
        return materialize(counts.where(F.col("customers") / F.lit(customers) >= min_support))

    followed = visits.select("customer_id", F.array("type").alias("sequence"), F.get("days", F.lit(0)).alias("end"))
    kept = frequent(followed)
    found = kept.limit(0)
    while not kept.isEmpty():
        later = F.get(F.filter("days", lambda day: day > F.col("end")), F.lit(0))
        followed = materialize(
            followed.join(kept, "sequence", "left_semi")
            .join(visits, "customer_id")
            .select("customer_id", F.concat("sequence", F.array("type")).alias("sequence"), later.alias("end"))
            .where("end is not null")
        )
        kept = frequent(followed)
        found = found.union(kept)
    return found.select("sequence", "customers", (F.col("customers") / F.lit(customers)).alias("support"))


def merchant_type_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_sequences(base_from_dir(spark, data_dir))
