"""Segments over time: validity ranges from dated snapshots, and reports by the segment of the day.

A customer's state in a snapshot is the set of its segments there. A range is the longest run of
neighbouring snapshots with the same state.

The ranges are stored so that a further snapshot only meets the ranges that are still open:

- ``closed/closed_by=<date>`` holds the ranges that ended with the snapshot of that date,
- ``open/as_of=<date>`` holds those open after it.

A snapshot writes its own two folders and changes no earlier one. A run that stopped midway is
repeated without harm.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardspend.functions import age_at, in_period, month_start, with_canonical
from cardspend.settings import ANALYSIS_PERIOD, VALID_AGES, Period, materialize
from cardspend.sources import raw_tables
from cardspend.sources.raw import table_path
from cardspend.streaming.runner import read_or_empty, replace_partitions, state_dir

RANGES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("segments", T.ArrayType(T.StringType())),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)


def snapshot_states(snapshots: DataFrame) -> DataFrame:
    """``customer_id, snapshot_date`` and ``segments``, the sorted canonical labels; without labels no row."""
    labels = with_canonical(snapshots.select("customer_id", "snapshot_date", "segment"), "segment").where("segment is not null")
    return labels.groupBy("customer_id", "snapshot_date").agg(F.sort_array(F.collect_set("segment")).alias("segments"))


def segment_ranges(snapshots: DataFrame) -> DataFrame:
    """The ranges of all snapshots at once: ``customer_id, segments, valid_from, valid_to``.

    ``valid_to`` is the day before the first snapshot after the range, or null if there is none.
    """
    order = Window.orderBy("snapshot_date")
    dates = snapshots.select("snapshot_date").distinct().select(
        "snapshot_date",
        F.row_number().over(order).alias("number"),
        F.date_sub(F.lead("snapshot_date").over(order), 1).alias("last_day"),
    )
    own = F.row_number().over(Window.partitionBy("customer_id", "segments").orderBy("number"))
    return (
        snapshot_states(snapshots)
        .join(dates, "snapshot_date")
        .withColumn("run", F.col("number") - own)
        .groupBy("customer_id", "segments", "run")
        .agg(F.min("snapshot_date").alias("valid_from"), F.max_by("last_day", "number").alias("valid_to"))
        .select(*RANGES.fieldNames())
    )


def extend_ranges(still_open: DataFrame, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """The ranges open before the snapshot of ``day``, ended where the state changed, and the new ones."""
    now = snapshot_states(snapshot).select(F.col("customer_id").alias("own_id"), F.col("segments").alias("own"))
    same = (F.col("customer_id") == F.col("own_id")) & (F.col("segments") == F.col("own"))
    return still_open.join(now, same, "full_outer").select(
        F.coalesce("customer_id", "own_id").alias("customer_id"),
        F.coalesce("segments", "own").alias("segments"),
        F.coalesce("valid_from", F.lit(day)).alias("valid_from"),
        F.when(F.col("own_id").isNull(), F.lit(day - dt.timedelta(days=1))).alias("valid_to"),
    )


class SegmentHistory:
    """The stored ranges under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _read(self, part: str, key: str) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/{part}", T.StructType([*RANGES.fields, T.StructField(key, T.DateType())]))

    def last_snapshot(self) -> dt.date | None:
        return self._read("open", "as_of").agg(F.max("as_of")).first()[0]

    def ranges(self) -> DataFrame:
        """All ranges after the last snapshot taken in."""
        last = F.lit(self.last_snapshot())
        done = self._read("closed", "closed_by").where(F.col("closed_by") <= last)
        still_open = self._read("open", "as_of").where(F.col("as_of") == last)
        return done.drop("closed_by").unionByName(still_open.drop("as_of")).where("customer_id is not null")

    def _write(self, ranges: DataFrame, day: dt.date) -> None:
        """Ended ranges first: ``open`` names the last snapshot, so it is written when all else is."""
        closed_by = F.date_add("valid_to", 1).alias("closed_by")
        replace_partitions(ranges.where("valid_to is not null").select("*", closed_by), f"{self.path}/closed", ["closed_by"])
        # A row without a customer keeps the date of a snapshot after which no range is open.
        mark = self.spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in RANGES])
        kept = ranges.where("valid_to is null").unionByName(mark).withColumn("as_of", F.lit(day))
        replace_partitions(kept, f"{self.path}/open", ["as_of"])

    def update(self, snapshots: DataFrame) -> None:
        """Take in the snapshots dated after the last one known, in date order.

        The first time, all ranges are built at once.
        """
        last = self.last_snapshot()
        if last is None:
            day = snapshots.agg(F.max("snapshot_date")).first()[0]
            if day is not None:
                self._write(materialize(segment_ranges(snapshots)), day)
            return
        later = snapshots.where(F.col("snapshot_date") > F.lit(last))
        for (day,) in later.select("snapshot_date").distinct().orderBy("snapshot_date").collect():
            still_open = self._read("open", "as_of").where((F.col("as_of") == F.lit(last)) & F.col("customer_id").isNotNull())
            snapshot = later.where(F.col("snapshot_date") == F.lit(day))
            self._write(materialize(extend_ranges(still_open.drop("as_of"), snapshot, day)), day)
            last = day


def segment_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Bring the stored ranges up to the latest snapshot of ``data_dir`` and return them."""
    source = table_path(data_dir, "segment_snapshots")
    history = SegmentHistory(spark, path or state_dir(spark, "segment_history", source))
    history.update(raw_tables(spark, data_dir).segment_snapshots)
    return history.ranges()


def kpis_by_segment_of_the_day(
    purchases: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    ranges: DataFrame,
    period: Period = ANALYSIS_PERIOD,
    ages: tuple[int, int] = VALID_AGES,
) -> DataFrame:
    """Customers, transactions and amount per month, segment on the day of purchase and merchant type.

    Purchases from before a customer's first snapshot have no segment and are left out. Labels are
    canonical. Accounts meet the ranges first, so purchases are shuffled once for both.
    """
    tx = purchases.where(in_period("purchase_date", period) & (F.col("amount") > 0)).select(
        "txn_id", "account_id", "merchant_id", "purchase_date", "amount"
    )
    valid = ranges.where(
        (F.col("valid_from") < F.lit(period.end)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(period.start)))
    )
    profile = accounts.select("account_id", "customer_id", "birth_date").join(valid, "customer_id")
    on_the_day = (F.col("purchase_date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("purchase_date") <= F.col("valid_to"))
    )
    types = with_canonical(merchants.select("merchant_id", "merchant_type"), "merchant_type")
    return (
        tx.join(profile, "account_id")
        .where(on_the_day & age_at("birth_date", "purchase_date").between(*ages))
        .join(types, "merchant_id")
        .withColumn("segment", F.explode("segments"))
        .groupBy(month_start("purchase_date").alias("month"), "segment", "merchant_type")
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.count("txn_id").alias("transactions"),
            F.sum("amount").alias("total_amount"),
        )
    )


def segment_at_purchase_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return kpis_by_segment_of_the_day(t.purchases, t.accounts, t.merchants, segment_ranges(t.segment_snapshots))
