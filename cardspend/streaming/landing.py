"""Streaming checks on purchase rows as they land: quality counts, deduplication and daily
merchant totals closed after a grace period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardspend.functions import month_start, utc_date
from cardspend.settings import materialize, session_settings, small_tasks
from cardspend.sources import raw_tables
from cardspend.sources.schemas import PURCHASES
from cardspend.streaming.runner import (
    PartialStore,
    default_source,
    purchase_stream,
    read_or_empty,
    run_available,
    state_dir,
)

QUALITY_COUNTS = [
    "rows",
    "nonpositive_amount",
    "missing_date",
    "missing_amount",
    "unknown_account",
    "unknown_merchant",
    "late_rows",
]
QUALITY_PARTIAL = T.StructType(
    [T.StructField(c, T.LongType()) for c in QUALITY_COUNTS]
    + [T.StructField("load_date", T.DateType())]
)


def landing_flags(batch: DataFrame, accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Quality counts per UTC load date for one batch of purchase rows. Key existence is a left
    join to the distinct key lists, so repeated dimension keys never multiply rows."""
    known_acc = accounts.select(F.col("account_id").alias("__acc")).distinct()
    known_mer = merchants.select(F.col("merchant_id").alias("__mer")).distinct()
    j = batch.join(known_acc, F.col("account_id") == F.col("__acc"), "left").join(
        known_mer, F.col("merchant_id") == F.col("__mer"), "left"
    )
    load_date = utc_date("loaded_at")
    late = F.datediff(load_date, "purchase_date") > 2
    return j.groupBy(load_date.alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("amount") <= 0).alias("nonpositive_amount"),
        F.count_if(F.col("purchase_date").isNull()).alias("missing_date"),
        F.count_if(F.col("amount").isNull()).alias("missing_amount"),
        F.count_if(F.col("__acc").isNull()).alias("unknown_account"),
        F.count_if(F.col("__mer").isNull()).alias("unknown_merchant"),
        F.count_if(late).alias("late_rows"),
    )


def streaming_quality_counts(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Incident counts per landing day, kept as additive per-batch partials; the result sums
    them per day."""
    source = source or default_source(data_dir)
    t = raw_tables(spark, data_dir)
    root = state_dir(spark, "streaming_quality_counts", source)
    partials = PartialStore(f"{root}/partials", QUALITY_PARTIAL)

    def process(batch: DataFrame, batch_id: int) -> None:
        partials.write(landing_flags(batch, t.accounts, t.merchants), batch_id)

    run_available(purchase_stream(spark, source, max_files_per_trigger), root, process)
    stored = partials.read(spark)
    return stored.groupBy("load_date").agg(*[F.sum(c).cast("long").alias(c) for c in QUALITY_COUNTS])


CLEAN_PURCHASES = T.StructType([*PURCHASES.fields, T.StructField("load_month", T.DateType())])


def streaming_purchase_dedup(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each distinct purchase row once to the clean table.

    Exact repeats share their load time, so each micro-batch is compared only with the stored rows
    of its own load months, however late and in whatever order files land. A re-run batch replaces
    its own rows.
    """
    source = source or default_source(data_dir)
    out = path or f"{state_dir(spark, 'streaming_purchase_dedup', source)}/clean"
    clean = PartialStore(out, CLEAN_PURCHASES, ["load_month"])

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.distinct().withColumn("load_month", month_start(utc_date("loaded_at")))
        earlier = clean.read(batch.sparkSession).where(F.col("batch_id") < batch_id)
        stored = earlier.select(*[F.col(c).alias(f"stored_{c}") for c in CLEAN_PURCHASES.fieldNames()])
        same = new["load_month"] == stored["stored_load_month"]
        for c in PURCHASES.fieldNames():
            same &= new[c].eqNullSafe(stored[f"stored_{c}"])
        # An outer join, unlike an anti-join, lets Spark skip the folders of other months.
        fresh = new.join(stored, same, "left").where("stored_load_month is null")
        clean.write(fresh.select(*CLEAN_PURCHASES.fieldNames()), batch_id)

    run_available(purchase_stream(spark, source, max_files_per_trigger), out, process)
    return clean.read(spark).select(*PURCHASES.fieldNames())


# A day's totals accept rows loaded before the start (UTC) of the third day after it.
GRACE_DAYS = 3
DAILY_PARTIAL = T.StructType(
    [
        T.StructField("purchase_date", T.DateType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("total_amount", T.DecimalType(22, 2)),
        T.StructField("month", T.DateType()),
    ]
)
PROGRESS = T.StructType([T.StructField("max_load_date", T.DateType())])
DAILY_OUT = T.StructType(
    [
        T.StructField("purchase_date", T.DateType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("total_amount", T.DecimalType(22, 2)),
    ]
)


def counted_rows(batch: DataFrame) -> DataFrame:
    """Rows that count for their day: known date and merchant, and loaded before the day closes."""
    closes = F.date_add("purchase_date", GRACE_DAYS)
    return batch.where(
        F.col("purchase_date").isNotNull()
        & F.col("merchant_id").isNotNull()
        & (utc_date("loaded_at") < closes)
    )


def _raw_day_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("purchase_date", "merchant_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("total_amount"),
    )


def _month_at_or_after(day: dt.date, shift: int) -> Column:
    """``month`` is not before the month of ``day + shift`` days (true if that underflows)."""
    try:
        first = (day + dt.timedelta(days=shift)).replace(day=1)
    except OverflowError:
        return F.lit(True)
    return F.col("month") >= F.lit(first)


def _month_at_or_before(day: dt.date, shift: int) -> Column:
    """``month`` is not after the month of ``day + shift`` days (false if that underflows)."""
    try:
        first = (day + dt.timedelta(days=shift)).replace(day=1)
    except OverflowError:
        return F.lit(False)
    return F.col("month") <= F.lit(first)


def _day_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("purchase_date", "merchant_id").agg(
        F.sum("purchases").cast("long").alias("purchases"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"),
    )


def streaming_merchant_daily_totals(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily purchase totals per merchant. A day closes once rows loaded on the third day after
    it have been seen; rows loaded later are dropped as too late.

    Each micro-batch writes its counted rows' partial totals and the latest load date it saw.
    Days that close in this batch are emitted once into the closed-days table (keyed by batch id,
    so a re-run batch replaces its own output). Rows that were loaded in time but landed after
    their day closed, in a file out of order, are emitted as additions to it. The result is the
    closed days plus the totals of days still open when the landed rows ran out.
    """
    source = source or default_source(data_dir)
    root = state_dir(spark, "streaming_merchant_daily_totals", source)
    partials = PartialStore(f"{root}/partials", DAILY_PARTIAL, ["month"])
    progress = PartialStore(f"{root}/progress", PROGRESS)
    closed = PartialStore(f"{root}/closed", DAILY_OUT)

    def process(batch: DataFrame, batch_id: int) -> None:
        with session_settings(batch.sparkSession, small_tasks(batch.sparkSession, batch.count())):
            close_days(batch, batch_id)

    def close_days(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        partial = _raw_day_totals(counted_rows(batch)).withColumn("month", F.trunc("purchase_date", "month"))
        partials.write(partial, batch_id)
        progress.write(batch.agg(F.max(utc_date("loaded_at")).alias("max_load_date")), batch_id)
        seen = progress.read(session)
        now, before = seen.agg(
            F.max("max_load_date"),
            F.max(F.when(F.col("batch_id") < batch_id, F.col("max_load_date"))),
        ).first()
        if now is None:
            return
        # Days closing now lie in (before - grace, now - grace]; the month bounds let the scan
        # skip every month folder outside that window instead of reading all history.
        closes = F.date_add("purchase_date", GRACE_DAYS)
        newly = _month_at_or_before(now, -GRACE_DAYS) & (closes <= F.lit(now))
        if before is not None:
            newly = newly & _month_at_or_after(before, 1 - GRACE_DAYS) & (closes > F.lit(before))
        emitted = partials.read(session).where(newly)
        if before is not None:
            own = partials.read(session).where(F.col("batch_id") == batch_id)
            emitted = emitted.unionByName(own.where(closes <= F.lit(before)))
        closed.write(_day_totals(emitted), batch_id)

    run_available(
        purchase_stream(spark, source, max_files_per_trigger), root, process
    )
    done = closed.read(spark).select(*DAILY_OUT.fieldNames())
    now = progress.read(spark).agg(F.max("max_load_date")).first()[0]
    still_open = partials.read(spark)
    if now is not None:
        still_open = still_open.where(
            _month_at_or_after(now, 1 - GRACE_DAYS) & (F.date_add("purchase_date", GRACE_DAYS) > F.lit(now))
        )
    totals = done.unionByName(still_open.select(*DAILY_OUT.fieldNames()))
    return materialize(_day_totals(totals), totals.count())
