"""Streaming versions of the analytic base, the monthly KPIs and the cohort count.

Purchases arrive as a stream in ``loaded_at`` order, late rows included; accounts, segments and
merchants are static tables. Each job's final state equals the batch query over the whole table,
whatever the batch sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardspend.plans.base import BASE_COLUMNS, analytic_base
from cardspend.plans.cohort import cohort_matches
from cardspend.sources import raw_tables
from cardspend.sources.schemas import BASE
from cardspend.streaming.runner import (
    PartialStore,
    default_source,
    purchase_stream,
    read_or_empty,
    replace_partitions,
    run_available,
    state_dir,
)


def incremental_base_refresh(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the base rows of newly landed purchases to a base table partitioned by month.

    The file sink commits each micro-batch with its batch id in a log next to the data, so a
    restart neither loses nor repeats rows, and readers see only committed files. A late row
    lands in the partition of its own month. Returns the stored base.
    """
    source = source or default_source(data_dir)
    t = raw_tables(spark, data_dir)
    stream = purchase_stream(spark, source, max_files_per_trigger)
    base = analytic_base(stream, t.accounts, t.segments, t.merchants)
    out = path or f"{state_dir(spark, 'incremental_base_refresh', source)}/base"
    run_available(
        base,
        out,
        sink=lambda w: w.format("parquet").option("path", out).partitionBy("month").outputMode("append"),
    )
    return read_or_empty(spark, out, BASE).select(*BASE_COLUMNS)


CELL = ["month", "segment", "merchant_type"]
CELL_CUSTOMER = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("merchant_type", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("total_amount", T.DecimalType(22, 2)),
        T.StructField("month", T.DateType()),
    ]
)
KPI_CELLS = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("merchant_type", T.StringType()),
        T.StructField("active_customers", T.LongType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("total_amount", T.DecimalType(22, 2)),
        T.StructField("month", T.DateType()),
    ]
)


def _cells_from_partials(partials: DataFrame) -> DataFrame:
    per_customer = partials.groupBy(*CELL, "customer_id").agg(
        F.sum("transactions").alias("transactions"), F.sum("total_amount").alias("total_amount")
    )
    return per_customer.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("transactions").cast("long").alias("transactions"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"),
    )


def streaming_monthly_kpis(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep distinct customers, transactions and amount per (month, segment, merchant_type)
    current as purchases land.

    Each micro-batch aggregates its base rows per cell and customer into the partial table
    (partitioned by month), then recomputes only the months it touched and replaces those month
    partitions of the result table. Late rows therefore update their own month. Distinct
    customers stay exact because partials keep the customer key.
    """
    source = source or default_source(data_dir)
    t = raw_tables(spark, data_dir)
    root = state_dir(spark, "streaming_monthly_kpis", source)
    partials = PartialStore(f"{root}/partials", CELL_CUSTOMER, ["month"])
    result_path = f"{root}/cells"

    def process(batch: DataFrame, batch_id: int) -> None:
        base = analytic_base(batch, t.accounts, t.segments, t.merchants)
        partial = base.groupBy(*CELL, "customer_id").agg(
            F.count("txn_id").alias("transactions"),
            F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
        )
        partials.write(partial, batch_id)
        stored = partials.read(batch.sparkSession)
        touched = stored.where(F.col("batch_id") == batch_id).select("month").distinct()
        cells = _cells_from_partials(stored.join(touched, "month", "left_semi"))
        replace_partitions(cells, result_path, ["month"])

    run_available(purchase_stream(spark, source, max_files_per_trigger), root, process)
    cells = read_or_empty(spark, result_path, KPI_CELLS)
    return cells.select(*CELL, "active_customers", "transactions", "total_amount")


def streaming_cohort_count(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The restaurant cohort count kept current from the stream.

    Qualifying customer ids pass through Spark's stateful deduplication, so each customer is
    appended to the sink once, the first time it qualifies; the state holds one key per cohort
    customer and survives restarts in the checkpoint. The count is the number of stored ids.
    """
    source = source or default_source(data_dir)
    t = raw_tables(spark, data_dir)
    stream = purchase_stream(spark, source, max_files_per_trigger)
    matched = cohort_matches(stream, t.accounts, t.merchants)
    firsts = matched.dropDuplicates(["customer_id"])
    out = f"{state_dir(spark, 'streaming_cohort_count', source)}/customers"
    run_available(
        firsts,
        out,
        sink=lambda w: w.format("parquet").option("path", out).outputMode("append"),
    )
    ids = read_or_empty(spark, out, T.StructType([T.StructField("customer_id", T.LongType())]))
    return ids.agg(F.count_distinct("customer_id").alias("unique_customers"))
