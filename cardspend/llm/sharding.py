"""Uniform shuffle of a table into shards of equal row counts.

The shuffle works in two passes, so no machine needs to hold more than one bucket. The first pass
scatters rows by a seeded hash into buckets that fit in memory. The second draws a Fisher-Yates
permutation of each bucket. Buckets laid end to end are one random order of the table, which is
cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardspend.llm.tables import documents

BUCKET_BYTES = 8 * 1024 * 1024
SHARDS = 16


def shuffle_into_shards(
    rows: DataFrame, shards: int = SHARDS, seed: int = 17, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0).

    Every row is kept, repeated rows and nulls included; an empty table gives no rows. Columns of
    the input named ``shard`` or ``slot`` are replaced. Rows scatter by a hash of all their
    columns, so maps are not supported, and wholly identical rows share a bucket.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    sizes = [
        F.coalesce(F.octet_length(f.name), F.lit(0))
        for f in rows.schema
        if f.name in kept and isinstance(f.dataType, (T.StringType, T.BinaryType))
    ]
    size = sum(sizes, F.lit(16 * len(kept)).cast("long"))
    total, n_bytes = rows.agg(F.count("*"), F.sum(size)).first()
    buckets = -(-(n_bytes or 1) // bucket_bytes)

    record = F.struct(*kept)
    scattered = rows.select(
        record.alias("record"), F.xxhash64(F.lit(seed), record).alias("draw")
    ).withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        scattered.groupBy("bucket")
        .count()
        .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    # Sorting first makes the permutation independent of the order in which rows arrived.
    order = F.shuffle(F.sort_array(F.collect_list(F.struct("draw", "record"))), seed)
    placed = (
        scattered.repartition("bucket")
        .groupBy("bucket")
        .agg(order.alias("rows"))
        .join(starts, "bucket")
        .select("start", F.posexplode("rows").alias("offset", "row"))
        .withColumn("place", F.col("start") + F.col("offset"))
        .withColumn("shard", F.expr(f"place * {shards} div {max(total, 1)}"))
    )
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.select(
        "row.record.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder ``shard=<n>`` of Parquet files under ``path``."""
    sharded.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text.

    A null text counts as having no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(documents(spark, data_dir)).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
