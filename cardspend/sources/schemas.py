"""Declared schemas of the raw landing tables and of the analytic base."""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASES = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("sex", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

MERCHANTS = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("merchant_type", T.StringType()),
    ]
)

SEGMENTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

RAW_TABLES: dict[str, T.StructType] = {
    "purchases": PURCHASES,
    "accounts": ACCOUNTS,
    "merchants": MERCHANTS,
    "segments": SEGMENTS,
}

SEGMENT_SNAPSHOTS = T.StructType([*SEGMENTS.fields, T.StructField("snapshot_date", T.DateType())])

# Earlier copies of a raw table.
SNAPSHOTS: dict[str, T.StructType] = {"segments_prior": SEGMENTS, "segment_snapshots": SEGMENT_SNAPSHOTS}

BASE = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("merchant_type", T.StringType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("amount", T.DecimalType(12, 2)),
    ]
)
