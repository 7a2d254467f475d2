"""Readers for the raw landing tables.

Each table is a Parquet file or folder named ``<table>.parquet`` in a data folder. Reading with
the declared schema avoids schema inference and fails fast if a landing copy drifts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardspend.sources.schemas import RAW_TABLES, SNAPSHOTS


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema({**RAW_TABLES, **SNAPSHOTS}[table]).parquet(table_path(data_dir, table))


@dataclass(frozen=True)
class RawTables:
    """The raw tables and the earlier segment snapshots, read lazily from one folder."""

    spark: SparkSession
    data_dir: str

    @property
    def purchases(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "purchases")

    @property
    def accounts(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "accounts")

    @property
    def merchants(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "merchants")

    @property
    def segments(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "segments")

    @property
    def segments_prior(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "segments_prior")

    @property
    def segment_snapshots(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "segment_snapshots")


def raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(spark, data_dir)
