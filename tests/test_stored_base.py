"""Analyses of a stored base, and results that hand-built rows settle."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from cardspend.operators.sampling import fixed_size_sample
from cardspend.plans import customers, profiles, quality
from cardspend.plans.base import base_from_dir
from cardspend.sources.schemas import ACCOUNTS, PURCHASES, SEGMENTS


def test_retention_counts_neighbouring_months_only(spark):
    jan, feb, apr, may = (dt.date(2023, m, 1) for m in (1, 2, 4, 5))
    active = [(1, jan), (1, feb), (2, jan), (2, apr), (3, feb), (3, apr), (3, may), (None, jan), (None, feb)]
    got = {r.month: tuple(r)[1:] for r in customers.retention(spark.createDataFrame(active, "customer_id long, month date")).collect()}
    assert got == {jan: (3, 0, None), feb: (3, 1, 1 / 3), apr: (2, 0, None), may: (1, 1, 0.5)}


def test_cleaned_status_ignores_spaces_and_unknown_labels(spark):
    accounts = [(1, 1, None, None, " Activo"), (2, 2, None, None, "INACTIVO "), (3, 3, None, None, "?"), (4, 4, None, None, None)]
    found = profiles.conformed_customers(spark.createDataFrame(accounts, ACCOUNTS), spark.createDataFrame([], SEGMENTS)).collect()
    assert {r.customer_id: r.status for r in found} == {1: "Activo", 2: "Inactivo", 3: None, 4: None}


def test_unusual_amounts_need_a_spread(spark):
    at = dt.datetime(2023, 1, 1)
    amounts = [(7, "10.10")] * 50 + [(8, "10.00")] * 20 + [(8, "12.00")] * 20 + [(8, "90000.00"), (9, "5.00"), (None, "9.00")]
    rows = [(i, 1, m, None, D(a), at) for i, (m, a) in enumerate(amounts)]
    found = quality.unusual_amounts(spark.createDataFrame(rows, PURCHASES)).collect()
    assert [r.amount for r in found] == [D("90000.00")]


def test_a_copied_file_gives_the_same_sample(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/purchases.parquet").coalesce(1).write.parquet(f"{tmp_path}/a")
    file = next((tmp_path / "a").glob("part-*"))
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / file.name).write_bytes(file.read_bytes())
    drawn = []
    for folder in "ab":
        rows = spark.read.parquet(f"{tmp_path}/{folder}").select("*", F.col("_metadata.file_name").alias("f"), F.col("_metadata.row_index").alias("i"))
        drawn.append(sorted(fixed_size_sample(rows, 50, 1, row_id=("f", "i")).select(F.hash("*")).collect()))
    assert drawn[0] == drawn[1]
