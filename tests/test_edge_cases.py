"""Small hand-checkable tables covering the tricky semantics of the spending analyses.

Each row has a purpose: boundary dates, a birthday inside the period, a shared account, a
repeated transaction id, an orphan, null dates and amounts, and a customer in two segments.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cardspend.functions import age_at, label_matches, round_cents
from cardspend.operators.keys import consecutive_keys
from cardspend.plans.base import analytic_base
from cardspend.plans.cohort import cohort_customer_count
from cardspend.plans.quality import key_integrity, quality_rules
from cardspend.plans.rft import rft_by_customer, rft_by_segment
from cardspend.sources.schemas import ACCOUNTS, MERCHANTS, PURCHASES, SEGMENTS

d = dt.date


@pytest.fixture(scope="module")
def edge(spark):
    merchants = [(1, "Alfa", "Restaurante"), (2, "Alfa", "Restaurante"), (3, "Beta", "Supermercado")]
    segments = [
        (1, "A", "Activo"), (2, "A", "Inactivo"), (2, "B", "Activo"),
        (3, "B", "Activo"), (4, "B", "Activo"), (7, "B", "Activo"),
    ]
    accounts = [
        (10, 1, d(1990, 5, 10), "F", "Activo"),
        (11, 1, d(1990, 5, 10), "F", "Activo"),
        (20, 2, d(1980, 1, 1), "F", "Inactivo"),
        (30, 3, d(2005, 3, 15), "F", "Activo"),
        (40, 4, d(1942, 4, 1), "F", "Activo"),
        (50, 5, d(1996, 1, 9), "F", "Activo"),
        (50, 6, d(1996, 1, 10), "F", "Activo"),
        (70, 7, None, "F", "Activo"),
    ]
    t0 = dt.datetime(2025, 1, 1)
    purchases = [
        (1, 10, 1, d(2023, 1, 1), D("10.00")),
        (2, 11, 2, d(2023, 1, 20), D("20.01")),
        (3, 10, 3, d(2023, 1, 31), D("5.00")),
        (4, 20, 1, d(2023, 1, 15), D("30.00")),
        (5, 30, 3, d(2023, 3, 14), D("7.00")),
        (6, 30, 3, d(2023, 3, 15), D("8.00")),
        (7, 40, 3, d(2023, 3, 31), D("9.00")),
        (8, 40, 3, d(2023, 4, 1), D("9.00")),
        (9, 10, 1, d(2023, 6, 30), D("5.01")),
        (10, 10, 1, d(2023, 7, 1), D("1.00")),
        (11, 10, 1, d(2023, 2, 1), D("0.00")),
        (11, 99, 1, d(2023, 2, 1), D("4.00")),
        (12, 70, 1, d(2023, 2, 1), D("4.00")),
        (13, 10, 1, None, None),
        (14, 10, 1, d(2024, 9, 1), D("1.00")),
        (15, 11, 2, d(2024, 9, 30), D("1.00")),
        (16, 50, 1, d(2024, 9, 15), D("-1.00")),
    ]
    return {
        "purchases": spark.createDataFrame([p + (t0,) for p in purchases], PURCHASES),
        "accounts": spark.createDataFrame(accounts, ACCOUNTS),
        "merchants": spark.createDataFrame(merchants, MERCHANTS),
        "segments": spark.createDataFrame(segments, SEGMENTS),
    }


def _base(e):
    return analytic_base(e["purchases"], e["accounts"], e["segments"], e["merchants"])


def test_cohort_count(edge):
    assert cohort_customer_count(edge["purchases"], edge["accounts"], edge["merchants"]).first()[0] == 2


def test_quality_rules(edge):
    got = {r.rule: (r.incidents, r.population) for r in quality_rules(edge["purchases"], edge["accounts"]).collect()}
    assert got == {
        "out_of_period": (4, 17),
        "nonpositive_amount": (2, 17),
        "inactive_customers": (1, 5),
        "inactive_transactions": (1, 12),
        "implausible_age": (2, 5),
    }


def test_key_integrity(edge):
    got = dict(key_integrity(edge["purchases"], edge["accounts"], edge["segments"], edge["merchants"]).collect())
    assert got == {
        "merchant_name_many_ids": 1, "customer_many_statuses": 1, "customer_many_segments": 1,
        "repeated_customer_ids": 1, "shared_accounts": 1, "multi_account_txn": 1,
        "repeated_txn_ids": 1, "accounts_without_segment": 2, "orphan_transactions": 1,
    }


def test_base_rows(edge):
    rows = _base(edge).collect()
    assert sorted(r.txn_id for r in rows) == [1, 2, 3, 4, 4, 6, 7, 9]
    assert sum(r.amount for r in rows) == D("117.02")


def test_rft(edge):
    customers = rft_by_customer(_base(edge))
    got = sorted(tuple(r) for r in customers.collect())
    assert got == [
        (1, "A", 0, 4, D("10.01")),
        (2, "A", 166, 1, D("30.00")),
        (2, "B", 166, 1, D("30.00")),
        (3, "B", 107, 1, D("8.00")),
        (4, "B", 91, 1, D("9.00")),
    ]
    segments = sorted(tuple(r) for r in rft_by_segment(customers).collect())
    assert segments == [("A", 83, 2, D("20.01"), 2), ("B", 121, 1, D("15.67"), 3)]


def test_expression_cases(spark):
    row = spark.range(1).select(
        age_at(F.lit(d(2004, 2, 29)), F.lit(d(2022, 2, 28))).alias("leap"),
        age_at(F.lit(d(2004, 2, 29)), F.lit(d(2022, 2, 27))).alias("leap_before"),
        age_at(F.lit(None).cast("date"), F.lit(d(2022, 2, 27))).alias("unknown"),
        label_matches(F.lit("activo "), "Activo").alias("trailing"),
        label_matches(F.lit(" Activo"), "Activo").alias("leading"),
        label_matches(F.lit("Cafeteria"), "Cafetería").alias("accent"),
    ).first()
    assert (row.leap, row.leap_before, row.unknown) == (18, 17, None)
    assert (row.trailing, row.leading, row.accent) == (True, False, False)
    # 5,000 x 1.01 and 5,001 x 1.00 average to 1.004999..., which rounds to 1.00.
    amounts = [(D("1.01"),)] * 5000 + [(D("1.00"),)] * 5001
    mean = spark.createDataFrame(amounts, "amount decimal(12,2)").agg(
        round_cents(F.sum("amount"), F.count("*")).alias("m")
    )
    assert mean.first().m == D("1.00")
    half = spark.createDataFrame([(D("10.00"),), (D("10.01"),)], "amount decimal(12,2)").agg(
        round_cents(F.sum("amount"), F.count("*")).alias("m")
    )
    assert half.first().m == D("10.01")


@pytest.mark.parametrize("buckets", [1, 3, 7])
def test_consecutive_keys_do_not_depend_on_partitioning(spark, buckets):
    rows = [(None, "x"), ("b", None), ("a", "z"), ("a", "y"), ("é", "q"), ("B", "q"), ("", "")]
    df = spark.createDataFrame(rows * 1, "name string, kind string").repartition(buckets)
    got = [tuple(r) for r in consecutive_keys(df, ["name", "kind"], "key", 3001, buckets).orderBy("key").collect()]
    ordered = sorted(rows, key=lambda r: tuple((v is not None, (v or "").encode()) for v in r))
    assert got == [(3001 + i, *r) for i, r in enumerate(ordered)]
