"""Analyses over time and of merchant names, against exact, hand-worked and brute-force values."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cardspend.plans import drivers, reach, segment_history, waits
from cardspend.plans.base import base_from_dir
from cardspend.sources.schemas import ACCOUNTS, BASE, PURCHASES, SEGMENT_SNAPSHOTS
from conftest import spark_rows
from test_plans import plan_text


def day(month, day, year=2023):
    return dt.date(year, month, day)


@pytest.mark.parametrize("dirname", ["sf001", "odd"])
def test_customers_of_any_range_are_close_to_exact(spark, request, dirname):
    folder = request.getfixturevalue(dirname)
    found = reach.customers_in_date_range(spark, folder)
    assert "purchases.parquet" not in plan_text(found)
    rows = found.collect()
    ranges = {(r.from_date, r.to_date) for r in rows}
    assert len(ranges) == 325 and min(ranges)[0] == day(1, 2) and max(ranges)[1] == day(6, 25)
    days = base_from_dir(spark, folder).select("purchase_date", "segment", "customer_id", "txn_id").collect()
    for first, last in [*random.Random(1).sample(sorted(ranges), 15), (day(1, 2), day(6, 25))]:
        own = {r.segment: (r.approx_customers, r.transactions) for r in rows if (r.from_date, r.to_date) == (first, last)}
        exact = {}
        for r in days:
            if first <= r.purchase_date <= last:
                customers, txns = exact.setdefault(r.segment, (set(), []))
                customers.add(r.customer_id)
                txns.append(r.txn_id)
        assert own.keys() == exact.keys()
        for segment, (customers, txns) in exact.items():
            n = len(customers)
            assert abs(own[segment][0] - n) <= (1 if n < 20 else 0.05 * n)
            assert own[segment][1] == sum(t is not None for t in txns)


def test_ranges_may_overlap_repeat_or_be_single_days(spark):
    rows = [(None, i % 7, "A", "x", i, day(1, 1 + i % 20), D("1.00")) for i in range(60)]
    stored = reach.daily_summaries(spark.createDataFrame(rows, BASE))
    asked = [(day(1, 3), day(1, 3)), (day(1, 1), day(1, 20)), (day(1, 1), day(1, 20)), (day(3, 1), day(3, 9))]
    found = {(r.from_date, r.to_date): (r.approx_customers, r.transactions) for r in reach.customers_in_ranges(stored, asked).collect()}
    assert found == {asked[0]: (3, 3), asked[1]: (7, 60)}
    assert reach.customers_in_ranges(stored, []).count() == 0


def errors(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_snapshots_one_by_one_give_the_ranges_of_all_at_once(spark, odd, scratch):
    snapshots = spark.read.parquet(f"{odd}/segment_snapshots.parquet")
    dates = [r[0] for r in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    history = segment_history.SegmentHistory(spark, f"{scratch}/history")
    assert history.ranges().count() == 0
    for last in (dates[2], dates[3], dates[-1], dates[-1]):
        known = snapshots.where(F.col("snapshot_date") <= F.lit(last))
        history.update(known)
        found, whole = spark_rows(history.ranges()).rows, spark_rows(segment_history.segment_ranges(known)).rows
        assert sorted(map(str, found)) == sorted(map(str, whole))


def test_a_later_snapshot_leaves_ended_ranges_alone(spark, scratch):
    a, b, c, d = (day(m, 1) for m in (1, 4, 7, 10))
    rows = [(1, " Joven", a), (1, "joven", b), (1, "Premium", c), (2, "x", a), (2, None, b), (2, "x", c), (3, "x", a), (3, "y", a), (3, "y", b), (3, "x", b)]
    table = spark.createDataFrame([(i, s, None, t) for i, s, t in rows], SEGMENT_SNAPSHOTS)
    history = segment_history.SegmentHistory(spark, f"{scratch}/history-small")
    history.update(table.where(F.col("snapshot_date") < F.lit(c)))
    files = {r[0] for r in spark.read.parquet(f"{scratch}/history-small/closed").select("_metadata.file_path").collect()}
    history.update(table)
    expected = {
        (1, ("joven",), a, c - dt.timedelta(1)), (1, ("premium",), c, None), (2, ("x",), a, b - dt.timedelta(1)),
        (2, ("x",), c, None), (3, ("x", "y"), a, c - dt.timedelta(1)),
    }
    assert {(r[0], tuple(r[1]), r[2], r[3]) for r in history.ranges().collect()} == expected
    assert files < {r[0] for r in spark.read.parquet(f"{scratch}/history-small/closed").select("_metadata.file_path").collect()}
    # A snapshot without any customer ends every range.
    history.update(table.unionByName(spark.createDataFrame([(9, None, None, d)], SEGMENT_SNAPSHOTS)))
    assert all(r.valid_to for r in history.ranges().collect()) and history.last_snapshot() == d


def test_waiting_curve_worked_by_hand(spark):
    # Customer 1 waits 2 and 4 days, customer 2 waits 4, and both then wait until 30 June; 3 waits 4 days unfinished.
    days = [(1, day(6, 1)), (1, day(6, 3)), (1, day(6, 3)), (1, day(6, 7)), (2, day(6, 20)), (2, day(6, 24)), (3, day(6, 26))]
    base = spark.createDataFrame([(None, c, "A", "x", 1, d, D("1.00")) for c, d in days], BASE)
    found = {r.days: (r.at_risk, r.ended, r.still_waiting) for r in waits.waiting_curve(base).collect()}
    assert found == {2: (6, 1, pytest.approx(5 / 6)), 4: (5, 2, pytest.approx(5 / 6 * 3 / 5))}


def test_every_purchase_lies_in_one_spell(spark):
    at = dt.datetime(2024, 1, 1)
    # Waits of 1, 1, 5, 1 and 4 days: only the one of 5 is longer than four times the median of 1.
    dates = [day(1, 1), day(1, 2), day(1, 3), day(1, 8), day(1, 9), day(1, 13), day(1, 13)]
    purchases = [(i, 1, None, d, D("2.50"), at) for i, d in enumerate(dates)] + [(9, 2, None, day(5, 5), D("1.00"), at), (9, 3, None, day(5, 5), D("0.00"), at)]
    accounts = [(1, 7, None, None, None), (1, 7, None, None, "x"), (2, 8, None, None, None), (3, 8, None, None, None)]
    found = waits.activity_spells(spark.createDataFrame(purchases, PURCHASES), spark.createDataFrame(accounts, ACCOUNTS)).collect()
    assert {tuple(r) for r in found} == {
        (7, day(1, 1), day(1, 3), 3, 3, D("7.50")), (7, day(1, 8), day(1, 13), 3, 4, D("10.00")), (8, day(5, 5), day(5, 5), 1, 1, D("1.00")),
    }


@pytest.mark.parametrize("dirname", ["sf001", "odd"])
def test_effects_add_up_to_the_change(spark, request, dirname):
    rows = drivers.amount_change_drivers(spark, request.getfixturevalue(dirname)).collect()
    assert [r.month for r in sorted(rows)] == [day(m, 1) for m in range(2, 7)]
    for r in rows:
        assert r.customers_effect + r.mix_effect + r.frequency_effect + r.ticket_effect == pytest.approx(float(r.amount_change), abs=1e-3)
