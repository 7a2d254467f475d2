"""Lasting shifts in sales and usual orders of merchant types, against planted and brute-force results."""

import datetime as dt
import itertools
import random
from decimal import Decimal as D

import numpy as np
import pytest

from cardspend.functions import canonical_label
from cardspend.plans import sequences, shifts
from cardspend.plans.base import base_from_dir
from cardspend.sources.schemas import BASE, PURCHASES

START = dt.date(2022, 7, 1)


def day(n):
    return START + dt.timedelta(days=n)


def test_cuts_match_brute_force():
    draw = np.random.default_rng(4)
    y = np.repeat(draw.integers(0, 4, (40, 4)), 3, axis=1) + draw.normal(0, 0.4, (40, 12))
    penalty = draw.uniform(0.1, 3, 40)

    def cost(row, cuts, each):
        return sum(((s - s.mean()) ** 2).sum() for s in np.split(row, cuts)) + each * len(cuts)

    ways = [c for k in range(6) for c in itertools.combinations(range(1, 12), k) if min(np.diff([0, *c, 12])) >= 2]
    expected = [list(min(ways, key=lambda c: cost(row, c, each))) for row, each in zip(y, penalty)]
    assert shifts.cheapest_cuts(y, penalty, least=2) == expected
    assert shifts.cheapest_cuts(np.full((2, 12), 3.7), np.zeros(2), least=2) == [[], []]


def test_planted_shifts_are_found_within_three_days(spark):
    draw = random.Random(2)
    levels = {1: [(0, 100), (300, 400), (600, 50)], 2: [(0, 100)], 3: [(0, 2000), (450, 300)]}
    rows = []
    for merchant, steps in levels.items():
        for n in range(915):
            level = [amount for first, amount in steps if first <= n][-1]
            rows += [(n, 1, merchant, day(n), D(round(level * draw.uniform(0.35, 0.65), 2)).quantize(D("0.01")), None)] * 2
    # One very large day is no shift; rows without merchant, date or positive amount don't count.
    rows += [(1, 1, 2, day(500), D("900000"), None), (1, 1, None, day(5), D(5), None), (1, 1, 2, None, D(5), None)]
    rows += [(1, 1, 4, day(5), D(-5), None), (1, 1, 5, day(9), D(5), None), (1, 1, 2, day(915), D(5), None)]
    found = shifts.level_shifts(spark.createDataFrame(rows, PURCHASES)).orderBy("merchant_id", "shift_date").collect()
    assert [r.merchant_id for r in found] == [1, 1, 3]
    assert all(abs((r.shift_date - day(n)).days) <= 3 for r, n in zip(found, [300, 600, 450]))
    assert found[0].level_after == pytest.approx(found[1].level_before) and found[0].level_before < found[0].level_after
    assert shifts.level_shifts(spark.createDataFrame([], PURCHASES)).count() == 0


def follows(visits, sequence):
    last = dt.date.min
    for kind in sequence:
        last = min((d for k, d in visits if k == kind and d > last), default=None)
        if last is None:
            return False
    return True


@pytest.mark.parametrize("dirname", ["sf0001", "odd"])
def test_sequences_match_brute_force(spark, request, dirname):
    base = base_from_dir(spark, request.getfixturevalue(dirname))
    visits = {}
    for r in base.select("customer_id", canonical_label("merchant_type").alias("type"), "purchase_date").distinct().collect():
        visits.setdefault(r.customer_id, set()).add((r.type, r.purchase_date))
    types = {kind for own in visits.values() for kind, _ in own if kind is not None}
    expected, begun = {}, [()]
    while begun:
        longer = {(*s, kind): sum(follows(own, (*s, kind)) for own in visits.values()) for s in begun for kind in types}
        kept = {s: n for s, n in longer.items() if n / len(visits) >= 0.05}
        expected |= {s: n for s, n in kept.items() if len(s) > 1}
        begun = list(kept)
    found = sequences.frequent_sequences(base).collect()
    assert {tuple(r.sequence): r.customers for r in found} == expected and len(found) == len(expected) > 0
    assert all(r.support == r.customers / len(visits) for r in found)


def test_sequences_need_strictly_later_days(spark):
    rows = [
        (None, 1, "A", "Food", 1, day(1), D(1)),
        (None, 1, "A", " food ", 2, day(1), D(1)),
        (None, 1, "A", "Travel", 3, day(1), D(1)),
        (None, 1, "A", "FOOD", 4, day(2), D(1)),
        (None, 2, "A", None, 5, day(3), D(1)),
    ]
    found = sequences.frequent_sequences(spark.createDataFrame(rows, BASE)).collect()
    assert {(*r.sequence, r.customers, r.support) for r in found} == {("food", "food", 1, 0.5), ("travel", "food", 1, 0.5)}
    assert sequences.frequent_sequences(spark.createDataFrame([], BASE)).count() == 0
