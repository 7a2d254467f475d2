"""Rules between columns and expected purchases, against brute force and later months."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D
from itertools import combinations

from cardspend.plans import expectation
from cardspend.sources.schemas import PURCHASES


def brute_force(rows, columns, share):
    def exceptions(x, y):
        groups = {}
        for r in rows:
            groups.setdefault(tuple(r[columns.index(c)] for c in x), Counter())[r[columns.index(y)]] += 1
        return sum(sum(c.values()) - max(c.values()) for c in groups.values())

    found = set()
    for y in columns:
        others = sorted(set(columns) - {y})
        for size in range(len(columns)):
            for x in combinations(others, size):
                n = exceptions(x, y)
                if n <= share * len(rows) and all(exceptions(s, y) > share * len(rows) for s in combinations(x, max(size - 1, 0)) if size):
                    found.add((",".join(x), y, n))
    return found


def test_expectation_beats_repetition(spark, sf001):
    found = expectation.expected_purchases(spark, sf001).collect()
    errors = spark.table("cardspend.expected_purchase_errors").first()
    assert errors.customers == len(found) >= 1000 and errors.expected_error < errors.repeated_error
    assert all(r.recent_purchases > 0 and 0 <= r.expected_purchases < float("inf") for r in found)


def test_later_purchases_change_no_expectation(spark):
    at = dt.datetime(2024, 1, 1)

    def row(account, day):
        return (1, account, 1, day, D("1.00"), at)

    early = [row(a, dt.date(2022, 8, 1)) for a in (1, 2, 2, 3, 3, 3)] + [row(a, dt.date(2023, 2, 1)) for a in (1, 2, 3, 3, 4)]
    late = [row(a, dt.date(2023, 8, 1)) for a in (1, 1, 1, 9)]
    accounts = spark.createDataFrame([(a, a + 10) for a in (1, 2, 3, 4, 4)], "account_id long, customer_id long")
    periods = {"earlier": expectation.EARLIER_MONTHS, "recent": expectation.ANALYSIS_PERIOD}
    results = []
    for rows in (early, early + late):
        counts = expectation.customer_counts(spark.createDataFrame(rows, PURCHASES), accounts, periods)
        results.append({r.customer_id: (r.recent_purchases, round(r.expected_purchases, 9)) for r in expectation.expect_purchases(counts).collect()})
    # Earlier counts 1, 2, 3 went with recent ones of 1, 1, 2: a slope of 0.5 from 1/3 on.
    assert results[0] == results[1] == {11: (1, 0.833333333), 12: (1, 0.833333333), 13: (2, 1.333333333), 14: (2, 1.333333333)}
