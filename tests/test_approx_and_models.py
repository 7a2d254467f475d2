"""Queries without a fixed result, checked against brute-force versions and accuracy bounds."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardspend.operators.components import hub_components
from cardspend.operators.sampling import fixed_size_sample
from cardspend.plans import customers, profiles
from cardspend.plans.base import base_from_dir
from cardspend.sources import raw_tables


def _close(est, exact):
    return abs(est - exact) <= 1 if exact < 20 else abs(est - exact) <= 0.05 * exact


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for member, hub in pairs:
        find(member)
        by_hub.setdefault(hub, []).append(member)
    for members in by_hub.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for m in parent:
        groups.setdefault(find(m), []).append(m)
    return {m: (min(g), len(g)) for g in groups.values() for m in g}


def test_components_follow_long_chains(spark):
    # A chain 1-2-...-12 through shared hubs, a separate pair and a singleton.
    edges = [(i, 100 + i) for i in range(1, 13)] + [(i + 1, 100 + i) for i in range(1, 12)]
    edges += [(50, 900), (51, 900), (77, 901), (77, 901)]
    df = spark.createDataFrame(edges, "member long, hub long")
    got = {r.member: r.component for r in hub_components(df, "member", "hub").collect()}
    want = _union_find(edges)
    assert got == {m: g for m, (g, _) in want.items()}


def test_linked_customer_groups_match_union_find(spark, odd):
    accounts = raw_tables(spark, odd).accounts.select("account_id", "customer_id").collect()
    want = _union_find([(c, a) for a, c in accounts])
    got = {r.customer_id: (r.group_id, r.group_size) for r in customers.linked_customer_groups(spark, odd).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_audit_sample_size_and_reproducibility(spark, sf001):
    purchases = raw_tables(spark, sf001).purchases
    a = sorted(map(tuple, fixed_size_sample(purchases.repartition(3), 1000, 7).collect()), key=str)
    b = sorted(map(tuple, fixed_size_sample(purchases.repartition(11), 1000, 7).collect()), key=str)
    c = sorted(map(tuple, fixed_size_sample(purchases, 1000, 8).collect()), key=str)
    assert len(a) == 1000 and a == b and a != c
    counts = {}
    for r in map(tuple, purchases.collect()):
        counts[r] = counts.get(r, 0) + 1
    for r in a:
        counts[r] -= 1
        assert counts[r] >= 0
    small = purchases.limit(10)
    assert fixed_size_sample(small, 1000, 7).count() == 10


def test_conformed_dimension_one_row_per_customer(spark, odd):
    t = raw_tables(spark, odd)
    got = profiles.conformed_customer_dimension(spark, odd)
    ids = {r[0] for r in t.accounts.select("customer_id").union(t.segments.select("customer_id")).distinct().collect()}
    rows = got.collect()
    assert len(rows) == len(ids) == len({r.customer_id for r in rows})
    assert {r.status for r in rows} <= {"Activo", "Inactivo", None}
    assert {r.sex for r in rows} <= {"F", "M", None}
    # Customers whose rows agree keep their values unchanged.
    simple = t.segments.groupBy("customer_id").agg(F.count("*").alias("n"), F.first("segment").alias("s")).where("n = 1")
    expect = {r.customer_id: r.s for r in simple.collect() if r.s is not None and r.s == r.s.strip().capitalize()}
    by_id = {r.customer_id: r for r in rows}
    for cid, seg in expect.items():
        assert by_id[cid].segment == seg
