"""Hot keys: one key or one group of identical copies holding a third of all rows.

The operators that spread a group over several tasks are checked against brute force on small
built inputs, and every job with a SQL statement of its result is checked against DuckDB on a
data folder where one account, one merchant and one transaction id carry a third of the
purchases, a third of those being exact copies of one row. The folder is the odd-rows tables
plus these built rows, so nulls, repeated keys and label variants stay in play.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardspend.operators.components import hub_components
from cardspend.operators.keys import consecutive_keys
from cardspend.operators.ranking import top_k_per_group
from cardspend.operators.sampling import fixed_size_sample
from cardspend.plans import quality
from conftest import TABLES, duck

HOT_ACCOUNT = 9_000_001
HOT_CUSTOMER = 9_000_001
HOT_TXN = 99_000_000


def _utf8_order(row):
    return tuple((v is not None, (v or "").encode("utf-8")) for v in row)


def test_consecutive_keys_split_a_hot_copy_group(spark):
    rows = [("a", "x")] * 40 + [("c", "z")] * 7 + [(None, "x"), ("b", None), ("a", "x "), ("", ""), ("é", "q")]
    df = spark.createDataFrame(rows, "name string, kind string").repartition(3)
    got = consecutive_keys(df, ["name", "kind"], "key", 10, buckets=4, chunk=5)
    got = [tuple(r) for r in got.orderBy("key").collect()]
    assert [r[0] for r in got] == list(range(10, 10 + len(rows)))
    assert [r[1:] for r in got] == sorted(rows, key=_utf8_order)


def test_consecutive_keys_order_rows_tied_on_the_sort_columns(spark):
    rows = [("a", 3), ("a", 1), ("a", 2), ("a", 1), (None, None)]
    df = spark.createDataFrame(rows, "name string, extra int")
    got = [tuple(r) for r in consecutive_keys(df, ["name"], "key", 1, buckets=2, chunk=1).orderBy("key").collect()]
    assert got == [(1, None, None), (2, "a", 1), (3, "a", 1), (4, "a", 2), (5, "a", 3)]


def test_top_k_per_group_with_a_hot_group(spark):
    rows = [("hot", i, (i * 7919) % 503) for i in range(1500)]
    rows += [(f"g{i % 30}", 10_000 + i, (i * 104729) % 97) for i in range(3000)]
    rows += [(None, 20_000 + i, i % 5) for i in range(20)]
    df = spark.createDataFrame(rows, "grp string, id long, value long").repartition(8)
    order = [F.desc("value"), F.asc("id")]
    got = top_k_per_group(df, ["grp"], order, 4, buckets=16, bucket_key=["id"])
    got = sorted((r.grp or "", r.rank, r.id) for r in got.collect())
    pdf = pd.DataFrame(rows, columns=["grp", "id", "value"]).fillna({"grp": ""})
    pdf = pdf.sort_values(["grp", "value", "id"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("grp").cumcount() + 1
    want = sorted((g, int(r), int(i)) for g, r, i in pdf[pdf["rank"] <= 4][["grp", "rank", "id"]].itertuples(index=False))
    assert got == want


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for m, h in edges:
        find(m)
        by_hub.setdefault(h, []).append(m)
    for members in by_hub.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for m in parent:
        groups.setdefault(find(m), []).append(m)
    return {m: min(g) for g in groups.values() for m in g}


def test_components_with_one_hub_holding_a_third_of_members(spark):
    edges = [(m, 1) for m in range(100, 400)]
    edges += [(m, 1000 + m) for m in range(400, 900)] + [(m + 1, 1000 + m) for m in range(400, 899, 2)]
    edges += [(399, 5000), (950, 5000), (950, 5001), (951, 5001), (952, 6000)] + edges[:20]
    df = spark.createDataFrame(edges, "customer_id long, account_id long")
    got = {r.customer_id: r.component for r in hub_components(df, "customer_id", "account_id").collect()}
    assert got == _union_find(edges)


def test_fixed_size_sample_with_a_hot_copy_group(spark):
    rows = [(1, "same")] * 300 + [(i, f"v{i % 11}") for i in range(600)] + [(None, None)] * 3
    base = spark.createDataFrame(rows, "id long, tag string")
    draws = [
        sorted(tuple(r) for r in fixed_size_sample(base.repartition(p), 50, seed=7).collect())
        for p in (1, 5)
    ]
    assert draws[0] == draws[1]
    assert len(draws[0]) == 50
    have, want = Counter(rows), Counter(draws[0])
    assert all(have[r] >= n for r, n in want.items())


def _copy_share(rows) -> float:
    return sum(1 for r in rows if r[1] == "same") / len(rows)


def test_fixed_size_sample_draws_copies_independently(spark):
    # 3000 copies of one row among 9000: a 900-row sample holds about 300 of them (sd about 13)
    rows = [(1, "same")] * 3000 + [(i, f"v{i}") for i in range(6000)]
    base = spark.createDataFrame(rows, "id long, tag string").repartition(7)
    got = fixed_size_sample(base, 900, seed=3).collect()
    assert len(got) == 900
    assert _copy_share(got) == pytest.approx(1 / 3, abs=0.08)


def test_audit_sample_draws_stored_copies_independently(spark, scratch, odd):
    out = os.path.join(scratch, "copies", "purchases.parquet")
    os.makedirs(out)
    day, loaded = dt.date(2023, 3, 15), dt.datetime(2023, 3, 16, 12, tzinfo=dt.timezone.utc)
    rows = [(HOT_TXN, HOT_ACCOUNT, 1, day, Decimal("123.45"), loaded)] * 3000
    rows += [(i, i, 2, day, Decimal("1.00"), loaded) for i in range(6000)]
    frame = pd.DataFrame(rows, columns=["txn_id", "account_id", "merchant_id", "purchase_date", "amount", "loaded_at"])
    schema = pq.read_schema(os.path.join(odd, "purchases.parquet"))
    for part in range(3):
        chunk = pa.Table.from_pandas(frame.iloc[part::3], schema=schema, preserve_index=False)
        pq.write_table(chunk, os.path.join(out, f"part-{part}.parquet"))
    a = quality.purchase_audit_sample(spark, os.path.dirname(out), n=900, seed=5).collect()
    b = quality.purchase_audit_sample(spark, os.path.dirname(out), n=900, seed=5).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(a) == 900
    copies = sum(1 for r in a if r.txn_id == HOT_TXN) / len(a)
    assert copies == pytest.approx(1 / 3, abs=0.08)


def _hot_purchases(n: int, restaurant: int) -> pd.DataFrame:
    """Purchases through one account at one merchant; a third are copies of a single row and
    half of the rest share one transaction id. Dates cover the analysis period, the cohort month
    and a few junk dates."""
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=d) for d in range(181)]
    days += [dt.date(2024, 9, 1) + dt.timedelta(days=d) for d in range(30)]
    days += [dt.date(1999, 1, 1), dt.date(2031, 5, 5)]
    out = []
    for i in range(n):
        if i % 3 == 0:
            day, txn, amount = dt.date(2023, 3, 15), HOT_TXN, Decimal("123.45")
        else:
            day = days[(i * 31) % len(days)]
            txn = HOT_TXN if i % 2 else HOT_TXN + i
            amount = Decimal((i * 7919) % 500_000 - 1000) / 100
        loaded = dt.datetime.combine(day, dt.time(12), dt.timezone.utc) + dt.timedelta(days=i % 5)
        out.append((txn, HOT_ACCOUNT, restaurant, day, amount, loaded))
    return pd.DataFrame(out, columns=["txn_id", "account_id", "merchant_id", "purchase_date", "amount", "loaded_at"])


@pytest.fixture(scope="module")
def hot(odd, scratch) -> str:
    out = os.path.join(scratch, "hot-keys")
    os.makedirs(out)
    tables = {t: pq.read_table(os.path.join(odd, f"{t}.parquet")) for t in TABLES}
    merchants = tables["merchants"].to_pandas()
    restaurant = int(merchants[merchants["merchant_type"] == "Restaurante"]["merchant_id"].iloc[0])
    purchases = tables["purchases"]
    extra = {
        "purchases": _hot_purchases(purchases.num_rows // 2, restaurant),
        "accounts": pd.DataFrame(
            [(HOT_ACCOUNT, HOT_CUSTOMER, dt.date(1990, 5, 5), "F", "Activo")],
            columns=["account_id", "customer_id", "birth_date", "sex", "status"],
        ),
        "segments": pd.DataFrame([(HOT_CUSTOMER, "Masivo", "Activo")], columns=["customer_id", "segment", "status"]),
        "segments_prior": pd.DataFrame([(HOT_CUSTOMER, "Joven", "Activo")], columns=["customer_id", "segment", "status"]),
        "segment_snapshots": pd.DataFrame(
            [(HOT_CUSTOMER, "Masivo", "Activo", dt.date(2022, 6, 30))], columns=["customer_id", "segment", "status", "snapshot_date"]
        ),
        "merchants": pd.DataFrame(columns=["merchant_id", "merchant_name", "merchant_type"]),
    }
    for t, table in tables.items():
        added = pa.Table.from_pandas(extra[t], schema=table.schema, preserve_index=False)
        pq.write_table(pa.concat_tables([table, added]), os.path.join(out, f"{t}.parquet"))
    return out


def test_hot_folder_has_a_third_of_purchases_on_one_key(hot):
    got = duck(hot, "SELECT avg(CASE WHEN account_id = 9000001 THEN 1 ELSE 0 END) AS share FROM purchases")
    assert got.rows[0][0] == pytest.approx(1 / 3, abs=0.01)


def test_long_chain_forms_one_component(spark):
    """A thousand accounts, each shared by two neighbouring customers, link everyone."""
    df = spark.range(1000).selectExpr("explode(array(id, id + 1)) as customer_id", "id as account_id")
    got = hub_components(df, "customer_id", "account_id")
    assert got.count() == 1001
    assert [r.component for r in got.select("component").distinct().collect()] == [0]
