"""Physical-plan properties that matter at scale.

Date filters must reach the Parquet scan, scans must read only the columns a query uses, core
analyses must run without Python workers, and windows that see no partition key must only read
aggregated rows.
"""

import contextlib
import io
import re

import pytest

from cardspend.plans import base, cohort, customers, loading, quality, rft
from cardspend.sources import raw_tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def purchase_scan(text: str) -> str:
    scans = re.split(r"\n\(\d+\) ", text)
    for s in scans:
        if s.startswith("Scan parquet") and "purchases.parquet" in s:
            return s
    raise AssertionError("no purchases scan in plan")


@pytest.mark.parametrize(
    "job, start, end",
    [
        (cohort.restaurant_cohort_count, "2024-09-01", "2024-10-01"),
        (rft.customer_rft_metrics, "2023-01-01", "2023-07-01"),
        (customers.top_customers_by_spend, "2023-01-01", "2023-07-01"),
    ],
)
def test_date_range_reaches_the_scan(spark, sf001, job, start, end):
    scan = purchase_scan(plan_text(job(spark, sf001)))
    assert f"GreaterThanOrEqual(purchase_date,{start})" in scan
    assert f"LessThan(purchase_date,{end})" in scan


def test_cohort_scan_reads_only_needed_columns(spark, sf001):
    scan = purchase_scan(plan_text(cohort.restaurant_cohort_count(spark, sf001)))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["account_id", "merchant_id", "purchase_date"]


@pytest.mark.parametrize(
    "job",
    [
        cohort.restaurant_cohort_count,
        rft.segment_rft_summary,
        quality.key_integrity_report,
        customers.monthly_retention,
        customers.top_merchants_by_month,
    ],
)
def test_core_plans_run_without_python(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def _first_node_below(tree: str, node: str) -> str:
    lines = tree.splitlines()
    at = next(i for i, line in enumerate(lines) if node in line)
    passthrough = ("Sort", "Exchange", "Project", "AQEShuffleRead", "ShuffleQueryStage", "Window")
    for line in lines[at + 1 :]:
        name = re.sub(r"^[\s:+\-|]*", "", line).split(" ")[0]
        if name and name not in passthrough:
            return name
    raise AssertionError("nothing below " + node)


def test_base_joins_fact_once_per_dimension_key(spark, sf001):
    text = plan_text(base.base_from_dir(spark, sf001))
    tree = text.split("\n\n")[0]
    joins = [line for line in tree.splitlines() if "Join" in line]
    assert len(joins) == 3


def test_quarantine_views_read_one_partition_each(spark, odd):
    stored = quality.purchase_quarantine(spark, odd)
    clean = spark.table("cardspend.purchases_clean")
    held = spark.table("cardspend.purchases_quarantine")
    assert "reason" not in clean.columns and "held" not in held.columns
    assert clean.count() == stored.where("reason IS NULL").count()
    assert held.count() == stored.where("reason IS NOT NULL").count() > 0
    assert held.where("reason IS NULL").count() == 0
    assert re.search(r"PartitionFilters: \[[^\]]*NOT held", plan_text(clean))


def test_star_schema_views_split_every_row_once(spark, odd):
    raw = raw_tables(spark, odd)
    first = sorted(loading.star_schema_load(spark, odd).collect())
    for table, source in (
        ("dim_merchants", raw.merchants),
        ("dim_accounts", raw.accounts),
        ("fact_purchases", raw.purchases),
    ):
        clean = spark.table(f"cardspend.{table}")
        rejects = spark.table(f"cardspend.{table}_rejects")
        assert clean.columns == source.columns
        assert "rejected" not in rejects.columns
        assert clean.count() + rejects.count() == source.count()
        assert rejects.where("size(violations) = 0").count() == 0
        assert re.search(r"PartitionFilters: \[[^\]]*NOT rejected", plan_text(clean))
    assert spark.table("cardspend.fact_purchases_rejects").count() > 0
    assert sorted(loading.star_schema_load(spark, odd).collect()) == first
    assert spark.table("cardspend.fact_purchases").count() + spark.table(
        "cardspend.fact_purchases_rejects"
    ).count() == raw.purchases.count()
