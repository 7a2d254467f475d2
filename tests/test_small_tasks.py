"""Large inputs take more tasks, not larger ones."""

from __future__ import annotations

import pytest

from cardspend import settings
from cardspend.plans import quality
from cardspend.sources import raw_tables
from cardspend.streaming import landing


@pytest.fixture
def uncoalesced(spark, monkeypatch):
    """Tasks of a hundred rows that are not joined again."""
    monkeypatch.setattr(settings, "TASK_ROWS", 100)
    with settings.session_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_settings_are_restored_after_an_error(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    with pytest.raises(ValueError), settings.session_settings(spark, {name: "77"}):
        assert spark.conf.get(name) == "77"
        raise ValueError
    assert spark.conf.get(name) == before


def test_repeated_ids_take_more_tasks_for_more_rows(spark, sf0001, uncoalesced):
    assert len(quality.repeated_transaction_ids(spark, sf0001).inputFiles()) > 8


@pytest.mark.parametrize("name", ["multi_account_transactions", "key_integrity_report"])
def test_purchase_rows_decide_the_tasks_of_key_checks(spark, sf0001, monkeypatch, name):
    sizes = []
    monkeypatch.setattr(quality, "materialize", lambda df, rows: sizes.append(rows) or df)
    getattr(quality, name)(spark, sf0001)
    assert sizes == [raw_tables(spark, sf0001).purchases.count()]


def test_daily_totals_take_more_tasks_for_more_rows(spark, sf0001, uncoalesced, scratch):
    spark.conf.set(settings.OUTPUT_DIR_CONF, f"{scratch}/small-tasks")
    try:
        assert len(landing.streaming_merchant_daily_totals(spark, sf0001).inputFiles()) > 8
    finally:
        spark.conf.unset(settings.OUTPUT_DIR_CONF)
