"""Jobs whose output folder changes, files that land out of order, and references of loaded facts."""

import os
import tempfile

import pytest

from cardspend.plans import loading, quality
from cardspend.settings import OUTPUT_DIR_CONF
from conftest import assert_same_rows, spark_rows


@pytest.fixture
def output_dirs(spark):
    before = spark.conf.get(OUTPUT_DIR_CONF, None)
    yield [tempfile.mkdtemp(prefix="output-") for _ in range(2)]
    spark.conf.set(OUTPUT_DIR_CONF, before) if before else spark.conf.unset(OUTPUT_DIR_CONF)


def test_loaded_facts_find_their_dimension_rows_in_any_folder(spark, sf0001, output_dirs):
    for folder in output_dirs:
        spark.conf.set(OUTPUT_DIR_CONF, folder)
        loading.star_schema_load(spark, sf0001).collect()
        facts = spark.table("cardspend.fact_purchases")
        assert facts.count() > 0
        assert all(os.path.dirname(f).split("file://")[-1].startswith(folder) for f in facts.inputFiles())
        for key, table in (("merchant_id", "dim_merchants"), ("account_id", "dim_accounts")):
            lost = facts.where(f"{key} is not null").join(spark.table(f"cardspend.{table}"), key, "left_anti")
            assert lost.isEmpty()


def test_audit_sample_does_not_depend_on_the_folder(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="copy-")
    os.symlink(os.path.join(sf0001, "purchases.parquet"), os.path.join(folder, "purchases.parquet"))
    for table in ("accounts", "merchants", "segments"):
        os.symlink(os.path.join(sf0001, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    drawn = [spark_rows(quality.purchase_audit_sample(spark, d, n=100)) for d in (sf0001, folder)]
    assert_same_rows(*drawn)
