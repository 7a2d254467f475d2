"""Loading the raw tables into a keyed star schema, and other table-producing jobs.

Writes replace earlier content and tables are created only when missing, so a rerun of the same
load leaves the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardspend.functions import age_at
from cardspend.operators.keys import consecutive_keys
from cardspend.settings import AGE_AS_OF, materialize
from cardspend.sources import ensure_database, raw_tables, write_split, write_table

CONSTRAINTS = [
    "pk_merchants",
    "pk_accounts",
    "pk_purchases",
    "fk_purchase_merchant",
    "fk_purchase_account",
    "status_not_null",
]


def _pk_broken(df: DataFrame, key: str) -> DataFrame:
    """``df`` plus ``__pk_broken``: the key is null or on more than one row.

    Repeated keys are counted on the key column alone and stored. While they are few, Spark sees
    their size and sends them to the rows, which then stay where they are.
    """
    repeated = materialize(
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("__rep"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select("__rep")
    )
    out = df.join(repeated, F.col(key) == F.col("__rep"), "left")
    broken = F.col(key).isNull() | F.col("__rep").isNotNull()
    return out.select(*df.columns, broken.alias("__pk_broken"))


def _fk_broken(df: DataFrame, key: str, parent: DataFrame, name: str) -> DataFrame:
    """``df`` plus ``name``, a non-null ``key`` that matches no ``parent`` row, and
    ``name_rejected``, one whose parent rows all break a constraint and are not loaded.

    As with repeated keys, only the distinct keys meet the parent table, and the failing ones are
    stored before they meet the rows.
    """
    known = parent.groupBy(F.col(key).alias("__known")).agg(F.bool_and(F.size("violations") > 0).alias("__rejected"))
    used = df.where(F.col(key).isNotNull()).select(F.col(key).alias("__key")).distinct()
    missing = F.col("__known").isNull()
    failing = materialize(
        used.join(known, F.col("__key") == F.col("__known"), "left")
        .where(missing | F.col("__rejected"))
        .select("__key", missing.alias("__missing"))
    )
    out = df.join(failing, F.col(key) == F.col("__key"), "left")
    return out.select(
        *df.columns,
        F.coalesce("__missing", F.lit(False)).alias(name),
        F.coalesce(~F.col("__missing"), F.lit(False)).alias(f"{name}_rejected"),
    )


def _violations(*flags: tuple[str, str]) -> F.Column:
    """Array of the constraint names whose flag column is true."""
    items = [F.when(F.col(flag), F.lit(name)) for flag, name in flags]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def check_star_schema(
    purchases: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables, each with ``violations``: the names of the constraints its row breaks."""
    mer = _pk_broken(merchants, "merchant_id")
    mer = mer.select(*merchants.columns, _violations(("__pk_broken", "pk_merchants")).alias("violations"))
    acc = _pk_broken(accounts, "account_id").withColumn("__status_null", F.col("status").isNull())
    acc = acc.select(
        *accounts.columns,
        _violations(("__pk_broken", "pk_accounts"), ("__status_null", "status_not_null")).alias(
            "violations"
        ),
    )
    pur = _pk_broken(purchases, "txn_id")
    pur = _fk_broken(pur, "merchant_id", mer, "__fk_m")
    pur = _fk_broken(pur, "account_id", acc, "__fk_a")
    pur = pur.select(
        *purchases.columns,
        _violations(
            ("__pk_broken", "pk_purchases"),
            ("__fk_m", "fk_purchase_merchant"),
            ("__fk_a", "fk_purchase_account"),
            ("__fk_m_rejected", "merchant_not_loaded"),
            ("__fk_a_rejected", "account_not_loaded"),
        ).alias("violations"),
    )
    return pur, acc, mer


def _violation_counts(df: DataFrame, names: list[str]) -> DataFrame:
    aggs = [F.count_if(F.array_contains("violations", n)).alias(n) for n in names]
    parts = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return df.agg(*aggs).selectExpr(f"stack({len(names)}, {parts}) AS (constraint_name, violations)")


def _split_write(df: DataFrame, table: str) -> DataFrame:
    """Store checked rows once, partitioned by whether they break a constraint, as
    ``<table>_checked``; ``table`` is a view of the passing rows without ``violations`` and
    ``<table>_rejects`` a view of the others. The constraint joins run once and each view reads
    only its own partition folder. Returns the stored rejects."""
    stored = write_split(
        df.withColumn("rejected", F.size("violations") > 0),
        f"{table}_checked",
        "rejected",
        true_view=f"{table}_rejects",
        false_view=table,
        false_columns=[c for c in df.columns if c != "violations"],
    )
    return stored.where(F.col("rejected")).drop("rejected")


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load merchants, accounts and purchases into ``dim_merchants``, ``dim_accounts`` and
    ``fact_purchases``. Rows breaking a key, reference or not-null constraint go to a
    ``*_rejects`` table with the names of the broken constraints. Returns the number of
    violating rows per constraint; every row of a repeated key counts and a null foreign key is
    allowed."""
    ensure_database(spark)
    t = raw_tables(spark, data_dir)
    pur, acc, mer = check_star_schema(t.purchases, t.accounts, t.merchants)
    mer_rej = _split_write(mer, "dim_merchants")
    acc_rej = _split_write(acc, "dim_accounts")
    pur_rej = _split_write(pur, "fact_purchases")
    counts = (
        _violation_counts(mer_rej, ["pk_merchants"])
        .unionByName(_violation_counts(acc_rej, ["pk_accounts", "status_not_null"]))
        .unionByName(
            _violation_counts(pur_rej, ["pk_purchases", "fk_purchase_merchant", "fk_purchase_account"])
        )
    )
    return counts


def keyed_merchants(merchants: DataFrame, start: int = 3001) -> DataFrame:
    """Every merchants row with a consecutive ``merchant_key`` from ``start`` in the order of
    merchant_id, merchant_name, merchant_type (UTF-8 bytes, nulls first)."""
    return consecutive_keys(
        merchants, ["merchant_id", "merchant_name", "merchant_type"], "merchant_key", start
    )


def merchant_pair_keys(merchants: DataFrame, start: int = 3001) -> DataFrame:
    """One consecutive key per distinct (merchant_name, merchant_type) pair, in name then type
    order (UTF-8 bytes, nulls first)."""
    pairs = merchants.select("merchant_name", "merchant_type").distinct()
    return consecutive_keys(pairs, ["merchant_name", "merchant_type"], "merchant_key", start)


def with_age(accounts: DataFrame, as_of: dt.date = AGE_AS_OF) -> DataFrame:
    """Accounts plus ``age``: completed years from birth_date to ``as_of``."""
    return accounts.withColumn("age", age_at("birth_date", F.lit(as_of)).cast(T.IntegerType()))


def merchant_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every raw merchant row in ``dim_merchant_keyed`` with its consecutive identity
    key, replacing earlier content."""
    keyed = keyed_merchants(raw_tables(spark, data_dir).merchants)
    return write_table(keyed, "dim_merchant_keyed")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant_pair_keys(raw_tables(spark, data_dir).merchants)


def account_age_backfill(spark: SparkSession, data_dir: str, as_of: dt.date = AGE_AS_OF) -> DataFrame:
    """Store accounts widened with their age as of ``as_of`` in ``accounts_with_age``."""
    return write_table(with_age(raw_tables(spark, data_dir).accounts, as_of), "accounts_with_age")


def purchase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one copy of each distinct purchase row in ``purchases_dedup``; rows sharing a
    transaction id but differing elsewhere are all kept."""
    return write_table(raw_tables(spark, data_dir).purchases.distinct(), "purchases_dedup")
