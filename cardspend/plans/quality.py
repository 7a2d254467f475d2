"""Data-quality rules, key checks, validation and profiling of the raw tables.

The checks report; they never change the data that other analyses read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardspend.functions import age_at, canonical_label, in_period, label_matches, month_start, ratio, utc_date
from cardspend.operators.keys import distinct_per_key, key_repeats, orphans
from cardspend.operators.sampling import fixed_size_sample
from cardspend.settings import ANALYSIS_PERIOD, HISTORY_PERIOD, INACTIVE, VALID_AGES, Period, materialize
from cardspend.sources import raw_tables, write_split, write_table
from cardspend.sources.schemas import RAW_TABLES


def _rule_rows(df: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Unpivot one aggregated row into ``(rule, incidents, population)`` rows."""
    parts = ", ".join(f"'{r}', CAST({i} AS BIGINT), CAST({p} AS BIGINT)" for r, i, p in rules)
    return df.selectExpr(f"stack({len(rules)}, {parts}) AS (rule, incidents, population)")


def quality_rules(
    purchases: DataFrame,
    accounts: DataFrame,
    period: Period = ANALYSIS_PERIOD,
    ages: tuple[int, int] = VALID_AGES,
) -> DataFrame:
    """Five rules, each with its incident count, population and rate.

    - out_of_period: non-null dates outside the period, over all purchase rows.
    - nonpositive_amount: amount <= 0 at any date, over all rows.
    - inactive_customers: distinct customers on in-period purchases joined to an inactive
      account row, over distinct customers on joined rows.
    - inactive_transactions: joined rows with an inactive account row, over in-period purchase
      rows (orphans included).
    - implausible_age: distinct customers with a joined row aged outside ``ages`` at purchase,
      over distinct customers on joined rows.

    Purchases are scanned once for the single-table rules. Joined rows are reduced to one row per
    customer with flags, so the distinct counts need no row expansion.
    """
    d = F.col("purchase_date")
    inside = in_period(d, period)
    single = purchases.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(d.isNotNull() & ~inside).alias("out_of_period"),
        F.count_if(F.col("amount") <= 0).alias("nonpositive"),
        F.count_if(inside).alias("in_period"),
    )
    lo, hi = ages
    acc = accounts.select(
        "account_id",
        "customer_id",
        label_matches("status", INACTIVE).alias("inactive"),
        "birth_date",
    )
    joined = purchases.where(inside).select("account_id", "purchase_date").join(acc, "account_id")
    age = age_at("birth_date", "purchase_date")
    per_customer = joined.groupBy("customer_id").agg(
        F.count_if(F.col("inactive")).alias("inactive_rows"),
        F.max(F.coalesce(F.col("inactive"), F.lit(False))).alias("any_inactive"),
        F.max(F.coalesce((age < lo) | (age > hi), F.lit(False))).alias("any_implausible"),
    )
    customers = per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("any_inactive").alias("inactive_customers"),
        F.coalesce(F.sum("inactive_rows"), F.lit(0)).alias("inactive_rows"),
        F.count_if("any_implausible").alias("implausible"),
    )
    rows = _rule_rows(
        single,
        [
            ("out_of_period", "out_of_period", "all_rows"),
            ("nonpositive_amount", "nonpositive", "all_rows"),
            ("inactive_transactions", "0", "in_period"),
        ],
    ).unionByName(
        _rule_rows(
            customers,
            [
                ("inactive_customers", "inactive_customers", "customers"),
                ("inactive_transactions", "inactive_rows", "0"),
                ("implausible_age", "implausible", "customers"),
            ],
        )
    )
    merged = rows.groupBy("rule").agg(
        F.sum("incidents").alias("incidents"), F.sum("population").alias("population")
    )
    return merged.select(
        "rule",
        F.col("incidents").cast("long").alias("incidents"),
        F.col("population").cast("long").alias("population"),
        ratio("incidents", "population").alias("rate"),
    )


MONTHLY_RULES = [
    "nonpositive_amount",
    "unknown_account",
    "inactive_transactions",
    "inactive_customers",
    "implausible_age",
]


def monthly_quality_incidents(
    purchases: DataFrame, accounts: DataFrame, ages: tuple[int, int] = VALID_AGES
) -> DataFrame:
    """Five rules per purchase month, over all dates, to show when bad rows start or stop.

    Columns month, rule, incidents, population, rate; purchases without a date form the null
    month. Row rules count purchase rows: amount <= 0, and an account id that is null or absent
    from accounts, both over the month's rows. Joined rules follow the spending report:
    inactive_transactions counts joined (purchase, account row) pairs through an inactive
    account row over the month's purchase rows, and the two customer rules count distinct
    customers with an inactive joined row, or aged outside ``ages`` at some purchase, over the
    distinct customers on joined rows that month.

    Purchases are first reduced to one row per (month, account), with their first and last
    date; the join to accounts then moves those rows instead of every purchase. Completed years
    never decrease with the date, so the age at the first and last purchase decides whether any
    purchase of the group had an implausible age. The reduced rows feed both the row rules and
    the joined rules, so they are stored once and purchases are scanned once.
    """
    d = F.col("purchase_date")
    per_account = purchases.groupBy(month_start(d).alias("month"), "account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("amount") <= 0).alias("nonpositive"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    )
    per_account = materialize(per_account)
    lo, hi = ages
    acc = accounts.select(
        F.col("account_id").alias("__acc"),
        "customer_id",
        F.coalesce(label_matches("status", INACTIVE), F.lit(False)).alias("inactive"),
        "birth_date",
    )
    known = accounts.select(F.col("account_id").alias("__known")).distinct()
    rows = per_account.join(known, F.col("account_id") == F.col("__known"), "left").groupBy("month").agg(
        F.sum("rows").alias("rows"),
        F.sum("nonpositive").alias("nonpositive"),
        F.sum(F.when(F.col("__known").isNull(), F.col("rows")).otherwise(0)).alias("unknown"),
    )
    joined = per_account.join(acc, F.col("account_id") == F.col("__acc"))
    implausible = F.coalesce(
        (age_at("birth_date", "first_date") < lo) | (age_at("birth_date", "last_date") > hi), F.lit(False)
    )
    per_customer = joined.groupBy("month", "customer_id").agg(
        F.sum(F.when(F.col("inactive"), F.col("rows")).otherwise(0)).alias("inactive_rows"),
        F.max("inactive").alias("any_inactive"),
        F.max(implausible).alias("any_implausible"),
    )
    customers = per_customer.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("inactive_rows").alias("inactive_rows"),
        F.count_if("any_inactive").alias("inactive_customers"),
        F.count_if("any_implausible").alias("implausible"),
    )
    both = rows.join(customers, rows["month"].eqNullSafe(customers["month"]), "left").select(
        rows["month"],
        "rows",
        "nonpositive",
        "unknown",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ["customers", "inactive_rows", "inactive_customers", "implausible"]],
    )
    pairs = [
        ("nonpositive_amount", "nonpositive", "rows"),
        ("unknown_account", "unknown", "rows"),
        ("inactive_transactions", "inactive_rows", "rows"),
        ("inactive_customers", "inactive_customers", "customers"),
        ("implausible_age", "implausible", "customers"),
    ]
    parts = ", ".join(f"'{r}', CAST({i} AS BIGINT), CAST({p} AS BIGINT)" for r, i, p in pairs)
    long = both.selectExpr("month", f"stack({len(pairs)}, {parts}) AS (rule, incidents, population)")
    return long.select("month", "rule", "incidents", "population", ratio("incidents", "population").alias("rate"))


def _counts(df: DataFrame, **checks: Column) -> DataFrame:
    """Rows of ``df`` that meet each condition, as ``(check_name, offending)`` from one pass."""
    counts = df.agg(*(F.count_if(condition).alias(name) for name, condition in checks.items()))
    parts = ", ".join(f"'{name}', {name}" for name in checks)
    return counts.selectExpr(f"stack({len(checks)}, {parts}) AS (check_name, offending)")


def key_integrity(
    purchases: DataFrame, accounts: DataFrame, segments: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Nine counts of keys or rows that break a uniqueness or reference expectation. Labels
    compare as stored. No date filter."""
    names = merchants.where(F.col("merchant_name").isNotNull())
    per_segment_customer = segments.groupBy("customer_id").agg(
        F.count_distinct("status").alias("statuses"), F.count_distinct("segment").alias("segments")
    )
    per_txn = purchases.where(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(
        F.count_distinct("account_id").alias("accounts"), F.count(F.lit(1)).alias("rows")
    )
    names = distinct_per_key(names, "merchant_name", "merchant_id", "n")
    holders = distinct_per_key(accounts, "account_id", "customer_id", "n")
    every = F.lit(True)
    parts = [
        _counts(names, merchant_name_many_ids=F.col("n") > 1),
        _counts(
            per_segment_customer,
            customer_many_statuses=F.col("statuses") > 1,
            customer_many_segments=F.col("segments") > 1,
        ),
        _counts(key_repeats(accounts, "customer_id"), repeated_customer_ids=F.col("n_rows") > 1),
        _counts(holders, shared_accounts=F.col("n") > 1),
        _counts(per_txn, multi_account_txn=F.col("accounts") > 1, repeated_txn_ids=F.col("rows") > 1),
        _counts(orphans(accounts, segments, "customer_id"), accounts_without_segment=every),
        _counts(orphans(purchases, accounts, "account_id"), orphan_transactions=every),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


QUARANTINE_RULES = [
    "missing_key",
    "unknown_account",
    "unknown_merchant",
    "missing_date",
    "missing_amount",
    "nonpositive_amount",
]


def tag_purchases(purchases: DataFrame, accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each purchase row with ``reason``: the first failed rule in ``QUARANTINE_RULES`` order, or
    null when all pass. Existence of a key is a left join to the distinct key list, so repeated
    dimension keys never multiply purchase rows."""
    known_accounts = accounts.select(F.col("account_id").alias("__acc")).distinct()
    known_merchants = merchants.select(F.col("merchant_id").alias("__mer")).distinct()
    j = purchases.join(known_accounts, F.col("account_id") == F.col("__acc"), "left").join(
        known_merchants, F.col("merchant_id") == F.col("__mer"), "left"
    )
    reason = (
        F.when(
            F.col("txn_id").isNull() | F.col("account_id").isNull() | F.col("merchant_id").isNull(),
            "missing_key",
        )
        .when(F.col("__acc").isNull(), "unknown_account")
        .when(F.col("__mer").isNull(), "unknown_merchant")
        .when(F.col("purchase_date").isNull(), "missing_date")
        .when(F.col("amount").isNull(), "missing_amount")
        .when(F.col("amount") <= 0, "nonpositive_amount")
    )
    return j.select(*purchases.columns, reason.alias("reason"))


def column_nulls(df: DataFrame, table: str) -> DataFrame:
    """Rows and nulls per column of one table, from a single aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)
    ]
    parts = ", ".join(f"'{c}', CAST(__n{i} AS BIGINT)" for i, c in enumerate(df.columns))
    wide = df.agg(*aggs)
    long = wide.selectExpr(
        "CAST(__rows AS BIGINT) AS rows", f"stack({len(df.columns)}, {parts}) AS (column_name, nulls)"
    )
    return long.select(
        F.lit(table).alias("table_name"),
        "column_name",
        "rows",
        "nulls",
        ratio("nulls", "rows").alias("null_rate"),
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with ``copies``; nulls compare equal."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


# Jobs over a data folder.


def spending_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five quality rules for the analysis period, stored as a table."""
    t = raw_tables(spark, data_dir)
    return write_table(quality_rules(t.purchases, t.accounts), "spending_quality_report")


def quality_incidents_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five monthly quality rules over every purchase month in the raw tables."""
    t = raw_tables(spark, data_dir)
    return monthly_quality_incidents(t.purchases, t.accounts)


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return materialize(key_integrity(t.purchases, t.accounts, t.segments, t.merchants), t.purchases.count())


def ids_per_merchant_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_per_key(raw_tables(spark, data_dir).merchants, "merchant_name", "merchant_id", "n_ids")


def statuses_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_per_key(raw_tables(spark, data_dir).segments, "customer_id", "status", "n_statuses")


def segments_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_per_key(raw_tables(spark, data_dir).segments, "customer_id", "segment", "n_segments")


def repeated_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_repeats(raw_tables(spark, data_dir).accounts, "customer_id")


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_per_key(
        raw_tables(spark, data_dir).accounts, "account_id", "customer_id", "n_customers", True
    )


def multi_account_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = raw_tables(spark, data_dir).purchases
    return materialize(distinct_per_key(purchases, "txn_id", "account_id", "n_accounts", True), purchases.count())


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = raw_tables(spark, data_dir).purchases
    return materialize(key_repeats(purchases, "txn_id"), purchases.count())


def purchase_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every purchase row, then make passing rows available as ``purchases_clean`` and
    failing rows, with their reason, as ``purchases_quarantine``. Returns all tagged rows as
    stored.

    The tagged rows are written once, partitioned by whether they are held, and the two names
    are views over the two partitions, so the fact is scanned, joined and written a single time.
    """
    t = raw_tables(spark, data_dir)
    tagged = tag_purchases(t.purchases, t.accounts, t.merchants)
    columns = [c for c in tagged.columns if c != "reason"]
    stored = write_split(
        tagged.withColumn("held", F.col("reason").isNotNull()),
        "purchases_screened",
        "held",
        true_view="purchases_quarantine",
        false_view="purchases_clean",
        false_columns=columns,
    )
    return stored.drop("held")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    out = None
    for name in RAW_TABLES:
        part = column_nulls(getattr(t, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def exact_duplicate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rows(raw_tables(spark, data_dir).purchases)


def label_spellings(accounts: DataFrame, segments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every distinct non-null stored value of the label columns with its canonical form, its row
    count and the number of stored values sharing that canonical form. Values are grouped first,
    so the Unicode folding runs once per distinct value."""
    columns = [
        ("accounts", "status", accounts),
        ("segments", "segment", segments),
        ("segments", "status", segments),
        ("merchants", "merchant_type", merchants),
    ]
    out = None
    for table, column, df in columns:
        part = (
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
        )
        out = part if out is None else out.unionByName(part)
    out = out.withColumn("canonical", canonical_label("value"))
    same = Window.partitionBy("table_name", "column_name", "canonical")
    return out.select(
        "table_name", "column_name", "value", "canonical", "rows",
        F.count(F.lit(1)).over(same).alias("variants"),
    )


def arrival_band(delay: F.Column) -> F.Column:
    """Band of a landing delay in days; negative delays count as on time."""
    return (
        F.when(delay <= 2, "on_time")
        .when(delay <= 30, "d3_30")
        .when(delay <= 90, "d31_90")
        .otherwise("over_90")
    )


def unusual_amounts(purchases: DataFrame, limit: float = 3.0) -> DataFrame:
    """Purchases far above what is usual at their merchant, a sign of a slipped decimal point or a
    wrong currency.

    ``score`` is the distance of the amount's logarithm from the merchant's mean in standard
    deviations, and ``usual_amount`` the merchant's geometric mean. Rows with a positive amount and
    a merchant count; merchants whose amounts are all equal have no unusual ones.
    """
    rows = purchases.where((F.col("amount") > 0) & F.col("merchant_id").isNotNull())
    size = F.log(F.col("amount").cast("double"))
    usual = (
        rows.groupBy("merchant_id")
        .agg(
            F.avg(size).alias("__mean"),
            F.stddev_samp(size).alias("__spread"),
            F.min("amount").alias("__least"),
            F.max("amount").alias("__most"),
        )
        .where("__least < __most")
    )
    score = (size - F.col("__mean")) / F.col("__spread")
    scored = rows.join(usual, "merchant_id").where(score > limit)
    return scored.select(*purchases.columns, F.exp("__mean").alias("usual_amount"), score.alias("score"))


def arrival_delays(purchases: DataFrame, period: Period = HISTORY_PERIOD) -> DataFrame:
    """Rows and amount per purchase month and landing-delay band. The delay is the UTC calendar
    date of ``loaded_at`` minus the purchase date."""
    delay = F.datediff(utc_date("loaded_at"), "purchase_date")
    rows = purchases.where(in_period("purchase_date", period)).select(
        month_start("purchase_date").alias("month"), arrival_band(delay).alias("band"), "amount"
    )
    return rows.groupBy("month", "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("total_amount"),
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return label_spellings(t.accounts, t.segments, t.merchants)


def unusual_purchase_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return unusual_amounts(raw_tables(spark, data_dir).purchases)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_delays(raw_tables(spark, data_dir).purchases)


def purchase_audit_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A reproducible sample of exactly ``min(n, rows)`` raw purchase rows for manual audit.

    Each stored row is told apart by its file's name and its position there, so repeated copies of
    a purchase are drawn independently and every stored row has the same chance.
    """
    purchases = raw_tables(spark, data_dir).purchases.select(
        "*",
        F.col("_metadata.file_name").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )
    return fixed_size_sample(purchases, n, seed, row_id=("__file", "__row"))
