"""Analysis parameters and storage locations.

Defaults are the values the spending and cohort analyses were written for. Every job takes them
as keyword arguments so that other periods can be analysed without code changes.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Period:
    """Half-open date range ``[start, end)``."""

    start: dt.date
    end: dt.date

    @property
    def last_day(self) -> dt.date:
        """Last day inside the period; recency is measured to it."""
        return self.end - dt.timedelta(days=1)

    def months(self) -> list[dt.date]:
        """First day of every calendar month that overlaps the period, in order."""
        out = []
        y, m = self.start.year, self.start.month
        while dt.date(y, m, 1) < self.end:
            out.append(dt.date(y, m, 1))
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out


# Spending analysis: January to June 2023.
ANALYSIS_PERIOD = Period(dt.date(2023, 1, 1), dt.date(2023, 7, 1))
# Recency is measured to the last day of the analysis period.
RECENCY_AS_OF = ANALYSIS_PERIOD.last_day
# Plausible ages at purchase, inclusive.
VALID_AGES = (18, 80)

# Restaurant cohort: September 2024, born from 1986-01-09 to 1996-01-09 inclusive.
COHORT_PERIOD = Period(dt.date(2024, 9, 1), dt.date(2024, 10, 1))
COHORT_BIRTHS = (dt.date(1986, 1, 9), dt.date(1996, 1, 9))
COHORT_AGES = (30, 40)
COHORT_MERCHANT_TYPE = "Restaurante"
COHORT_YEAR = Period(dt.date(2024, 1, 1), dt.date(2025, 1, 1))

# Span of real purchase dates; anything outside is a junk date.
HISTORY_PERIOD = Period(dt.date(2022, 7, 1), dt.date(2025, 1, 1))

# Reference date for ages stored on the accounts table and age-band profiles.
AGE_AS_OF = dt.date(2024, 9, 30)

# Status labels as the source system writes them.
ACTIVE = "Activo"
INACTIVE = "Inactivo"

# Setting that overrides where jobs write their tables.
OUTPUT_DIR_CONF = "cardspend.output.dir"
# Spark's setting to drop the shuffle files of a query when it ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A task takes about so many rows, or bytes of shuffled data, from large inputs.
TASK_ROWS = 1 << 20
TASK_BYTES = 1 << 24
# Database that written tables are registered in.
DATABASE = "cardspend"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def output_root(spark: SparkSession) -> str:
    """Folder that jobs write tables and exports under.

    ``cardspend.output.dir`` if set, else a ``cardspend`` folder in the warehouse directory,
    which on a cluster is shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "cardspend")
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    return _join(output_root(spark), *parts)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints: the session's ``spark.checkpoint.dir``.

    When the session names none, a folder under the output root is used and registered as the
    context's checkpoint directory so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = output_path(spark, "_checkpoints")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    return _join(checkpoint_root(spark), *parts)


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings for the queries that run inside the ``with`` block."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def small_tasks(spark: SparkSession, rows: int) -> dict[str, str]:
    """Settings that deal ``rows`` shuffled rows over enough tasks to keep each one's memory small."""
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // TASK_ROWS + 1)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
    }


def materialize(df, rows: int = 0):
    """Write ``df`` once as Parquet under the shared checkpoint folder and return a DataFrame
    reading it back.

    Used where one result feeds several actions (a table split into two writes, a model fitted
    over many passes): the rows are computed once, the lineage ends at the stored files, and a
    lost executor recomputes nothing upstream of them. Each call writes a new folder, which is
    removed when the application ends. The shuffle files behind it go as soon as it is written.
    Given the number of ``rows`` that are shuffled, more of them take more tasks, not larger ones.
    """
    spark = df.sparkSession
    path = checkpoint_path(spark, "materialized", uuid.uuid4().hex)
    with session_settings(spark, {SHUFFLE_CLEANUP_CONF: "true"} | (small_tasks(spark, rows) if rows else {})):
        df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
