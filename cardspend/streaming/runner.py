"""Shared pieces of the streaming jobs: the purchase stream, checkpoints and partial aggregates.

Progress lives in a checkpoint folder inside the job's output, so a restarted job resumes where it
stopped, and a job with a new output folder starts from the first row. Jobs run with the ``availableNow`` trigger:
each run processes what has landed since the last run, in micro-batches, and stops.

Results that are not simple appends (counts, sums, distinct counts) are kept as **partial
aggregates**: every micro-batch writes the aggregate of its own rows into a folder of the partial
table named by its batch id. Re-running a batch after a failure overwrites that folder, so nothing
is counted twice, and the final values are sums over the partials.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardspend.settings import output_path
from cardspend.sources.raw import table_path
from cardspend.sources.schemas import PURCHASES


def source_glob(path: str) -> str:
    """A glob naming ``path`` itself. The file source needs a folder or a glob; a one-character
    class on the last letter matches exactly ``path``, whether it is one Parquet file or a
    landing folder of files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def purchase_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Purchase rows as a stream from a Parquet file or landing folder, read with the declared
    schema. Files are taken oldest first, as they land in ``loaded_at`` order."""
    reader = spark.readStream.schema(PURCHASES).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_glob(source))


def stream_id(name: str, source: str) -> str:
    """Folder name for a job over a given source, so that two sources never share progress."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{name}-{digest}"


def default_source(data_dir: str) -> str:
    return table_path(data_dir, "purchases")


def state_dir(spark: SparkSession, name: str, source: str) -> str:
    return output_path(spark, "streams", stream_id(name, source))


def run_available(
    stream: DataFrame,
    output: str,
    process: Callable[[DataFrame, int], None] | None = None,
    sink: Callable | None = None,
) -> None:
    """Run ``stream`` until everything that has landed is processed, then stop.

    Progress is kept in the folder ``output``, where the results belong too.

    ``process`` handles each micro-batch (``foreachBatch``); ``sink`` instead configures a
    built-in sink on the ``DataStreamWriter``. Raises the query's error if it failed.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", f"{output}/_progress"
    ).trigger(availableNow=True)
    writer = writer.foreachBatch(process) if process is not None else sink(writer)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet rows at ``path``, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


class PartialStore:
    """Per-batch partial aggregates in a Parquet folder partitioned by ``partition_by`` and
    ``batch_id``. Writes use dynamic partition overwrite, so a re-run batch replaces only its
    own folders."""

    def __init__(self, path: str, schema: T.StructType, partition_by: Sequence[str] = ()):
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def write(self, partial: DataFrame, batch_id: int) -> None:
        (
            partial.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by, "batch_id")
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        return read_or_empty(spark, self.path, full)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` to the Parquet table at ``path``, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
