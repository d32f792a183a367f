"""Shared pieces of the streaming jobs: file sources, runs and versioned outputs.

Sources are folders of Parquet files that arrive over time; the file source
records which files each micro-batch read in its checkpoint, so a restart neither
skips nor repeats a file. Outputs are written by ``foreachBatch`` as the version
named by the micro-batch id: a batch replayed after a failure rewrites the same
version with the same content, which makes every sink idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from forumlens.sources.store import VersionedStore


def file_stream(spark: SparkSession, folder: str, pattern: str, max_files_per_trigger: int = 100,
                schema=None) -> DataFrame:
    """Stream the Parquet files, or folders of part files, that match ``pattern`` in ``folder``.

    Without ``schema`` it is read from the files already present. Subfolders named
    ``column=value`` add that column.
    """
    if not set(pattern) & set("*?[{"):  # a single file can only be streamed through a glob
        pattern = f"[{pattern[0]}]{pattern[1:]}"
    path = f"{folder.rstrip('/')}/{pattern}"
    if schema is None:
        schema = spark.read.option("basePath", folder).parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("basePath", folder)
        .parquet(path)
    )


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (resumes from ``checkpoint`` next time)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def complete_versions_sink(spark: SparkSession, out: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink writing each complete-mode result as version ``batch_id``."""
    store = VersionedStore(spark, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_version(batch, batch_id)

    return write


def latest_or_empty(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The latest complete output version, or an empty table when nothing arrived."""
    store = VersionedStore(spark, out)
    return store.read() if store.versions() else spark.createDataFrame([], schema)
