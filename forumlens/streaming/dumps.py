"""Streaming dump ingestion.

* :func:`run_posts_store`: dump lines arrive as a stream; each micro-batch's Posts
  records are parsed, cast and upserted into a versioned typed posts table. Version
  ``b`` is built from the latest version before ``b``, so a replayed batch rebuilds
  exactly the same version. The greatest row per key wins, whatever the arrival order.
* :func:`run_file_ingest`: gathered dump files ``(file, line_no, line)`` arrive one
  Parquet file each. Every file is read by exactly one micro-batch (the file source
  records it in the checkpoint); the batch appends its rows to the raw entity tables,
  its malformed row lines to quarantine and one log row per file, each under a
  folder named by the batch id, so a replay rewrites rather than repeats. Each raw
  entity table is the union of its batch folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.schemas import entity
from forumlens.sources import dumps
from forumlens.sources.conform import conform
from forumlens.sources.store import VersionedStore
from forumlens.streaming.common import file_stream, run_available

LOG_SCHEMA = "file string, entity string, sites string, n_rows bigint, n_rejected bigint"


def _posts_batch_sink(spark: SparkSession, out: str):
    store = VersionedStore(spark, out)
    typed_cols = entity("Posts").typed_schema().names

    def write(batch: DataFrame, batch_id: int) -> None:
        raw, _ = dumps.parse_dump_lines(batch, "Posts")
        typed = conform(raw, "Posts").where(F.col("id").isNotNull() & F.col("sites").isNotNull())
        earlier = [v for v in store.versions() if v < batch_id]
        if earlier:
            store.upsert(typed, version=batch_id, base=earlier[-1], policy="greatest")
        else:
            store.upsert(typed.select(*typed_cols), version=batch_id)

    return write


def run_posts_store(spark: SparkSession, source: str, pattern: str, out: str, checkpoint: str) -> DataFrame:
    """Consume the dump-line files available under ``source``; return the typed posts table."""
    writer = file_stream(spark, source, pattern).writeStream.foreachBatch(_posts_batch_sink(spark, out))
    run_available(writer, checkpoint)
    store = VersionedStore(spark, out)
    if store.versions():
        return store.read()
    return spark.createDataFrame([], entity("Posts").typed_schema())


def _ingest_sink(spark: SparkSession, out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = dumps.classify_lines(batch).persist()  # every line is parsed once
        try:
            dumps.log_of(classified).write.mode("overwrite").parquet(f"{out}/log/batch={batch_id}")
            present = [r.entity for r in classified.select("entity").distinct().collect() if r.entity is not None]
            for name in present:
                raw, quarantine = dumps.records_of(classified, name)
                raw.write.mode("overwrite").option("compression", "gzip").parquet(f"{out}/raw/{name}/batch={batch_id}")
                quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/{name}/batch={batch_id}")
        finally:
            classified.unpersist()

    return write


def run_file_ingest(spark: SparkSession, incoming: str, out: str, checkpoint: str,
                    pattern: str = "*.parquet") -> DataFrame:
    """Ingest the dump-line files available under ``incoming``; return the ingest log."""
    writer = file_stream(spark, incoming, pattern).writeStream.foreachBatch(_ingest_sink(spark, out))
    run_available(writer, checkpoint)
    return read_ingest_log(spark, out)


def read_ingest_log(spark: SparkSession, out: str) -> DataFrame:
    """``(file, entity, sites, n_rows, n_rejected)``, one row per ingested file."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{out}/log").select(
            "file", "entity", "sites", "n_rows", "n_rejected"
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def read_ingested_raw(spark: SparkSession, out: str, entity_name: str) -> DataFrame:
    """The raw table of one entity as ingested so far (all batches)."""
    e = entity(entity_name)
    return spark.read.schema(e.raw_schema()).parquet(f"{out}/raw/{e.name}").select(*e.attributes, "sites")


