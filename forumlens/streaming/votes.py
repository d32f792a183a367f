"""Daily up and down vote counts per site from a stream of votes.

A vote repeated anywhere in the stream counts once (de-duplication by
``(sites, id)`` keeps the keys in state; only up and down votes enter it). Late
votes count in their own day however late they arrive: nothing is dropped, so the
aggregation runs in complete mode and every micro-batch publishes the corrected
table of all days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.schemas import VOTE_DOWN, VOTE_UP
from forumlens.streaming.common import complete_versions_sink, file_stream, latest_or_empty, run_available

DAILY_VOTES_SCHEMA = "sites string, day date, upvotes bigint, downvotes bigint"


def daily_votes(votes: DataFrame) -> DataFrame:
    """Streaming (or batch) ``(sites, day, upvotes, downvotes)`` from votes."""
    typed = votes.where(F.col("votetypeid").isin(VOTE_UP, VOTE_DOWN)).select(
        "sites", "id", "votetypeid", F.to_date("creationdate").alias("day")
    )
    return typed.dropDuplicates(["sites", "id"]).groupBy("sites", "day").agg(
        F.count_if(F.col("votetypeid") == VOTE_UP).alias("upvotes"),
        F.count_if(F.col("votetypeid") == VOTE_DOWN).alias("downvotes"),
    )


def run_daily_votes(spark: SparkSession, source: str, pattern: str, out: str, checkpoint: str) -> DataFrame:
    """Consume the vote files available under ``source`` and return the current table."""
    stream = file_stream(spark, source, pattern)
    writer = daily_votes(stream).writeStream.outputMode("complete").foreachBatch(complete_versions_sink(spark, out))
    run_available(writer, checkpoint)
    return latest_or_empty(spark, out, DAILY_VOTES_SCHEMA)


# Oracle SQL (DuckDB): the final table over the whole votes table.
STREAM_DAILY_VOTES_SQL = """
WITH v AS (SELECT DISTINCT sites, id, votetypeid, CAST(creationdate AS DATE) AS day
           FROM votes WHERE votetypeid IN (2, 3))
SELECT sites, day, CAST(count(*) FILTER (WHERE votetypeid = 2) AS BIGINT) AS upvotes,
       CAST(count(*) FILTER (WHERE votetypeid = 3) AS BIGINT) AS downvotes
FROM v GROUP BY 1, 2
"""
