"""The questions without an answer, kept from a stream of posts.

Posts may arrive late, repeatedly and in any order, and of a post's versions the greatest
counts. The stream's state keeps that version of each post: its type and parent, and for
questions the row up to the tags. A micro-batch hands on only the posts that it changed, and
writes them to a log under its own number, so a replayed batch rewrites what it wrote before.
Versions only ever grow, so the greatest logged one is the current one. The list is taken
from the log: an answer takes its question off whenever it comes, and a question returns if
a later version of that answer belongs elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators.posts import LATEST_POSTS_SQL, POST_COLUMNS
from forumlens.schemas import ANSWER, QUESTION
from forumlens.streaming.common import file_stream, run_available

# What decides between versions of a question, in this order; later columns aren't shown.
COMPARED = POST_COLUMNS[: POST_COLUMNS.index("tags") + 1]


def latest_versions(posts: DataFrame) -> DataFrame:
    """``(sites, id, place, question)`` of the greatest version of each post, from a stream or a table.

    ``place`` holds its type and parent; ``question`` is null for other types. A post is a
    question only if no version has a greater type, so the greatest of its question rows counts.
    """
    row = F.struct(*COMPARED)
    return posts.where(F.col("sites").isNotNull() & F.col("id").isNotNull()).groupBy("sites", "id").agg(
        F.max(F.struct("posttypeid", "parentid")).alias("place"),
        F.max(F.when(F.col("posttypeid") == QUESTION, row)).alias("question"),
    )


def unanswered(versions: DataFrame) -> DataFrame:
    """The open questions among logged :func:`latest_versions`."""
    current = versions.groupBy("sites", "id").agg(F.max("place").alias("place"), F.max("question").alias("question"))
    answered = current.where(F.col("place.posttypeid") == ANSWER).select("sites", F.col("place.parentid").alias("id"))
    return (
        current.where(F.col("place.posttypeid") == QUESTION).join(answered, ["sites", "id"], "left_anti")
        .select("sites", "id", "question.title", "question.tags", "question.owneruserid",
                F.col("question.creationdate").alias("asked"))
    )


def run_unanswered_questions(spark: SparkSession, source: str, pattern: str, out: str, checkpoint: str) -> DataFrame:
    """Consume the post files available under ``source`` and return the current list."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    versions = latest_versions(file_stream(spark, source, pattern))
    run_available(versions.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return unanswered(spark.read.schema(versions.schema).option("basePath", out).parquet(f"{out}/batch=*"))


# Oracle SQL (DuckDB): the list after the whole posts table has arrived.
STREAM_UNANSWERED_QUESTIONS_SQL = f"""
WITH p AS ({LATEST_POSTS_SQL})
SELECT sites, id, title, tags, owneruserid, creationdate AS asked FROM p q
WHERE posttypeid = 1 AND NOT EXISTS (
    SELECT 1 FROM p a WHERE a.posttypeid = 2 AND a.sites = q.sites AND a.parentid = q.id)
"""
