"""Entry points for the streaming jobs, each run until caught up with the tables under
``root`` (read as files arriving in a stream) in a fresh run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.session import new_run_folder
from forumlens.sources.tables import read_table
from forumlens.streaming import comments, dumps, unanswered, votes


def stream_daily_votes(spark: SparkSession, root: str) -> DataFrame:
    """Daily up and down votes per site from the votes stream, late votes included."""
    run = new_run_folder(spark, "stream_daily_votes")
    return votes.run_daily_votes(spark, root, "votes.parquet", f"{run}/out", f"{run}/checkpoint")


def stream_sentiment_per_site(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment class counts per site from the comments stream."""
    run = new_run_folder(spark, "stream_sentiment_per_site")
    return comments.run_sentiment_per_site(
        spark, root, "comments.parquet", read_table(spark, root, "lexicon"), f"{run}/out", f"{run}/checkpoint"
    )


def stream_dump_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The typed, de-duplicated posts table kept up to date from the dump-line stream."""
    run = new_run_folder(spark, "stream_dump_ingest")
    return dumps.run_posts_store(spark, root, "dump_lines.parquet", f"{run}/out", f"{run}/checkpoint")


def stream_unanswered_questions(spark: SparkSession, root: str) -> DataFrame:
    """The questions without an answer, from the posts stream."""
    run = new_run_folder(spark, "stream_unanswered_questions")
    return unanswered.run_unanswered_questions(spark, root, "posts.parquet", f"{run}/out", f"{run}/checkpoint")
