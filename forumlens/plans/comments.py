"""Entry points for the comment reports and the comments report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions import sentiment as S
from forumlens.operators import comments as C
from forumlens.session import new_run_folder
from forumlens.sources.reports import materialize, write_report
from forumlens.sources.tables import read_table


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return C.comment_polarity(read_table(spark, root, "comments"), read_table(spark, root, "lexicon"))


def comment_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Polarity and sentiment class of every comment."""
    return _scored(spark, root)


def sentiment_per_site(spark: SparkSession, root: str) -> DataFrame:
    """Comments per site in each of the four classes, zero-filled."""
    return C.sentiment_per_site(_scored(spark, root))


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Comment counts per site and class, long form."""
    return C.sentiment_distribution(_scored(spark, root))


def comment_score_per_site(spark: SparkSession, root: str) -> DataFrame:
    """Mean comment score per site."""
    return C.comment_score_per_site(read_table(spark, root, "comments"))


def run_comments_reports(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The comments report job.

    Writes the mean score per site and one report per sentiment class (header CSV
    under ``out_dir``) and returns the class counts per site. Scores are computed once
    and shared by all reports.
    """
    comments = read_table(spark, root, "comments")
    write_report(C.comment_score_per_site(comments), f"{out_dir}/avg_score_per_site")
    scored = materialize(
        C.comment_polarity(comments, read_table(spark, root, "lexicon")), new_run_folder(spark, "scored")
    )
    dist = C.sentiment_distribution(scored)
    for cls in S.CLASSES:
        name = cls.lower().replace(" ", "_")
        write_report(dist.where(F.col("sentiment") == cls), f"{out_dir}/{name}_comments")
    return C.sentiment_per_site(scored)


def comments_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run the comments report job into a fresh run folder; return the class counts."""
    return run_comments_reports(spark, root, new_run_folder(spark, "comments_reports"))
