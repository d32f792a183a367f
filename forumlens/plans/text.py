"""Entry points for tag and title text mining, and the common-terms job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.split import is_validation
from forumlens.operators import text as X
from forumlens.operators import trends
from forumlens.sources.tables import latest_posts

_TEXT_COLS = ("title", "tags")


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return latest_posts(spark, root, _TEXT_COLS)


def parse_post_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each titled post's tag list."""
    return X.post_tags(_posts(spark, root))


def clean_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each titled post's cleaned title."""
    return X.clean_titles(_posts(spark, root))


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tag occurrences per site."""
    return X.tag_counts(_posts(spark, root))


def title_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned title word occurrences per site."""
    return X.title_word_counts(_posts(spark, root))


def top_tags(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent tags per site."""
    return X.top_tags(_posts(spark, root), 3)


def top_title_words(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent cleaned title words per site."""
    return X.top_title_words(_posts(spark, root), 3)


def common_terms_report(spark: SparkSession, root: str) -> DataFrame:
    """The common-terms job: top three tags and title words per site on training posts."""
    posts = _posts(spark, root)
    training = posts.where(F.col("title").isNotNull() & ~is_validation(F.col("sites"), F.col("id")))
    return X.common_terms(training, 3)


def tag_cloud_weights(spark: SparkSession, root: str) -> DataFrame:
    """Up to 2000 most frequent tags per site with weights relative to the top tag."""
    return X.tag_cloud_weights(_posts(spark, root), 2000)


def site_tag_text(spark: SparkSession, root: str) -> DataFrame:
    """All of a site's tag occurrences as one sorted, space-separated text."""
    return X.site_tag_text(_posts(spark, root))


def approx_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequent tags per site with bounded-memory approximate counts."""
    return X.approx_tag_counts(_posts(spark, root))


def tag_trends(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's share of a site's questions, month by month."""
    return trends.tag_trends(latest_posts(spark, root, ("posttypeid", "creationdate", "tags")))


def related_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags that share questions, with how alike their questions are."""
    return trends.related_tags(latest_posts(spark, root, ("posttypeid", "creationdate", "tags")))
