"""Entry points for the post-link and post-history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import audit
from forumlens.operators import history as H
from forumlens.sources.tables import latest_posts, read_table


def link_graph_summary(spark: SparkSession, root: str) -> DataFrame:
    """Linked, duplicate, self and dangling post links per site."""
    keys = read_table(spark, root, "posts").select("sites", "id").where(
        F.col("sites").isNotNull() & F.col("id").isNotNull()
    )
    return H.link_graph_summary(read_table(spark, root, "postlinks"), keys)


def close_reasons_per_site(spark: SparkSession, root: str) -> DataFrame:
    """Close events per site and close reason code."""
    return H.close_reasons_per_site(read_table(spark, root, "posthistory"))


def edit_activity_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Edit events and distinct editors per site and year."""
    return H.edit_activity_per_year(read_table(spark, root, "posthistory"))


def post_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each post's title, body and tags, with the time it held."""
    return H.post_versions(read_table(spark, root, "posthistory"))


def reference_audit(spark: SparkSession, root: str) -> DataFrame:
    """References between the stored tables, and those that point to a missing post or user."""
    tables = {name: read_table(spark, root, name) for name in audit.TABLES}
    tables["posts"] = latest_posts(spark, root, audit.POST_COLUMNS)
    return audit.reference_audit(tables)
