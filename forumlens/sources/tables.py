"""Reading stored entity tables (one Parquet file or folder per table)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators.dedupe import greatest_per_key


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, site: str | None = None) -> DataFrame:
    """Scan one stored table, for all sites or one (the site filter reaches the scan)."""
    df = spark.read.parquet(table_path(root, name))
    if site is not None:
        df = df.where(F.col("sites") == F.lit(site))
    return df


def latest_posts(spark: SparkSession, root: str, needed: Iterable[str] | None = None) -> DataFrame:
    """Posts reduced to their greatest row per ``(sites, id)``, pruned to ``needed``.

    Rows without a key are dropped first (no query can address them). Filtering the
    key here, below the de-duplication, also makes every use of the result the same
    plan, so a self-join of posts shares one de-duplication shuffle.
    """
    posts = read_table(spark, root, "posts").where(F.col("sites").isNotNull() & F.col("id").isNotNull())
    return greatest_per_key(posts, needed=needed)


def read_country_codes(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV of countries and codes as ``(name, country_code)``.

    Expects the columns ``Name`` and ``country-code``; codes stay strings, so
    leading zeros survive.
    """
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    lower = {c.lower(): c for c in raw.columns}
    return raw.select(
        F.col(f"`{lower['name']}`").alias("name"), F.col(f"`{lower['country-code']}`").alias("country_code")
    )
