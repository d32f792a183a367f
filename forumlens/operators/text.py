"""Text mining over post titles and tags: tag lists, cleaned titles, term counts,
per-site top terms, tag-cloud weights and approximate frequent tags.

Tag lists and cleaned titles are narrow projections of built-in expressions.
Counting explodes them and aggregates with map-side combining, so the hot site is
combined before the shuffle; top-k per site ranks the aggregated counts with a
per-group limit that Spark applies before the window's shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forumlens.functions.text import clean_title, parse_tags, title_tokens


def titled_posts(posts: DataFrame) -> DataFrame:
    """``(sites, id, title, tags)`` of de-duplicated posts with a non-null title."""
    return posts.where(F.col("title").isNotNull()).select("sites", "id", "title", "tags")


def post_tags(posts: DataFrame) -> DataFrame:
    """``(sites, id, tags)`` with ``tags`` as a list; null when the stored value is null."""
    return titled_posts(posts).select("sites", "id", parse_tags(F.col("tags")).alias("tags"))


def clean_titles(posts: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    """``(sites, id, clean_title)`` of titled posts."""
    return titled_posts(posts).select("sites", "id", clean_title(F.col("title"), stop_words).alias("clean_title"))


def tag_occurrences(titled: DataFrame) -> DataFrame:
    """``(sites, tag)``: one row per tag occurrence (repeats within a post kept)."""
    return titled.select("sites", F.explode(parse_tags(F.col("tags"))).alias("tag"))


def word_occurrences(titled: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    """``(sites, word)``: one row per cleaned title word occurrence."""
    return titled.select("sites", F.explode(title_tokens(F.col("title"), stop_words)).alias("word"))


def tag_counts(posts: DataFrame) -> DataFrame:
    """``(sites, tag, n)``: tag occurrences over each site's titled posts."""
    return tag_occurrences(titled_posts(posts)).groupBy("sites", "tag").agg(F.count("*").alias("n"))


def title_word_counts(posts: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    """``(sites, word, n)``: cleaned title word occurrences per site."""
    return (
        word_occurrences(titled_posts(posts), stop_words)
        .groupBy("sites", "word").agg(F.count("*").alias("n"))
    )


def top_per_site(counts: DataFrame, term: str, k: int) -> DataFrame:
    """Rank ``(sites, term, n)`` per site by descending ``n`` then ascending term; keep rank <= k."""
    order = Window.partitionBy("sites").orderBy(F.desc("n"), F.asc(term))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("sites", term, "n", "rank")
    )


def top_tags(posts: DataFrame, k: int = 3) -> DataFrame:
    """``(sites, tag, n, rank)``: the ``k`` most frequent tags per site."""
    return top_per_site(tag_counts(posts), "tag", k)


def top_title_words(posts: DataFrame, k: int = 3, stop_words: Sequence[str] | None = None) -> DataFrame:
    """``(sites, word, n, rank)``: the ``k`` most frequent cleaned title words per site."""
    return top_per_site(title_word_counts(posts, stop_words), "word", k)


def common_terms(posts: DataFrame, k: int = 3, stop_words: Sequence[str] | None = None) -> DataFrame:
    """``(sites, kind, term, n, rank)``: top ``k`` tags (kind 'tag') and title words
    (kind 'word') per site of the posts given (pass the training part for the job)."""
    tags = top_tags(posts, k).select("sites", F.lit("tag").alias("kind"), F.col("tag").alias("term"), "n", "rank")
    words = top_title_words(posts, k, stop_words).select(
        "sites", F.lit("word").alias("kind"), F.col("word").alias("term"), "n", "rank"
    )
    return tags.unionByName(words)


def tag_cloud_weights(posts: DataFrame, max_words: int = 2000) -> DataFrame:
    """``(sites, tag, n, weight)``: up to ``max_words`` most frequent tags per site, weighted
    by ``n`` over the site's largest ``n``."""
    top = top_per_site(tag_counts(posts), "tag", max_words)
    site_max = F.max("n").over(Window.partitionBy("sites"))
    return top.select("sites", "tag", "n", (F.col("n") / site_max).alias("weight"))


def site_tag_text(posts: DataFrame) -> DataFrame:
    """``(sites, tags)``: every tag occurrence of a site, sorted by code point, space-joined.

    Occurrences are counted first, so each site collects one entry per distinct tag
    (not per occurrence) before the text is expanded; the text itself grows with
    the site's occurrences, which is what this export is.
    """
    per_tag = tag_counts(posts)
    return per_tag.groupBy("sites").agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("tag", "n"))),
                lambda x: F.array_join(F.array_repeat(x["tag"], x["n"].cast("int")), " "),
            ),
            " ",
        ).alias("tags")
    )


# Approximate frequent tags ---------------------------------------------------------

def approx_tag_counts(posts: DataFrame, tracked: int = 10_000) -> DataFrame:
    """``(sites, tag, n_est)``: frequent tags per site, counted in bounded memory.

    Every task keeps a sketch of at most about ``2 * tracked`` tags per site, and sketches
    merge, so a large site is combined before the shuffle. For a site with ``N`` tag
    occurrences an estimate is off by at most ``3.5 N / tracked`` (0.035 % of ``N`` by default).
    Up to a tenth of ``tracked`` tags are listed, those with the highest estimates.
    """
    top = F.expr(f"approx_top_k(tag, {max(tracked // 10, 1)}, {tracked})")
    return (
        tag_occurrences(titled_posts(posts)).groupBy("sites").agg(top.alias("top"))
        .select("sites", F.inline("top").alias("tag", "n_est"))
    )


def _latest_posts_sql() -> str:
    from forumlens.operators.posts import LATEST_POSTS_SQL

    return LATEST_POSTS_SQL


# Oracle SQL (DuckDB) for the tag queries over the raw ``posts`` table.
TAG_OCCURRENCES_SQL = f"""
WITH p AS ({_latest_posts_sql()}),
o AS (SELECT sites, id, unnest(regexp_extract_all(translate(tags, '><', ' '), '\\S+')) AS tag
      FROM p WHERE title IS NOT NULL)"""

TAG_COUNTS_SQL = TAG_OCCURRENCES_SQL + "\nSELECT sites, tag, CAST(count(*) AS BIGINT) AS n FROM o GROUP BY 1, 2"

TOP_TAGS_SQL = TAG_OCCURRENCES_SQL + """,
c AS (SELECT sites, tag, count(*) AS n FROM o GROUP BY 1, 2),
r AS (SELECT sites, tag, CAST(n AS BIGINT) AS n,
             CAST(row_number() OVER (PARTITION BY sites ORDER BY n DESC, tag) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3"""

TAG_CLOUD_WEIGHTS_SQL = TAG_OCCURRENCES_SQL + """,
c AS (SELECT sites, tag, count(*) AS n FROM o GROUP BY 1, 2),
r AS (SELECT sites, tag, n, row_number() OVER (PARTITION BY sites ORDER BY n DESC, tag) AS rk,
             max(n) OVER (PARTITION BY sites) AS top FROM c)
SELECT sites, tag, CAST(n AS BIGINT) AS n, n::DOUBLE / top AS weight FROM r WHERE rk <= 2000"""

SITE_TAG_TEXT_SQL = TAG_OCCURRENCES_SQL + """
SELECT sites, string_agg(tag, ' ' ORDER BY tag) AS tags FROM o GROUP BY sites"""

PARSE_POST_TAGS_SQL = f"""
WITH p AS ({_latest_posts_sql()})
SELECT sites, id, regexp_extract_all(translate(tags, '><', ' '), '\\S+') AS tags
FROM p WHERE title IS NOT NULL"""


def _clean_sql() -> str:
    from forumlens.functions.text import clean_title_sql

    return clean_title_sql("title")


CLEAN_TITLES_SQL = f"""
WITH p AS ({_latest_posts_sql()})
SELECT sites, id, {_clean_sql()} AS clean_title FROM p WHERE title IS NOT NULL"""

WORD_OCCURRENCES_SQL = f"""
WITH p AS ({_latest_posts_sql()}),
o AS (SELECT sites, unnest(string_split({_clean_sql()}, ' ')) AS word FROM p WHERE title IS NOT NULL)"""

TITLE_WORD_COUNTS_SQL = WORD_OCCURRENCES_SQL + """
SELECT sites, word, CAST(count(*) AS BIGINT) AS n FROM o WHERE word <> '' GROUP BY 1, 2"""

TOP_TITLE_WORDS_SQL = WORD_OCCURRENCES_SQL + """,
c AS (SELECT sites, word, count(*) AS n FROM o WHERE word <> '' GROUP BY 1, 2),
r AS (SELECT sites, word, CAST(n AS BIGINT) AS n,
             CAST(row_number() OVER (PARTITION BY sites ORDER BY n DESC, word) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3"""


def _split_sql() -> str:
    from forumlens.functions.split import is_validation_sql

    return is_validation_sql()


COMMON_TERMS_REPORT_SQL = f"""
WITH p AS ({_latest_posts_sql()}),
d AS (SELECT * FROM p WHERE title IS NOT NULL AND NOT ({_split_sql()})),
o AS (SELECT sites, 'tag' AS kind, unnest(regexp_extract_all(translate(tags, '><', ' '), '\\S+')) AS term FROM d
      UNION ALL
      SELECT sites, 'word', unnest(string_split({_clean_sql()}, ' ')) FROM d),
c AS (SELECT sites, kind, term, count(*) AS n FROM o WHERE term <> '' GROUP BY 1, 2, 3),
r AS (SELECT sites, kind, term, CAST(n AS BIGINT) AS n,
             CAST(row_number() OVER (PARTITION BY sites, kind ORDER BY n DESC, term) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3"""
