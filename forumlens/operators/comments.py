"""Comment reports: mean score and lexicon sentiment per site.

Scoring joins each comment's tokens to the lexicon, so its cost does not depend on the
number of lexicon words. Hits are averaged per comment with partial sums, so one small
row per comment is shuffled and never its text. Repeated comments are exact copies,
which leave the mean as it is and end in one row. All four class counts come from one
conditional aggregate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions import sentiment as S
from forumlens.operators.joins import BROADCAST_MAX_ROWS

# Copies of a lexicon too large to broadcast, so that a frequent word spreads over tasks.
LEXICON_COPIES = 32


def comment_polarity(comments: DataFrame, lexicon: DataFrame,
                     scorer: Callable[[Column], Column] | None = None) -> DataFrame:
    """``(sites, id, polarity, sentiment)``, one row per comment.

    ``scorer`` may replace the lexicon score: a function from the text column to a
    polarity column (for example a vectorised ``pandas_udf``).
    """
    if scorer is None:
        scored = lexicon_polarity(comments, lexicon)
    else:
        scored = comments.select("sites", "id", scorer(F.col("text")).cast("double").alias("polarity")).distinct()
    return scored.select("sites", "id", "polarity", S.sentiment_class(F.col("polarity")).alias("sentiment"))


def _word_values(lexicon: DataFrame) -> DataFrame:
    """``(word, polarity, intensifier, negator)``: what each lexicon word does, one row per word."""
    roles = [
        F.max(F.when(F.col("kind") == kind, F.col("value"))).alias(kind)
        for kind in ("polarity", "intensifier", "negator")
    ]
    return lexicon.where(F.col("word").isNotNull()).groupBy("word").agg(*roles)


def lexicon_polarity(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(sites, id, polarity)`` per comment, for a lexicon of any size.

    Every token is looked up; only hits look up the one and two tokens before them.
    Comments without hits score 0, null texts stay null. The lexicon is broadcast after
    a check of its rows; a larger one is joined by word and salt.
    """
    tokens = comments.select(
        "sites", "id", F.col("text").isNotNull().alias("has_text"), S.tokens(F.col("text")).alias("toks")
    ).select(
        "sites", "id", "has_text", F.explode_outer(S.with_previous(F.col("toks"))).alias("t")
    ).select("sites", "id", "has_text", "t.*")
    values = _word_values(lexicon)
    if lexicon.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS:
        values, salt = F.broadcast(values), []
    else:
        values = values.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(LEXICON_COPIES - 1))))
        tokens, salt = tokens.withColumn(
            "salt", F.pmod(F.xxhash64("sites", "id"), F.lit(LEXICON_COPIES)).cast("int")), ["salt"]

    def look_up(rows: DataFrame, word: str, **roles: str) -> DataFrame:
        found = values.select(F.col("word").alias(word), *salt, *[F.col(r).alias(n) for n, r in roles.items()])
        return rows.join(found, [word, *salt], "left")

    is_hit = F.col("value").isNotNull()
    hits = look_up(tokens, "token", value="polarity")
    hits = hits.withColumn("previous", F.when(is_hit, F.col("previous")))
    hits = look_up(hits, "previous", factor="intensifier", negator="negator")
    hits = hits.withColumn("second", F.when(F.col("factor").isNotNull(), F.col("second")))
    hits = look_up(hits, "second", earlier_negator="negator")
    score = S.hit_score(*[F.col(c) for c in ("value", "factor", "negator", "earlier_negator")])
    return hits.groupBy("sites", "id").agg(
        F.max("has_text").alias("has_text"), F.avg(score).alias("mean")
    ).select(
        "sites", "id",
        F.when(F.col("has_text"), F.round(F.coalesce(F.col("mean"), F.lit(0.0)), 6)).alias("polarity"),
    )


def sentiment_per_site(scored: DataFrame) -> DataFrame:
    """Comments per site in each class, zero-filled; null classes count nowhere."""
    return scored.groupBy("sites").agg(
        F.count_if(F.col("sentiment") == S.POSITIVE).alias("positive_count"),
        F.count_if(F.col("sentiment") == S.NEGATIVE).alias("negative_count"),
        F.count_if(F.col("sentiment") == S.VERY_POSITIVE).alias("very_positive_count"),
        F.count_if(F.col("sentiment") == S.VERY_NEGATIVE).alias("very_negative_count"),
    )


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """``(sites, sentiment, sentiment_count)`` for classes that occur."""
    return (
        scored.where(F.col("sentiment").isNotNull())
        .groupBy("sites", "sentiment").agg(F.count("*").alias("sentiment_count"))
    )


def comment_score_per_site(comments: DataFrame) -> DataFrame:
    """``(sites, avg_score_per_site)``: mean non-null score per site."""
    return (
        comments.select("sites", "id", "score").distinct()
        .groupBy("sites").agg(F.avg("score").alias("avg_score_per_site"))
    )


# Oracle SQL (DuckDB) for the sentiment reports over the raw tables.
COMMENT_SENTIMENT_SQL = r"""
WITH c AS (SELECT DISTINCT sites, id, text FROM comments),
t AS (SELECT sites, id, text, regexp_extract_all(lower(text), '[\p{L}'']+') AS toks FROM c),
e AS (SELECT sites, id, toks, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM t),
h AS (SELECT e.sites, e.id, e.pos, p.value AS v,
             CASE WHEN e.pos > 1 THEN e.toks[e.pos - 1] END AS prev,
             CASE WHEN e.pos > 2 THEN e.toks[e.pos - 2] END AS prev2
      FROM e JOIN lexicon p ON p.kind = 'polarity' AND p.word = e.tok),
s AS (SELECT h.sites, h.id,
             CASE WHEN i.value IS NULL THEN h.v ELSE greatest(-1.0, least(1.0, h.v * i.value)) END
             * coalesce(n1.value, CASE WHEN i.value IS NOT NULL THEN n2.value END, 1.0) AS hv
      FROM h LEFT JOIN lexicon i ON i.kind = 'intensifier' AND i.word = h.prev
      LEFT JOIN lexicon n1 ON n1.kind = 'negator' AND n1.word = h.prev
      LEFT JOIN lexicon n2 ON n2.kind = 'negator' AND n2.word = h.prev2),
m AS (SELECT sites, id, avg(hv) AS mean FROM s GROUP BY 1, 2),
scored AS (SELECT t.sites, t.id,
                  CASE WHEN t.text IS NULL THEN NULL ELSE round(coalesce(m.mean, 0.0), 6) END AS polarity
           FROM t LEFT JOIN m ON m.sites = t.sites AND m.id = t.id),
classed AS (SELECT sites, id, polarity,
                   CASE WHEN polarity >= 0.5 THEN 'Very Positive' WHEN polarity >= 0 THEN 'Positive'
                        WHEN polarity >= -0.5 THEN 'Negative' WHEN polarity IS NOT NULL THEN 'Very Negative'
                   END AS sentiment FROM scored)
"""

SENTIMENT_PER_SITE_SQL = COMMENT_SENTIMENT_SQL + """
SELECT sites,
       CAST(count(*) FILTER (WHERE sentiment = 'Positive') AS BIGINT) AS positive_count,
       CAST(count(*) FILTER (WHERE sentiment = 'Negative') AS BIGINT) AS negative_count,
       CAST(count(*) FILTER (WHERE sentiment = 'Very Positive') AS BIGINT) AS very_positive_count,
       CAST(count(*) FILTER (WHERE sentiment = 'Very Negative') AS BIGINT) AS very_negative_count
FROM classed GROUP BY sites
"""

SENTIMENT_DISTRIBUTION_SQL = COMMENT_SENTIMENT_SQL + """
SELECT sites, sentiment, CAST(count(*) AS BIGINT) AS sentiment_count
FROM classed WHERE sentiment IS NOT NULL GROUP BY 1, 2
"""

COMMENT_SENTIMENT_ROWS_SQL = COMMENT_SENTIMENT_SQL + "SELECT * FROM classed"

COMMENT_SCORE_PER_SITE_SQL = """
SELECT sites, avg(score)::DOUBLE AS avg_score_per_site
FROM (SELECT DISTINCT sites, id, score FROM comments) GROUP BY sites
"""
