"""Question and answer reports over de-duplicated posts.

Every function takes posts already reduced to one row per ``(sites, id)`` (see
:func:`forumlens.sources.tables.latest_posts`). Counting reports use one grouped
aggregate with conditional counts rather than joining two separate counts, so each
is a single partial + final aggregation with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.text import word_count
from forumlens.schemas import ANSWER, QUESTION

POST_COLUMNS = (
    "posttypeid", "parentid", "acceptedanswerid", "creationdate", "score", "viewcount", "body",
    "owneruserid", "lasteditoruserid", "lasteditordisplayname", "lasteditdate",
    "lastactivitydate", "title", "tags", "answercount", "commentcount", "favoritecount",
    "closeddate",
)

# Oracle SQL (DuckDB dialect) over the raw ``posts`` table: its greatest row per key.
LATEST_POSTS_SQL = (
    "SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY sites, id ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in POST_COLUMNS)
    + ") = 1"
)


def paired_counts(
    df: DataFrame,
    by: Sequence[str],
    left: tuple[str, Column],
    right: tuple[str, Column],
    keep_zero: bool = False,
) -> DataFrame:
    """Count rows matching two conditions per group, as columns ``left[0]``, ``right[0]``.

    Groups where either count is zero are dropped unless ``keep_zero``.
    """
    (ln, lc), (rn, rc) = left, right
    out = df.groupBy(*by).agg(F.count_if(lc).alias(ln), F.count_if(rc).alias(rn))
    if not keep_zero:
        out = out.where((F.col(ln) > 0) & (F.col(rn) > 0))
    return out


def _is(kind: int) -> Column:
    return F.col("posttypeid") == F.lit(kind)


def posts_of_type(posts: DataFrame, kind: int) -> DataFrame:
    """Questions (1) or answers (2); other post types belong to neither."""
    return posts.where(_is(kind))


def qa_per_year(posts: DataFrame, keep_zero: bool = False) -> DataFrame:
    """``(year, no_of_ques, no_of_ans)`` by each post's own creation year, ascending; posts without a date count in none."""
    with_year = posts.where(F.col("creationdate").isNotNull()).select(F.year("creationdate").cast("int").alias("year"), "posttypeid")
    return paired_counts(
        with_year, ["year"], ("no_of_ques", _is(QUESTION)), ("no_of_ans", _is(ANSWER)), keep_zero
    ).orderBy("year")


QA_PER_YEAR_SQL = f"""
WITH p AS ({LATEST_POSTS_SQL})
SELECT CAST(year(creationdate) AS INTEGER) AS year,
       CAST(count(*) FILTER (WHERE posttypeid = 1) AS BIGINT) AS no_of_ques,
       CAST(count(*) FILTER (WHERE posttypeid = 2) AS BIGINT) AS no_of_ans
FROM p GROUP BY 1
HAVING count(*) FILTER (WHERE posttypeid = 1) > 0 AND count(*) FILTER (WHERE posttypeid = 2) > 0
ORDER BY year
"""


def qa_per_site(posts: DataFrame, keep_zero: bool = False) -> DataFrame:
    """``(sites, ans, ques)`` for sites with both questions and answers."""
    out = paired_counts(
        posts.select("sites", "posttypeid"), ["sites"],
        ("ans", _is(ANSWER)), ("ques", _is(QUESTION)), keep_zero,
    )
    return out.select("sites", "ans", "ques")


QA_PER_SITE_SQL = f"""
WITH p AS ({LATEST_POSTS_SQL})
SELECT sites,
       CAST(count(*) FILTER (WHERE posttypeid = 2) AS BIGINT) AS ans,
       CAST(count(*) FILTER (WHERE posttypeid = 1) AS BIGINT) AS ques
FROM p GROUP BY sites
HAVING count(*) FILTER (WHERE posttypeid = 1) > 0 AND count(*) FILTER (WHERE posttypeid = 2) > 0
"""


def answers_per_question(posts: DataFrame) -> DataFrame:
    """``(sites, ques, ans, avg_num_of_ans_per_site)``: answer rows over question rows."""
    return qa_per_site(posts).select(
        "sites", "ques", "ans",
        F.try_divide(F.col("ans").cast("double"), F.col("ques")).alias("avg_num_of_ans_per_site"),
    )


ANSWERS_PER_QUESTION_SQL = f"""
SELECT sites, ques, ans, ans::DOUBLE / ques AS avg_num_of_ans_per_site
FROM ({QA_PER_SITE_SQL}) r
"""


def accepted_answers(posts: DataFrame, check_types: bool = True) -> DataFrame:
    """Pair each question with its accepted answer on the same site.

    ``(sites, question_id, answer_id, title, body, asked, answered)``. With
    ``check_types`` the question must be type 1 and the answer type 2; without it any
    post naming an accepted post pairs with it. Null and dangling ids give no row.
    """
    q = posts.where(F.col("acceptedanswerid").isNotNull())
    a = posts
    if check_types:
        q = q.where(_is(QUESTION))
        a = a.where(_is(ANSWER))
    q = q.select(
        "sites", F.col("id").alias("question_id"), F.col("acceptedanswerid").alias("answer_id"),
        *([F.col("title")] if "title" in posts.columns else []),
        F.col("creationdate").alias("asked"),
    )
    a = a.select(
        "sites", F.col("id").alias("answer_id"),
        *([F.col("body")] if "body" in posts.columns else []),
        F.col("creationdate").alias("answered"),
    )
    return q.join(a, ["sites", "answer_id"], "inner")


ACCEPTED_ANSWERS_SQL = f"""
WITH p AS ({LATEST_POSTS_SQL})
SELECT q.sites, q.id AS question_id, a.id AS answer_id, q.title, a.body,
       q.creationdate AS asked, a.creationdate AS answered
FROM p q JOIN p a ON a.sites = q.sites AND a.id = q.acceptedanswerid
WHERE q.posttypeid = 1 AND a.posttypeid = 2
"""


def response_gaps(posts: DataFrame) -> DataFrame:
    """``(sites, question_id, answer_id, gap)``: calendar days to the accepted post.

    Any post naming an accepted post pairs with it, whatever the types; negative
    gaps (an answer dated before its question) are kept.
    """
    pairs = accepted_answers(posts.select("sites", "id", "posttypeid", "acceptedanswerid", "creationdate"),
                             check_types=False)
    return pairs.select(
        "sites", "question_id", "answer_id",
        F.datediff(F.to_date("answered"), F.to_date("asked")).alias("gap"),
    )


def response_time(posts: DataFrame) -> DataFrame:
    """``(sites, days, stdev)``: mean and sample deviation of days to the accepted answer."""
    return response_gaps(posts).groupBy("sites").agg(
        F.avg("gap").alias("days"), F.stddev_samp("gap").alias("stdev")
    )


RESPONSE_TIME_SQL = f"""
WITH p AS ({LATEST_POSTS_SQL}),
g AS (SELECT q.sites, date_diff('day', CAST(q.creationdate AS DATE), CAST(a.creationdate AS DATE)) AS gap
      FROM p q JOIN p a ON a.sites = q.sites AND a.id = q.acceptedanswerid)
SELECT sites, avg(gap)::DOUBLE AS days, stddev_samp(gap)::DOUBLE AS stdev FROM g GROUP BY sites
"""


def response_time_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(sites, n_pairs, p50, p90)`` with approximate quantiles of the response gap.

    ``percentile_approx`` keeps a bounded-size summary per site (relative rank
    error ``1 / accuracy``), so a site of any size needs bounded memory, and it
    combines partial summaries map-side.
    """
    return response_gaps(posts).groupBy("sites").agg(
        F.count("*").alias("n_pairs"),
        F.percentile_approx("gap", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "sites", "n_pairs",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
    )


def accepted_answer_words(posts: DataFrame) -> DataFrame:
    """``(sites, wordcount)``: mean word count of accepted answers' raw bodies."""
    pairs = accepted_answers(
        posts.select("sites", "id", "posttypeid", "acceptedanswerid", "creationdate", "body")
    )
    return pairs.groupBy("sites").agg(F.avg(word_count(F.col("body"))).alias("wordcount"))


ACCEPTED_ANSWER_WORDS_SQL = f"""
WITH p AS ({LATEST_POSTS_SQL})
SELECT q.sites, avg(len(string_split(a.body, ' ')))::DOUBLE AS wordcount
FROM p q JOIN p a ON a.sites = q.sites AND a.id = q.acceptedanswerid
WHERE q.posttypeid = 1 AND a.posttypeid = 2
GROUP BY q.sites
"""


def first_answer_latency_by_tag(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(sites, tag, questions, mean_days, median_days)`` over answered questions.

    A question's latency is the calendar days from it to its earliest answer (an
    answer whose ``parentid`` names it on the same site; negative gaps kept). Answers
    are reduced to their earliest date per question with map-side combining, so a
    question with many answers is no hot key; each question counts once per distinct
    tag. ``median_days`` is approximate (bounded memory per group, rank error at most
    ``1 / accuracy``).
    """
    from forumlens.functions.text import parse_tags

    q = posts.where(_is(QUESTION)).select("sites", "id", F.col("creationdate").alias("asked"), "tags")
    first = (
        posts.where(_is(ANSWER) & F.col("parentid").isNotNull())
        .groupBy("sites", F.col("parentid").alias("id"))
        .agg(F.min("creationdate").alias("answered"))
    )
    gaps = q.join(first, ["sites", "id"]).select(
        "sites",
        F.explode(F.array_distinct(parse_tags(F.col("tags")))).alias("tag"),
        F.datediff(F.to_date("answered"), F.to_date("asked")).alias("days"),
    )
    return gaps.groupBy("sites", "tag").agg(
        F.count("*").alias("questions"),
        F.avg("days").alias("mean_days"),
        F.percentile_approx("days", 0.5, accuracy).cast("int").alias("median_days"),
    )


def accepted_share_by_tag(posts: DataFrame) -> DataFrame:
    """``(sites, tag, answered, accepted, share)`` over questions with at least one answer.

    ``answered`` counts questions that some answer (``parentid``) names on the same
    site; ``accepted`` those among them whose ``acceptedanswerid`` names an answer of
    the site; ``share = accepted / answered``. Each question counts once per
    distinct tag. Answers are reduced to distinct question ids first (map-side), so
    a question with many answers is no hot key.
    """
    from forumlens.functions.text import parse_tags

    answers = posts.where(_is(ANSWER))
    answered_ids = answers.where(F.col("parentid").isNotNull()).select(
        "sites", F.col("parentid").alias("id")
    ).distinct()
    # Most questions name no accepted answer; a hash beside the null key spreads them over tasks.
    answer_ids = answers.select(
        "sites", F.col("id").alias("acceptedanswerid"), F.lit(0).cast("long").alias("_spread"), F.lit(True).alias("_ok"))
    spread = F.when(F.col("acceptedanswerid").isNull(), F.xxhash64("id")).otherwise(F.lit(0).cast("long"))
    q = posts.where(_is(QUESTION)).select("sites", "id", "acceptedanswerid", "tags")
    answered = q.join(answered_ids, ["sites", "id"], "left_semi")
    flagged = answered.withColumn("_spread", spread).join(answer_ids, ["sites", "acceptedanswerid", "_spread"], "left")
    per_tag = flagged.select(
        "sites", F.explode(F.array_distinct(parse_tags(F.col("tags")))).alias("tag"),
        F.coalesce(F.col("_ok"), F.lit(False)).alias("_ok"),
    ).groupBy("sites", "tag").agg(
        F.count("*").alias("answered"), F.count_if(F.col("_ok")).alias("accepted")
    )
    return per_tag.select("sites", "tag", "answered", "accepted",
                          (F.col("accepted") / F.col("answered")).alias("share"))


ACCEPTED_SHARE_BY_TAG_SQL = f"""
WITH p AS ({LATEST_POSTS_SQL}),
q AS (SELECT * FROM p WHERE posttypeid = 1
      AND EXISTS (SELECT 1 FROM p a WHERE a.posttypeid = 2 AND a.sites = p.sites AND a.parentid = p.id)),
f AS (SELECT q.sites, q.id, q.tags,
             EXISTS (SELECT 1 FROM p a WHERE a.posttypeid = 2 AND a.sites = q.sites AND a.id = q.acceptedanswerid) AS ok
      FROM q),
t AS (SELECT DISTINCT sites, id, ok, unnest(regexp_extract_all(translate(tags, '><', ' '), '\\S+')) AS tag FROM f)
SELECT sites, tag, CAST(count(*) AS BIGINT) AS answered, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS accepted,
       (count(*) FILTER (WHERE ok))::DOUBLE / count(*) AS share
FROM t GROUP BY 1, 2
"""
