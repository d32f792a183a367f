"""How tags and contributors develop: tag shares by month, tags that go together, how many
new contributors stay, and how people move between sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.text import parse_tags
from forumlens.operators.posts import LATEST_POSTS_SQL
from forumlens.schemas import QUESTION


def _month(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


def question_tags(posts: DataFrame) -> DataFrame:
    """``(sites, id, creationdate, tags)`` of questions, with ``tags`` as a list of distinct tags (null if none are stored)."""
    return posts.where(F.col("posttypeid") == QUESTION).select(
        "sites", "id", "creationdate", F.array_distinct(parse_tags(F.col("tags"))).alias("tags")
    )


def tag_trends(posts: DataFrame) -> DataFrame:
    """``(sites, month, tag, questions, share)``: each tag's share of a site's questions by month.

    All questions of a month are counted as those of an extra null tag, in the same pass.
    """
    tag = F.explode(F.concat(F.coalesce("tags", F.array().cast("array<string>")), F.array(F.lit(None).cast("string"))))
    counts = question_tags(posts).select("sites", _month("creationdate").alias("month"), tag.alias("tag")).groupBy(
        "sites", "month", "tag").agg(F.count("*").alias("questions"))
    months = counts.where("tag IS NULL").select("sites", "month", F.col("questions").alias("asked"))
    return counts.where("tag IS NOT NULL").join(months, ["sites", "month"]).select(
        "sites", "month", "tag", "questions", (F.col("questions") / F.col("asked")).alias("share")
    )


def related_tags(posts: DataFrame) -> DataFrame:
    """``(sites, tag_a, tag_b, together, similarity)`` of tags that share a question.

    Pairs are formed within each question's few tags, with every tag paired with itself as
    well, which counts its questions.
    """
    tags = F.array_sort("tags")
    pairs = question_tags(posts).select("sites", tags.alias("tags")).select("sites", F.posexplode("tags").alias("i", "tag_a"), "tags").select(
        "sites", "tag_a", F.explode(F.slice("tags", F.col("i") + 1, F.size("tags"))).alias("tag_b"))
    counts = pairs.groupBy("sites", "tag_a", "tag_b").agg(F.count("*").alias("together"))
    own = counts.where("tag_a = tag_b")
    a = own.select("sites", "tag_a", F.col("together").alias("n_a"))
    b = own.select("sites", "tag_b", F.col("together").alias("n_b"))
    return counts.where("tag_a <> tag_b").join(a, ["sites", "tag_a"]).join(b, ["sites", "tag_b"]).select(
        "sites", "tag_a", "tag_b", "together", (F.col("together") / (F.col("n_a") + F.col("n_b") - F.col("together"))).alias("similarity")
    )


def contributor_retention(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``(sites, cohort, months_after, active, cohort_size)``: contributors by first month, followed over later ones.

    Contributions shrink to one row per user and month before anything else, so very active
    users weigh as little as others. Repeated comments change nothing.
    """
    written = posts.select("sites", F.col("owneruserid").alias("userid"), _month("creationdate").alias("month"))
    active = (
        written.unionByName(comments.select("sites", "userid", _month("creationdate").alias("month")))
        .where("userid IS NOT NULL").distinct()
    )
    first = active.groupBy("sites", "userid").agg(F.min("month").alias("cohort"))
    after = F.months_between("month", "cohort").cast("int").alias("months_after")
    counts = active.join(first, ["sites", "userid"]).groupBy("sites", "cohort", after).agg(F.count("*").alias("active"))
    sizes = counts.where("months_after = 0").select("sites", "cohort", F.col("active").alias("cohort_size"))
    return counts.join(sizes, ["sites", "cohort"])


def member_flows(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``(from_site, to_site, people, days)``: moves of people from one site to the next they join in on.

    A person is an ``accountid`` with all its users. Contributions shrink to the first of each
    user before they meet the users, so nobody's activity weighs on a join.
    """
    done = posts.select("sites", F.col("owneruserid").alias("id"), "creationdate").unionByName(
        comments.select("sites", F.col("userid").alias("id"), "creationdate")
    )
    first = done.where("id IS NOT NULL").groupBy("sites", "id").agg(F.min("creationdate").alias("start"))
    people = users.where("accountid IS NOT NULL").select("sites", "id", "accountid").distinct()
    starts = first.join(people, ["sites", "id"]).groupBy("accountid", "sites").agg(F.min("start").alias("start"))
    order = Window.partitionBy("accountid").orderBy("start", "sites")
    moves = starts.select(
        F.col("sites").alias("from_site"), F.lead("sites").over(order).alias("to_site"),
        F.date_diff(F.to_date(F.lead("start").over(order)), F.to_date("start")).alias("length"),
    )
    return moves.where("to_site IS NOT NULL").groupBy("from_site", "to_site").agg(
        F.count("*").alias("people"), F.avg("length").alias("days")
    )


MEMBER_FLOWS_SQL = f"""
WITH p AS ({LATEST_POSTS_SQL}),
c AS (SELECT sites, owneruserid AS id, creationdate FROM p UNION ALL SELECT sites, userid, creationdate FROM comments),
s AS (SELECT accountid, c.sites, min(c.creationdate) AS start FROM c JOIN users u ON u.sites = c.sites AND u.id = c.id
      WHERE accountid IS NOT NULL GROUP BY 1, 2),
m AS (SELECT sites AS from_site, lead(sites) OVER w AS to_site,
             date_diff('day', CAST(start AS DATE), CAST(lead(start) OVER w AS DATE)) AS length
      FROM s WINDOW w AS (PARTITION BY accountid ORDER BY start, sites))
SELECT from_site, to_site, CAST(count(*) AS BIGINT) AS people, avg(length) AS days
FROM m WHERE to_site IS NOT NULL GROUP BY 1, 2"""

_QUESTIONS_SQL = f"""
WITH p AS ({LATEST_POSTS_SQL}),
q AS (SELECT sites, id, CAST(date_trunc('month', creationdate) AS DATE) AS month,
             list_distinct(regexp_extract_all(translate(tags, '><', ' '), '\\S+')) AS tags FROM p WHERE posttypeid = 1),
t AS (SELECT sites, id, month, unnest(tags) AS tag FROM q)"""

TAG_TRENDS_SQL = _QUESTIONS_SQL + """,
m AS (SELECT sites, month, count(*) AS asked FROM q GROUP BY 1, 2)
SELECT t.sites, t.month, tag, CAST(count(*) AS BIGINT) AS questions, count(*)::DOUBLE / any_value(asked) AS share
FROM t JOIN m ON t.sites = m.sites AND t.month = m.month GROUP BY 1, 2, 3"""

RELATED_TAGS_SQL = _QUESTIONS_SQL + """,
n AS (SELECT sites, tag, count(*) AS n FROM t GROUP BY 1, 2),
c AS (SELECT a.sites, a.tag AS tag_a, b.tag AS tag_b, count(*) AS together
      FROM t a JOIN t b ON a.sites = b.sites AND a.id = b.id AND a.tag < b.tag GROUP BY 1, 2, 3)
SELECT c.sites, tag_a, tag_b, CAST(together AS BIGINT) AS together, together::DOUBLE / (a.n + b.n - together) AS similarity
FROM c JOIN n a ON a.sites = c.sites AND a.tag = tag_a JOIN n b ON b.sites = c.sites AND b.tag = tag_b"""

CONTRIBUTOR_RETENTION_SQL = f"""
WITH p AS ({LATEST_POSTS_SQL}),
a AS (SELECT sites, owneruserid AS userid, CAST(date_trunc('month', creationdate) AS DATE) AS month FROM p WHERE owneruserid IS NOT NULL
      UNION SELECT sites, userid, CAST(date_trunc('month', creationdate) AS DATE) FROM comments WHERE userid IS NOT NULL),
f AS (SELECT sites, userid, min(month) AS cohort FROM a GROUP BY 1, 2),
s AS (SELECT sites, cohort, count(*) AS n FROM f GROUP BY 1, 2)
SELECT a.sites, f.cohort, CAST(date_diff('month', f.cohort, month) AS INTEGER) AS months_after,
       CAST(count(*) AS BIGINT) AS active, CAST(any_value(s.n) AS BIGINT) AS cohort_size
FROM a JOIN f ON a.sites = f.sites AND a.userid = f.userid JOIN s ON s.sites = f.sites AND s.cohort = f.cohort
GROUP BY 1, 2, 3"""
