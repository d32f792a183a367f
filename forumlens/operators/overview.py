"""Cross-entity summaries: one row per site, and one row per user account.

Every input is aggregated to its grain (site or user) first, with map-side
combining, and only those small aggregates are joined, so hot sites, posts and users
never meet a join as a skewed key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.schemas import ANSWER, QUESTION, VOTE_DOWN, VOTE_UP


def site_overview(posts: DataFrame, votes: DataFrame, comments: DataFrame,
                  users: DataFrame, badges: DataFrame) -> DataFrame:
    """One row per site present in any input.

    ``questions, answers, accepted, response_days, upvotes, downvotes, comments,
    comment_score, users, badges``; counts are 0 when none, means null.
    ``posts`` must be de-duplicated; the other tables may hold exact copies.
    """
    p = posts.select("sites", "id", "posttypeid", "acceptedanswerid", "creationdate")
    post_counts = p.groupBy("sites").agg(
        F.count_if(F.col("posttypeid") == QUESTION).alias("questions"),
        F.count_if(F.col("posttypeid") == ANSWER).alias("answers"),
    )
    q = p.where((F.col("posttypeid") == QUESTION) & F.col("acceptedanswerid").isNotNull()).select(
        "sites", F.col("acceptedanswerid").alias("id"), F.col("creationdate").alias("asked")
    )
    a = p.select("sites", "id", F.col("creationdate").alias("answered"))
    accepted = q.join(a, ["sites", "id"]).groupBy("sites").agg(
        F.count("*").alias("accepted"),
        F.avg(F.datediff(F.to_date("answered"), F.to_date("asked"))).alias("response_days"),
    )
    v = votes.select("sites", "id", "votetypeid").distinct()
    vote_counts = v.groupBy("sites").agg(
        F.count_if(F.col("votetypeid") == VOTE_UP).alias("upvotes"),
        F.count_if(F.col("votetypeid") == VOTE_DOWN).alias("downvotes"),
    )
    comment_stats = comments.select("sites", "id", "score").distinct().groupBy("sites").agg(
        F.count("*").alias("comments"), F.avg("score").alias("comment_score")
    )
    user_counts = users.select("sites", "id").distinct().groupBy("sites").agg(F.count("*").alias("users"))
    badge_counts = badges.select("sites", "id").distinct().groupBy("sites").agg(F.count("*").alias("badges"))
    parts = [post_counts, accepted, vote_counts, comment_stats, user_counts, badge_counts]
    joined = reduce(lambda x, y: x.join(y, "sites", "full_outer"), parts)
    counts = ["questions", "answers", "accepted", "upvotes", "downvotes", "comments", "users", "badges"]
    return joined.select(
        "sites",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in counts else F.col(c)
          for c in ["questions", "answers", "accepted", "response_days", "upvotes", "downvotes",
                    "comments", "comment_score", "users", "badges"]],
    )


def user_activity_profile(users: DataFrame, posts: DataFrame, comments: DataFrame,
                          badges: DataFrame) -> DataFrame:
    """Per user account: reputation and counts of questions, answers, accepted answers,
    comments and badges (zero when none).

    ``posts`` must be de-duplicated. Rows of other tables whose user is missing from
    ``users`` appear nowhere.
    """
    p = posts.select("sites", "id", "posttypeid", "acceptedanswerid", "owneruserid")
    accepted_ids = (
        p.where((F.col("posttypeid") == QUESTION) & F.col("acceptedanswerid").isNotNull())
        .select("sites", F.col("acceptedanswerid").alias("id")).distinct()
        .withColumn("is_accepted", F.lit(True))
    )
    post_counts = (
        p.where(F.col("owneruserid").isNotNull())
        .join(accepted_ids, ["sites", "id"], "left")
        .groupBy("sites", F.col("owneruserid").alias("userid"))
        .agg(
            F.count_if(F.col("posttypeid") == QUESTION).alias("questions"),
            F.count_if(F.col("posttypeid") == ANSWER).alias("answers"),
            F.count_if((F.col("posttypeid") == ANSWER) & F.col("is_accepted")).alias("accepted"),
        )
    )
    comment_counts = (
        comments.select("sites", "id", "userid").distinct().where(F.col("userid").isNotNull())
        .groupBy("sites", "userid").agg(F.count("*").alias("comments"))
    )
    badge_counts = (
        badges.select("sites", "id", "userid").distinct()
        .groupBy("sites", "userid").agg(F.count("*").alias("badges"))
    )
    u = users.select("sites", F.col("id").alias("userid"), "reputation").distinct()
    out = (
        u.join(post_counts, ["sites", "userid"], "left")
        .join(comment_counts, ["sites", "userid"], "left")
        .join(badge_counts, ["sites", "userid"], "left")
    )
    counts = ["questions", "answers", "accepted", "comments", "badges"]
    return out.select(
        "sites", "userid", "reputation",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def _latest_posts_sql() -> str:
    from forumlens.operators.posts import LATEST_POSTS_SQL

    return LATEST_POSTS_SQL


SITE_OVERVIEW_SQL = f"""
WITH p AS ({_latest_posts_sql()}),
s AS (SELECT sites FROM p UNION SELECT sites FROM votes UNION SELECT sites FROM comments
      UNION SELECT sites FROM users UNION SELECT sites FROM badges),
pc AS (SELECT sites, count(*) FILTER (WHERE posttypeid = 1) AS questions,
              count(*) FILTER (WHERE posttypeid = 2) AS answers FROM p GROUP BY 1),
ac AS (SELECT q.sites, count(*) AS accepted,
              avg(date_diff('day', CAST(q.creationdate AS DATE), CAST(a.creationdate AS DATE))) AS response_days
       FROM p q JOIN p a ON a.sites = q.sites AND a.id = q.acceptedanswerid WHERE q.posttypeid = 1 GROUP BY 1),
vc AS (SELECT sites, count(*) FILTER (WHERE votetypeid = 2) AS upvotes,
              count(*) FILTER (WHERE votetypeid = 3) AS downvotes
       FROM (SELECT DISTINCT sites, id, votetypeid FROM votes) GROUP BY 1),
cc AS (SELECT sites, count(*) AS comments, avg(score) AS comment_score
       FROM (SELECT DISTINCT sites, id, score FROM comments) GROUP BY 1),
uc AS (SELECT sites, count(*) AS users FROM (SELECT DISTINCT sites, id FROM users) GROUP BY 1),
bc AS (SELECT sites, count(*) AS badges FROM (SELECT DISTINCT sites, id FROM badges) GROUP BY 1)
SELECT s.sites, CAST(coalesce(questions, 0) AS BIGINT) AS questions, CAST(coalesce(answers, 0) AS BIGINT) AS answers,
       CAST(coalesce(accepted, 0) AS BIGINT) AS accepted, response_days::DOUBLE AS response_days,
       CAST(coalesce(upvotes, 0) AS BIGINT) AS upvotes, CAST(coalesce(downvotes, 0) AS BIGINT) AS downvotes,
       CAST(coalesce(comments, 0) AS BIGINT) AS comments, comment_score::DOUBLE AS comment_score,
       CAST(coalesce(users, 0) AS BIGINT) AS users, CAST(coalesce(badges, 0) AS BIGINT) AS badges
FROM s LEFT JOIN pc USING (sites) LEFT JOIN ac USING (sites) LEFT JOIN vc USING (sites)
LEFT JOIN cc USING (sites) LEFT JOIN uc USING (sites) LEFT JOIN bc USING (sites)
"""

USER_ACTIVITY_PROFILE_SQL = f"""
WITH p AS ({_latest_posts_sql()}),
acc AS (SELECT DISTINCT sites, acceptedanswerid AS id FROM p WHERE posttypeid = 1 AND acceptedanswerid IS NOT NULL),
pc AS (SELECT p.sites, p.owneruserid AS userid,
              count(*) FILTER (WHERE posttypeid = 1) AS questions,
              count(*) FILTER (WHERE posttypeid = 2) AS answers,
              count(*) FILTER (WHERE posttypeid = 2 AND acc.id IS NOT NULL) AS accepted
       FROM p LEFT JOIN acc ON acc.sites = p.sites AND acc.id = p.id GROUP BY 1, 2),
cc AS (SELECT sites, userid, count(*) AS comments FROM (SELECT DISTINCT sites, id, userid FROM comments) GROUP BY 1, 2),
bc AS (SELECT sites, userid, count(*) AS badges FROM (SELECT DISTINCT sites, id, userid FROM badges) GROUP BY 1, 2),
u AS (SELECT DISTINCT sites, id, reputation FROM users)
SELECT u.sites, u.id AS userid, u.reputation,
       CAST(coalesce(questions, 0) AS BIGINT) AS questions, CAST(coalesce(answers, 0) AS BIGINT) AS answers,
       CAST(coalesce(accepted, 0) AS BIGINT) AS accepted, CAST(coalesce(comments, 0) AS BIGINT) AS comments,
       CAST(coalesce(badges, 0) AS BIGINT) AS badges
FROM u LEFT JOIN pc ON pc.sites = u.sites AND pc.userid = u.id
LEFT JOIN cc ON cc.sites = u.sites AND cc.userid = u.id
LEFT JOIN bc ON bc.sites = u.sites AND bc.userid = u.id
"""
