"""Who could answer: for each open question, the users who have answered most on its tags.

Scoring every user of a popular tag for every open question would multiply two large
tables. Questions with equal tags get equal scores, so only distinct sets of tags are scored.
A site's users are dealt to groups. Each group is scored in a task that passes on no more than
its best users of each set, so what is shuffled grows with users and with sets of tags, but not
with their product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.shipping import ship_by_value
from forumlens.operators.posts import LATEST_POSTS_SQL
from forumlens.operators.trends import question_tags
from forumlens.schemas import ANSWER, QUESTION
from forumlens.sources.reports import materialize

# Groups of a site's users, and of its sets of tags; every pair of groups meets in one place.
USER_GROUPS = 8
SET_GROUPS = 4
# Tasks that score the groups of all sites.
SCORING_TASKS = 64


def tag_experience(posts: DataFrame) -> DataFrame:
    """``(sites, tag, userid, n)``: the answers each user gave to questions with a tag.

    Answers are counted by question and user before they meet the question's tags.
    """
    answers = (
        posts.where((F.col("posttypeid") == ANSWER) & F.col("owneruserid").isNotNull() & F.col("parentid").isNotNull())
        .groupBy("sites", F.col("parentid").alias("id"), F.col("owneruserid").alias("userid")).agg(F.count("*").alias("n"))
    )
    tags = question_tags(posts).select("sites", "id", F.explode("tags").alias("tag"))
    return answers.join(tags, ["sites", "id"]).groupBy("sites", "tag", "userid").agg(F.sum("n").alias("n"))


def open_questions(posts: DataFrame) -> DataFrame:
    """``(sites, id, owneruserid, tags)`` of tagged questions without an answer, with their tags in order."""
    answered = posts.where(F.col("posttypeid") == ANSWER).select("sites", F.col("parentid").alias("id"))
    owners = posts.where(F.col("posttypeid") == QUESTION).select("sites", "id", "owneruserid")
    return (
        question_tags(posts).where(F.size("tags") > 0).select("sites", "id", F.array_sort("tags").alias("tags"))
        .join(answered, ["sites", "id"], "left_anti").join(owners, ["sites", "id"])
    )


def _score_users(experience: pd.DataFrame, sets: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` best of some users for each of some sets of tags; sets that no user knows are left out."""
    users, place = np.unique(experience["userid"].to_numpy(np.int64), return_inverse=True)
    counts = experience["n"].to_numpy(np.int64)
    known = {tag: (place[rows], counts[rows]) for tag, rows in experience.groupby("tag").indices.items()}
    found = []
    for site, tags in zip(sets["sites"], sets["tags"]):
        parts = [known[tag] for tag in tags if tag in known]
        if not parts:
            continue
        scores = np.zeros(len(users), np.int64)
        for who, n in parts:
            scores[who] += n  # a user comes once for each tag
        least = np.partition(scores, -most)[-most] if len(scores) > most else 1
        best = np.flatnonzero(scores >= max(least, 1))
        best = best[np.argsort(-scores[best], kind="stable")][:most]  # users are in ascending order
        found.append((site, tags, scores[best], users[best]))
    return pd.DataFrame(found, columns=["sites", "tags", "scores", "userids"])


def best_of_groups(sets: DataFrame, experience: DataFrame, most: int) -> DataFrame:
    """``(sites, tags, scores, userids)``: the ``most`` best users of each group of users for each set of tags."""
    users, some = F.pmod(F.xxhash64("userid"), F.lit(USER_GROUPS)), F.pmod(F.xxhash64("tags"), F.lit(SET_GROUPS))
    every_group, every_set = (F.explode(F.expr(f"sequence(0L, {n - 1}L)")) for n in (USER_GROUPS, SET_GROUPS))
    keys = ["sites", "users", "some"]
    left = experience.select("sites", users.alias("users"), every_set.alias("some"), "tag", "userid", "n")
    right = sets.select("sites", every_group.alias("users"), some.alias("some"), "tags")
    ship_by_value(__name__)

    def score(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        return _score_users(one, other, most)

    # Few bytes can mean much work here, so the number of tasks is fixed.
    return (
        left.repartition(SCORING_TASKS, *keys).groupBy(*keys)
        .cogroup(right.repartition(SCORING_TASKS, *keys).groupBy(*keys))
        .applyInPandas(score, "sites string, tags array<string>, scores array<long>, userids array<long>")
    )


def best_users(sets: DataFrame, experience: DataFrame, most: int) -> DataFrame:
    """``(sites, tags, best)``: the ``most`` users with the highest summed experience for each set of tags.

    ``experience`` has one row per site, tag and user. ``best`` lists users with their ``score``,
    highest first, equal scores by ascending user.
    """
    entries = F.transform(F.arrays_zip("scores", "userids"), lambda u: F.struct(
        (-u["scores"]).alias("order"), u["userids"].alias("userid"), u["scores"].alias("score")))
    return best_of_groups(sets, experience, most).groupBy("sites", "tags").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list(entries))), 1, most).alias("best")
    )


def suggest_answerers(posts: DataFrame, folder: str, most: int = 5) -> DataFrame:
    """``(sites, question_id, rank, userid, score)``: up to ``most`` users for each open question.

    One more user is found for each set of tags than needed, as a question's own owner is left out.
    """
    experience = materialize(tag_experience(posts), f"{folder}/experience")
    questions = materialize(open_questions(posts), f"{folder}/open-questions")
    best = best_users(questions.select("sites", "tags").distinct(), experience, most + 1)
    others = F.slice(F.filter("best", lambda u: ~u["userid"].eqNullSafe(F.col("owneruserid"))), 1, most)
    return (
        questions.join(best, ["sites", "tags"]).select("sites", F.col("id").alias("question_id"), F.posexplode(others).alias("at", "user"))
        .select("sites", "question_id", (F.col("at") + 1).alias("rank"), "user.userid", "user.score")
    )


# Oracle SQL (DuckDB): every user scored for every open question.
SUGGEST_ANSWERERS_SQL = f"""
WITH p AS ({LATEST_POSTS_SQL}),
t AS (SELECT sites, id, owneruserid, unnest(list_distinct(regexp_extract_all(translate(tags, '><', ' '), '\\S+'))) AS tag
      FROM p WHERE posttypeid = 1),
a AS (SELECT sites, parentid, owneruserid AS userid FROM p WHERE posttypeid = 2),
e AS (SELECT t.sites, tag, userid, count(*) AS n FROM t JOIN a ON a.sites = t.sites AND a.parentid = t.id
      WHERE userid IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT t.sites, t.id, e.userid, sum(n) AS score FROM t JOIN e ON e.sites = t.sites AND e.tag = t.tag
      WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.sites = t.sites AND a.parentid = t.id)
        AND e.userid IS DISTINCT FROM t.owneruserid GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY sites, id ORDER BY score DESC, userid) AS rank FROM s)
SELECT sites, id AS question_id, CAST(rank AS INTEGER) AS rank, userid, CAST(score AS BIGINT) AS score FROM r WHERE rank <= 5
"""
