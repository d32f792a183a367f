"""Graphs of posts and users: groups of linked duplicates, and a ranking of answerers.

Both are iterative. Every step reads and writes plain tables in the folder a caller names,
so a lost executor costs one step at most, and each step's joins are planned on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.posts import LATEST_POSTS_SQL
from forumlens.schemas import ANSWER, LINK_DUPLICATE, QUESTION
from forumlens.sources.reports import materialize

DAMPING = 0.85
# Steps of the ranking that are computed in one job.
STEPS = 10


def _tie_larger(ties: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to the least node among it and its neighbours."""
    around = ties.select("sites", F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        ties.select("sites", F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = around.groupBy("sites", "node").agg(F.min("other").alias("other")).select(
        "sites", F.col("node").alias("low"), F.least("node", "other").alias("least")
    )
    return ties.join(least, ["sites", "low"]).select("sites", "high", F.col("least").alias("low")).distinct()


def _tie_smaller(ties: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the least of these."""
    least = ties.groupBy("sites", "high").agg(F.min("low").alias("least"))
    smaller = ties.join(least, ["sites", "high"]).where("low <> least").select(
        "sites", F.col("low").alias("high"), F.col("least").alias("low")
    )
    return smaller.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_groups(links: DataFrame, folder: str) -> DataFrame:
    """``(sites, node, least)``: each linked node with the least node that links lead to.

    ``links`` has the columns ``sites``, ``a`` and ``b``; order and repeats don't matter, and
    neither do links of a node to itself. A chain shrinks by a constant factor with each
    step, and a hub's neighbours are tied by one minimum, which is combined before it is
    shuffled. Ends when a step changes nothing.
    """
    pairs = links.where("a <> b").select("sites", F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    ties, state, step = materialize(pairs.distinct(), f"{folder}/ties-0"), None, 0
    while (now := ties.agg(F.count("*"), F.sum(F.xxhash64("sites", "high", "low").cast("decimal(38,0)"))).first()) != state:
        state, step = now, step + 1
        ties = materialize(_tie_smaller(_tie_larger(ties)), f"{folder}/ties-{step}")
    own = ties.select("sites", F.col("low").alias("node"), F.col("low").alias("least")).distinct()
    return ties.select("sites", F.col("high").alias("node"), F.col("low").alias("least")).unionByName(own)


def duplicate_question_groups(postlinks: DataFrame, folder: str) -> DataFrame:
    """``(sites, postid, group_id, group_size)`` of all posts linked as duplicates, directly or through others."""
    links = postlinks.where(F.col("linktypeid") == LINK_DUPLICATE).select(
        "sites", F.col("postid").alias("a"), F.col("relatedpostid").alias("b")
    )
    groups = materialize(connected_groups(links, folder), f"{folder}/groups")
    sizes = groups.groupBy("sites", "least").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, ["sites", "least"]).select(
        "sites", F.col("node").alias("postid"), F.col("least").alias("group_id"), "group_size"
    )


DUPLICATE_QUESTION_GROUPS_SQL = """
WITH RECURSIVE l AS (SELECT sites, postid AS a, relatedpostid AS b FROM postlinks WHERE linktypeid = 3 AND postid <> relatedpostid),
e AS (SELECT * FROM l UNION SELECT sites, b, a FROM l),
r AS (SELECT sites, a AS postid, a AS seen FROM e UNION SELECT r.sites, r.postid, e.b FROM r JOIN e ON r.sites = e.sites AND r.seen = e.a)
SELECT sites, postid, min(seen) AS group_id, CAST(count(*) AS BIGINT) AS group_size FROM r GROUP BY sites, postid
"""


def answer_edges(posts: DataFrame) -> DataFrame:
    """``(sites, asker, answerer, answers)``: how often one user answered another's questions."""
    questions = posts.where((F.col("posttypeid") == QUESTION) & F.col("owneruserid").isNotNull()).select(
        "sites", F.col("id").alias("parentid"), F.col("owneruserid").alias("asker")
    )
    answers = posts.where((F.col("posttypeid") == ANSWER) & F.col("owneruserid").isNotNull()).select(
        "sites", "parentid", F.col("owneruserid").alias("answerer")
    )
    return (
        answers.join(questions, ["sites", "parentid"]).where("asker <> answerer")
        .groupBy("sites", "asker", "answerer").agg(F.count("*").alias("answers"))
    )


def answerer_rank(posts: DataFrame, folder: str, tolerance: float = 1e-5) -> DataFrame:
    """``(sites, userid, score, answers)``: users by who answers whom, each site summing to 1.

    A user passes ``DAMPING`` of their score on to those who answered them, in proportion to
    the answers, and everybody gets an equal part of the rest. Users nobody answered share
    their score with all; that only scales a site's scores, so it is left to the last step.

    Starting from 1 for everybody, each step gives everybody 1 and what they are passed, so
    scores only grow. Growth passes on like scores do: if the last ``STEPS`` steps added at
    most ``tolerance`` to any score, all later ones add less than that share of it, and the
    ranking ends there.
    """
    edges = materialize(answer_edges(posts), f"{folder}/edges")
    leaving = edges.groupBy("sites", "asker").agg(F.sum("answers").alias("leaving"))
    shares = materialize(
        edges.join(leaving, ["sites", "asker"])
        .select("sites", "asker", "answerer", (DAMPING * F.col("answers") / F.col("leaving")).alias("share")), f"{folder}/shares",
    )
    reached = edges.select("sites", F.col("answerer").alias("userid"), "answers")
    askers = edges.select("sites", F.col("asker").alias("userid"), F.lit(0).cast("long").alias("answers"))
    users = materialize(
        reached.unionByName(askers).groupBy("sites", "userid").agg(F.sum("answers").alias("answers")), f"{folder}/users"
    )

    everybody = users.select("sites", "userid", F.lit(1.0).alias("score"))
    scores, growth, step = everybody, float("inf"), 0
    while growth > tolerance:
        before, step = scores, step + STEPS
        for _ in range(STEPS):
            passed = shares.join(scores.withColumnRenamed("userid", "asker"), ["sites", "asker"]).select(
                "sites", F.col("answerer").alias("userid"), (F.col("share") * F.col("score")).alias("score")
            )
            scores = everybody.unionByName(passed).groupBy("sites", "userid").agg(F.sum("score").alias("score"))
        scores = materialize(scores, f"{folder}/scores-{step}")
        grown = scores.unionByName(before.withColumn("score", -F.col("score"))).groupBy("sites", "userid").agg(F.sum("score").alias("by"))
        growth = grown.agg(F.max("by")).first()[0] or 0.0
    totals = scores.groupBy("sites").agg(F.sum("score").alias("total"))
    return users.join(scores, ["sites", "userid"]).join(totals, "sites").select(
        "sites", "userid", (F.col("score") / F.col("total")).alias("score"), "answers"
    )
