"""Up and down vote counts per site and per post.

Repeated votes are exact copies, so the vote type filter runs first (it reaches the
Parquet scan), and only ``(sites, id, [postid,] votetypeid)`` is de-duplicated.
Counting per post uses partial aggregation, so a post holding a large share of all
votes is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.posts import paired_counts
from forumlens.schemas import VOTE_DOWN, VOTE_UP


def votes_of_type(votes: DataFrame, type_id: int) -> DataFrame:
    """Votes of one type (2 up, 3 down, 1 accept, ...)."""
    return votes.where(F.col("votetypeid") == F.lit(type_id))


def _typed_votes(votes: DataFrame, cols: Sequence[str], up: int, down: int) -> DataFrame:
    return votes.where(F.col("votetypeid").isin(up, down)).select(*cols).distinct()


def votes_per_site(votes: DataFrame, up: int = VOTE_UP, down: int = VOTE_DOWN,
                   keep_zero: bool = False) -> DataFrame:
    """``(sites, downvote, upvote)`` for sites with both kinds of vote."""
    v = _typed_votes(votes, ["sites", "id", "votetypeid"], up, down)
    out = paired_counts(
        v, ["sites"], ("downvote", F.col("votetypeid") == down),
        ("upvote", F.col("votetypeid") == up), keep_zero,
    )
    return out.select("sites", "downvote", "upvote")


def votes_per_post(votes: DataFrame, up: int = VOTE_UP, down: int = VOTE_DOWN,
                   by: Sequence[str] = ("sites", "postid"), keep_zero: bool = False) -> DataFrame:
    """Keys ``by`` plus ``(upvote_per_post, downvote_per_post)``, most up-voted first.

    Posts are ``(sites, postid)`` by default; ``by=('postid',)`` merges posts of the
    same id across sites.
    """
    v = _typed_votes(votes, ["sites", "id", "postid", "votetypeid"], up, down)
    out = paired_counts(
        v, list(by), ("upvote_per_post", F.col("votetypeid") == up),
        ("downvote_per_post", F.col("votetypeid") == down), keep_zero,
    )
    return out.orderBy(F.desc("upvote_per_post"), *[F.asc(c) for c in by])


VOTES_PER_SITE_SQL = """
WITH v AS (SELECT DISTINCT sites, id, votetypeid FROM votes WHERE votetypeid IN (2, 3))
SELECT sites, CAST(count(*) FILTER (WHERE votetypeid = 3) AS BIGINT) AS downvote,
       CAST(count(*) FILTER (WHERE votetypeid = 2) AS BIGINT) AS upvote
FROM v GROUP BY sites HAVING downvote > 0 AND upvote > 0
"""

VOTES_PER_POST_SQL = """
WITH v AS (SELECT DISTINCT sites, id, postid, votetypeid FROM votes WHERE votetypeid IN (2, 3))
SELECT sites, postid, CAST(count(*) FILTER (WHERE votetypeid = 2) AS BIGINT) AS upvote_per_post,
       CAST(count(*) FILTER (WHERE votetypeid = 3) AS BIGINT) AS downvote_per_post
FROM v GROUP BY sites, postid HAVING upvote_per_post > 0 AND downvote_per_post > 0
ORDER BY upvote_per_post DESC, sites, postid
"""
