"""Badge reports: days from joining to winning a badge, and top badge holders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def badge_awards(badges: DataFrame, name: str) -> DataFrame:
    """Awards of one badge name, matched exactly (case and spaces count)."""
    return badges.where(F.col("name") == F.lit(name))


def days_to_badge(users: DataFrame, badges: DataFrame, name: str, inclusive: bool = False) -> DataFrame:
    """One row per award of ``name`` whose user exists.

    ``(sites, badge_id, user_id, member_since, date_won, days_membership)``, days being
    the calendar date won minus the date joined (plus one with ``inclusive``).
    """
    b = badge_awards(badges, name).select(
        "sites", F.col("id").alias("badge_id"), F.col("userid").alias("user_id"),
        F.col("date").alias("date_won"),
    ).distinct()
    u = users.select(
        "sites", F.col("id").alias("user_id"), F.col("creationdate").alias("member_since")
    ).distinct()
    days = F.datediff(F.to_date("date_won"), F.to_date("member_since"))
    if inclusive:
        days = days + 1
    return b.join(u, ["sites", "user_id"]).select(
        "sites", "badge_id", "user_id", "member_since", "date_won",
        days.cast("int").alias("days_membership"),
    )


def top_badge_holders(users: DataFrame, badges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the most badges: ``(sites, userid, username, numbadges)``.

    Badges are counted per ``(sites, userid)`` with map-side combining, so a user
    holding many badges is no hot key; ties go to ascending site, then user id.
    """
    counts = (
        badges.select("sites", "id", "userid").distinct()
        .groupBy("sites", "userid").agg(F.count("*").alias("numbadges"))
    )
    u = users.select("sites", F.col("id").alias("userid"), F.col("displayname").alias("username")).distinct()
    return (
        counts.join(u, ["sites", "userid"])
        .select("sites", "userid", "username", "numbadges")
        .orderBy(F.desc("numbadges"), "sites", "userid")
        .limit(k)
    )


DAYS_TO_BADGE_SQL = """
WITH b AS (SELECT DISTINCT sites, id, userid, date FROM badges WHERE name = 'Good Question'),
u AS (SELECT DISTINCT sites, id, creationdate FROM users)
SELECT b.sites, b.id AS badge_id, u.id AS user_id, u.creationdate AS member_since, b.date AS date_won,
       CAST(date_diff('day', CAST(u.creationdate AS DATE), CAST(b.date AS DATE)) AS INTEGER) AS days_membership
FROM b JOIN u ON u.sites = b.sites AND u.id = b.userid
"""

TOP_BADGE_HOLDERS_SQL = """
WITH b AS (SELECT DISTINCT sites, id, userid FROM badges),
c AS (SELECT sites, userid, count(*) AS n FROM b GROUP BY 1, 2),
u AS (SELECT DISTINCT sites, id, displayname FROM users)
SELECT c.sites, c.userid, u.displayname AS username, CAST(c.n AS BIGINT) AS numbadges
FROM c JOIN u ON u.sites = c.sites AND u.id = c.userid
ORDER BY numbadges DESC, c.sites, c.userid LIMIT 100
"""
