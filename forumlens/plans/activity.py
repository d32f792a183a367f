"""Entry points for votes, badges and cross-entity summaries, and the votes report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import badges as B
from forumlens.operators import overview as O
from forumlens.operators import trends
from forumlens.operators import votes as V
from forumlens.session import new_run_folder
from forumlens.sources.reports import write_report
from forumlens.sources.tables import latest_posts, read_table


def votes_per_site(spark: SparkSession, root: str) -> DataFrame:
    """Up and down votes per site (sites with both)."""
    return V.votes_per_site(read_table(spark, root, "votes"))


def votes_per_post(spark: SparkSession, root: str) -> DataFrame:
    """Up and down votes per post, most up-voted first (posts with both)."""
    return V.votes_per_post(read_table(spark, root, "votes"))


def run_votes_reports(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The votes report job: writes the per-site and per-post reports as header CSV
    under ``out_dir`` and returns the per-site counts."""
    votes = read_table(spark, root, "votes")
    per_site = V.votes_per_site(votes)
    write_report(per_site, f"{out_dir}/votes_per_site")
    write_report(V.votes_per_post(votes), f"{out_dir}/votes_per_post")
    return per_site


def votes_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run the votes report job into a fresh run folder; return the per-site counts."""
    return run_votes_reports(spark, root, new_run_folder(spark, "votes_reports"))


def days_to_badge(spark: SparkSession, root: str) -> DataFrame:
    """Days from joining to winning each 'Good Question' badge."""
    return B.days_to_badge(read_table(spark, root, "users"), read_table(spark, root, "badges"),
                           "Good Question")


def top_badge_holders(spark: SparkSession, root: str) -> DataFrame:
    """The 100 users holding the most badges over all sites."""
    return B.top_badge_holders(read_table(spark, root, "users"), read_table(spark, root, "badges"))


def site_overview(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per site over posts, votes, comments, users and badges."""
    posts = latest_posts(spark, root, ("posttypeid", "acceptedanswerid", "creationdate"))
    return O.site_overview(
        posts, read_table(spark, root, "votes"), read_table(spark, root, "comments"),
        read_table(spark, root, "users"), read_table(spark, root, "badges"),
    )


def user_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user account: reputation with question, answer, accepted, comment and badge counts."""
    posts = latest_posts(spark, root, ("posttypeid", "acceptedanswerid", "owneruserid"))
    return O.user_activity_profile(
        read_table(spark, root, "users"), posts, read_table(spark, root, "comments"),
        read_table(spark, root, "badges"),
    )


def contributor_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the users who first contributed in a month contribute in each later one."""
    posts = latest_posts(spark, root, ("creationdate", "owneruserid"))
    return trends.contributor_retention(posts, read_table(spark, root, "comments"))


def member_flows(spark: SparkSession, root: str) -> DataFrame:
    """From which site people move on to which next one, and after how many days."""
    posts = latest_posts(spark, root, ("creationdate", "owneruserid"))
    return trends.member_flows(read_table(spark, root, "users"), posts, read_table(spark, root, "comments"))
