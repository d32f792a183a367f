import datetime as dt

import pytest

from forumlens.operators import badges as B
from forumlens.operators import overview as O
from forumlens.operators import votes as V
from forumlens.plans import activity as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.votes_per_site, V.VOTES_PER_SITE_SQL, False),
    (jobs.votes_per_post, V.VOTES_PER_POST_SQL, True),
    (jobs.votes_reports, V.VOTES_PER_SITE_SQL, False),
    (jobs.days_to_badge, B.DAYS_TO_BADGE_SQL, False),
    (jobs.top_badge_holders, B.TOP_BADGE_HOLDERS_SQL, True),
    (jobs.site_overview, O.SITE_OVERVIEW_SQL, False),
    (jobs.user_activity_profile, O.USER_ACTIVITY_PROFILE_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_activity_queries_match_sql(spark, data_root, query, sql, ordered, which):
    root = f"{data_root}/{which}"
    assert_same(query(spark, root), duck(root), sql, ordered)


def test_vote_type_choice_and_post_grouping(spark):
    rows = [("a", 1, 1, 1), ("a", 2, 1, 2), ("a", 3, 1, 2), ("a", 4, 1, 3), ("b", 1, 1, 2),
            ("a", 4, 1, 3)]
    votes = spark.createDataFrame(rows, "sites string, id long, postid long, votetypeid int")
    assert [tuple(r) for r in V.votes_per_post(votes).collect()] == [("a", 1, 2, 1)]
    literal = V.votes_per_post(votes, up=1, down=2, by=("postid",)).collect()
    assert [tuple(r) for r in literal] == [(1, 1, 3)]


def test_days_to_badge_both_ways(spark):
    users = spark.createDataFrame([("a", 1, dt.datetime(2018, 1, 1, 23))],
                                  "sites string, id long, creationdate timestamp_ntz")
    badges = spark.createDataFrame(
        [("a", 9, 1, "Editor's Pick", dt.datetime(2018, 1, 11, 1))],
        "sites string, id long, userid long, name string, date timestamp_ntz")
    assert B.days_to_badge(users, badges, "Editor's Pick").first().days_membership == 10
    assert B.days_to_badge(users, badges, "Editor's Pick", inclusive=True).first().days_membership == 11
    assert B.days_to_badge(users, badges, "editor's pick").count() == 0
