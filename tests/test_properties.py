import pytest

from forumlens.plans import activity, comments, posts, text, users
from forumlens.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


@pytest.mark.parametrize("query", [
    posts.response_time, activity.votes_per_post, users.top100_reputation, text.tag_counts,
    comments.sentiment_per_site,
], ids=lambda q: q.__name__)
def test_results_do_not_depend_on_partitioning(spark, odd, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(query(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(query(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    posts.qa_per_site, posts.response_time, users.users_per_country, comments.sentiment_per_site,
    activity.site_overview, text.top_tags,
], ids=lambda q: q.__name__)
def test_report_plans_run_no_python(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_site_filter_reaches_the_scan(spark, sf001):
    df = read_table(spark, sf001, "posts", site="alder").select("id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(sites), EqualTo(sites,alder)]" in plan


def test_votes_type_filter_reaches_the_scan(spark, sf001):
    plan = _plan(activity.votes_per_site(spark, sf001))
    assert "In(votetypeid, [2,3])" in plan
    assert "ReadSchema: struct<id:bigint,votetypeid:int,sites:string>" in plan
