import pytest

from forumlens.operators import dashboards as D
from forumlens.plans import posts as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.daily_question_trend, D.DAILY_QUESTION_TREND_SQL, True),
    (jobs.daily_answer_trend, D.DAILY_ANSWER_TREND_SQL, True),
    (jobs.measure_series, D.MEASURE_SERIES_SQL, False),
    (jobs.slice_report, D.SLICE_REPORT_SQL, False),
    (jobs.distinct_measure_counts, D.DISTINCT_MEASURE_COUNTS_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_dashboard_tables_match_sql(spark, data_root, query, sql, ordered, which):
    root = f"{data_root}/{which}"
    assert_same(query(spark, root), duck(root), sql, ordered)


def test_daily_trend_leaves_missing_cells_null(spark):
    import datetime as dt

    rows = [
        ("a", 1, 1, dt.datetime(2018, 1, 1, 9)), ("a", 2, 1, dt.datetime(2018, 1, 1, 10)),
        ("a", 3, 1, dt.datetime(2018, 3, 2, 9)), ("a", 4, 2, dt.datetime(2018, 3, 2, 9)),
    ]
    posts = spark.createDataFrame(rows, "sites string, id long, posttypeid int, creationdate timestamp_ntz")
    out = D.daily_trend(posts, kind=1, sites=["a", "b"]).collect()
    assert [tuple(r) for r in out] == [(2018, 1.5, None)]


def test_distinct_measure_counts_of_empty_report(spark):
    empty = spark.createDataFrame([], "year int, a double, b double")
    got = {r.measure: r.n_distinct for r in D.distinct_measure_counts(empty, ["a", "b"]).collect()}
    assert got == {"a": 0, "b": 0}
