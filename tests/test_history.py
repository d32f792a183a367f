import pytest

from forumlens.operators import audit
from forumlens.operators import history as H
from forumlens.plans import history as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.link_graph_summary, H.LINK_GRAPH_SUMMARY_SQL),
    (jobs.close_reasons_per_site, H.CLOSE_REASONS_PER_SITE_SQL),
    (jobs.edit_activity_per_year, H.EDIT_ACTIVITY_PER_YEAR_SQL),
    (jobs.post_versions, H.POST_VERSIONS_SQL),
    (jobs.reference_audit, audit.REFERENCE_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_history_reports_match_sql(spark, data_root, query, sql, which):
    root = f"{data_root}/{which}"
    assert_same(query(spark, root), duck(root), sql)


def test_link_summary_golden(spark):
    links = spark.createDataFrame(
        [("a", 1, 10, 11, 1), ("a", 2, 10, 10, 3), ("a", 3, 10, 99, 1), ("a", 3, 10, 99, 1)],
        "sites string, id long, postid long, relatedpostid long, linktypeid int")
    keys = spark.createDataFrame([("a", 10), ("a", 11), ("b", 99)], "sites string, id long")
    row = H.link_graph_summary(links, keys).first()
    assert tuple(row) == ("a", 3, 2, 1, 1, 1)


def test_versions_golden(spark):
    """Made-up events: a null text clears a field, the last of two edits in a revision counts, votes change nothing."""
    rows = [
        (1, 1, 5, "g1", "2020-01-01", "title"), (2, 2, 5, "g1", "2020-01-01", "body"), (3, 3, 5, "g1", "2020-01-02", "<a>"),
        (9, 5, 5, "g3", "2020-03-01", None), (7, 4, 5, "g2", "2020-02-01", "first"), (8, 4, 5, "g2", "2020-02-02", "second"),
        (10, 10, 5, "g4", "2020-04-01", "closed"), (8, 4, 5, "g2", "2020-02-02", "second"), (11, 8, 6, "g5", "2020-01-01", "other post"),
    ]
    events = spark.createDataFrame([("a", *r) for r in rows],
                                   "sites string, id long, posthistorytypeid int, postid long, revisionguid string, creationdate string, text string")
    found = [tuple(r)[1:] for r in H.post_versions(events).orderBy("postid", "version").collect()]
    assert found == [
        (5, 1, "g1", "title", "body", "<a>", "2020-01-01", "2020-02-01"),
        (5, 2, "g2", "second", "body", "<a>", "2020-02-01", "2020-03-01"),
        (5, 3, "g3", "second", None, "<a>", "2020-03-01", None),
        (6, 1, "g5", None, "other post", None, "2020-01-01", None),
    ]
