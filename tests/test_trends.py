import pytest

from forumlens.operators import trends
from forumlens.plans import activity, text
from tests.oracle import assert_same, duck

CASES = [
    (text.tag_trends, trends.TAG_TRENDS_SQL),
    (text.related_tags, trends.RELATED_TAGS_SQL),
    (activity.contributor_retention, trends.CONTRIBUTOR_RETENTION_SQL),
    (activity.member_flows, trends.MEMBER_FLOWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_trends_match_sql(spark, data_root, query, sql, which):
    root = f"{data_root}/{which}"
    assert_same(query(spark, root), duck(root), sql)
