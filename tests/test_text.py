import pytest
from pyspark.sql import functions as F

from forumlens.functions.text import clean_title, parse_tags, word_count
from forumlens.operators import text as X
from forumlens.plans import text as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.parse_post_tags, X.PARSE_POST_TAGS_SQL),
    (jobs.clean_titles, X.CLEAN_TITLES_SQL),
    (jobs.tag_counts, X.TAG_COUNTS_SQL),
    (jobs.title_word_counts, X.TITLE_WORD_COUNTS_SQL),
    (jobs.top_tags, X.TOP_TAGS_SQL),
    (jobs.top_title_words, X.TOP_TITLE_WORDS_SQL),
    (jobs.common_terms_report, X.COMMON_TERMS_REPORT_SQL),
    (jobs.tag_cloud_weights, X.TAG_CLOUD_WEIGHTS_SQL),
    (jobs.site_tag_text, X.SITE_TAG_TEXT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_text_queries_match_sql(spark, data_root, query, sql, which):
    root = f"{data_root}/{which}"
    assert_same(query(spark, root), duck(root), sql)


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("a  b ", "<c++><k-means>", "How to use K-Means in C++/C#?"), ("", "", "don't\tstop é"),
         (None, None, None)], "body string, tags string, title string")
    rows = df.select(word_count(F.col("body")), parse_tags(F.col("tags")), clean_title(F.col("title"))).collect()
    assert [tuple(r) for r in rows] == [
        (4, ["c++", "k-means"], "use kmeans c++ c#"), (1, [], "dontstop"), (None, None, None)]


def test_approx_tag_counts_error_bound(spark, sf001):
    exact = {(r.sites, r.tag): r.n for r in jobs.tag_counts(spark, sf001).collect()}
    totals = {}
    for (s, _), n in exact.items():
        totals[s] = totals.get(s, 0) + n
    # Few tracked tags force the sketch to drop some, so the bound is really exercised.
    posts = jobs._posts(spark, sf001)
    for tracked in (50, 10_000):
        rows = X.approx_tag_counts(posts, tracked).collect()
        seen = {(r.sites, r.tag): r.n_est for r in rows}
        assert len(seen) == len(rows)
        assert {s for s, _ in seen} == set(totals)
        for (s, t), est in seen.items():
            assert abs(exact[s, t] - est) <= 3.5 * totals[s] / tracked
    for (s, t), n in exact.items():
        if n > 0.002 * totals[s]:
            assert (s, t) in seen
