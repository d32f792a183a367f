import pytest

from forumlens.operators import posts as P
from forumlens.plans import posts as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.qa_per_year, P.QA_PER_YEAR_SQL, True),
    (jobs.qa_per_site, P.QA_PER_SITE_SQL, False),
    (jobs.answers_per_question, P.ANSWERS_PER_QUESTION_SQL, False),
    (jobs.accepted_answers, P.ACCEPTED_ANSWERS_SQL, False),
    (jobs.response_time, P.RESPONSE_TIME_SQL, False),
    (jobs.accepted_answer_words, P.ACCEPTED_ANSWER_WORDS_SQL, False),
    (jobs.accepted_share_by_tag, P.ACCEPTED_SHARE_BY_TAG_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_posts_queries_match_sql(spark, data_root, query, sql, ordered, which):
    root = f"{data_root}/{which}"
    assert_same(query(spark, root), duck(root), sql, ordered)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_root, which):
    root = f"{data_root}/{which}"
    gaps_sql = P.RESPONSE_TIME_SQL.replace(
        "SELECT sites, avg(gap)::DOUBLE AS days, stddev_samp(gap)::DOUBLE AS stdev FROM g GROUP BY sites",
        "SELECT sites, gap FROM g")
    gaps = {}
    for s, g in duck(root).sql(gaps_sql).fetchall():
        gaps.setdefault(s, []).append(g)
    rows = jobs.response_time_quantiles_approx(spark, root).collect()
    assert {r.sites for r in rows} == set(gaps)
    for r in rows:
        values = sorted(gaps[r.sites])
        n = len(values)
        assert r.n_pairs == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, f"{v} is not a gap of {r.sites}"
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_first_answer_latency_by_tag(spark, data_root, which):
    root = f"{data_root}/{which}"
    sql = f"""
    WITH p AS ({P.LATEST_POSTS_SQL}),
    f AS (SELECT sites, parentid AS id, min(creationdate) AS answered FROM p
          WHERE posttypeid = 2 AND parentid IS NOT NULL GROUP BY 1, 2),
    g AS (SELECT DISTINCT q.sites, q.id, unnest(regexp_extract_all(translate(q.tags, '><', ' '), '\\S+')) AS tag,
                 date_diff('day', CAST(q.creationdate AS DATE), CAST(f.answered AS DATE)) AS days
          FROM p q JOIN f ON f.sites = q.sites AND f.id = q.id WHERE q.posttypeid = 1)
    SELECT sites, tag, list(days) FROM g GROUP BY 1, 2"""
    want = {(s, t): sorted(d) for s, t, d in duck(root).sql(sql).fetchall()}
    rows = jobs.first_answer_latency_by_tag(spark, root).collect()
    assert {(r.sites, r.tag) for r in rows} == set(want)
    for r in rows:
        days = want[(r.sites, r.tag)]
        n = len(days)
        assert r.questions == n
        assert r.mean_days == pytest.approx(sum(days) / n)
        positions = [i + 1 for i, x in enumerate(days) if x == r.median_days]
        assert positions and any(abs(p - 0.5 * n) <= 0.01 * n + 1 for p in positions)
