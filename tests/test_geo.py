import pytest

from forumlens.operators import geo as G
from forumlens.plans import users as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.resolve_country, G.RESOLVE_COUNTRY_SQL, False),
    (jobs.resolve_country_substring, G.RESOLVE_COUNTRY_SUBSTRING_SQL, False),
    (jobs.users_per_country, G.USERS_PER_COUNTRY_SQL, False),
    (jobs.reputation_per_country, G.REPUTATION_PER_COUNTRY_SQL, False),
    (jobs.top_user_per_country, G.TOP_USER_PER_COUNTRY_SQL, False),
    (jobs.top100_reputation, G.TOP100_REPUTATION_SQL, True),
    (jobs.users_reports, G.USERS_PER_COUNTRY_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_country_reports_match_sql(spark, data_root, query, sql, ordered, which):
    root = f"{data_root}/{which}"
    assert_same(query(spark, root), duck(root), sql, ordered)


def _rules(spark, patterns):
    rows = [(10 * (i + 1), p, c) for i, (p, c) in enumerate(patterns)]
    return spark.createDataFrame(rows, "priority int, pattern string, country string")


def _users(spark, locations):
    rows = [("a", i, f"u{i}", 1, loc) for i, loc in enumerate(locations)]
    return spark.createDataFrame(rows, "sites string, id long, displayname string, reputation int, location string")


@pytest.mark.parametrize("mode,expected", [
    ("substring", ["India", "Oman", "Unknown"]),
    ("word", ["United States", "Romania", "Unknown"]),
])
def test_rule_modes(spark, mode, expected):
    rules = _rules(spark, [("INDIA", "India"), ("INDIANA", "United States"), ("OMAN", "Oman"),
                           ("ROMANIA", "Romania")])
    users = _users(spark, ["Indiana", "romania", None])
    got = {r.userid: r.country for r in G.resolve_country(users, rules, mode).collect()}
    assert [got[i] for i in range(3)] == expected


def test_word_mode_phrases_punctuation_and_case(spark):
    rules = _rules(spark, [("CLUJ-NAPOCA", "Romania"), ("SÃO PAULO", "Brazil"), ("UK", "United Kingdom"),
                           ("C++", "Nowhere")])
    users = _users(spark, ["  cluj-napoca ", "São Paulo, BR", "Ukraine", "leeds,uk", "", "c++ land", "ac++"])
    got = {r.userid: r.country for r in G.resolve_country(users, rules).collect()}
    assert got == {0: "Romania", 1: "Brazil", 2: "Unknown", 3: "United Kingdom", 4: "Unknown",
                   5: "Nowhere", 6: "Unknown"}


def test_top_n_with_ties(spark):
    import pyspark.sql.functions as F

    located = spark.createDataFrame(
        [("a", 1, "u", 100, "X"), ("a", 2, "v", 40, "X"), ("a", 3, "w", 40, "X"), ("a", 4, "z", 9, "X")],
        "sites string, userid long, name string, reputation int, country string")
    codes = spark.createDataFrame([("X", "001")], "name string, country_code string")
    out = G.top_n_reputation(located, codes, n=2).first()
    assert out.reputation == pytest.approx(60.0)
    tops = G.top_user_per_country(located.union(
        spark.createDataFrame([("b", 1, "u", 100, "X"), ("a", 9, "v2", 100, "X")], located.schema)))
    assert sorted(r.username for r in tops.collect()) == ["u", "v2"]
    assert located.where(F.col("country") == "X").count() == 4
