import glob
import os
import threading

import duckdb
import pytest

from forumlens.operators import comments as C
from forumlens.operators import geo as G
from forumlens.operators import posts as P
from forumlens.operators import votes as V
from forumlens.plans import dumps, refresh
from tests.oracle import rows_of_duck

KEYED = {
    "qa_per_year": P.QA_PER_YEAR_SQL, "qa_per_site": P.QA_PER_SITE_SQL, "avg_resp_time_days": P.RESPONSE_TIME_SQL,
    "avg_acc_ans_words": P.ACCEPTED_ANSWER_WORDS_SQL, "avg_num_of_ans_per_site": P.ANSWERS_PER_QUESTION_SQL,
    "user_base": G.USERS_PER_COUNTRY_SQL, "reputation_base": G.REPUTATION_PER_COUNTRY_SQL, "top100_rep": G.TOP100_REPUTATION_SQL,
    "downvote_per_site": V.VOTES_PER_SITE_SQL, "comment_score_per_site": C.COMMENT_SCORE_PER_SITE_SQL,
    "sentiment_per_site": C.SENTIMENT_PER_SITE_SQL,
}


def test_reports_follow_from_the_loaded_tables(spark, odd, tmp_folder):
    got = {(r.name, r.item, r.measure): r.value for r in refresh.run_refresh(spark, odd, tmp_folder).collect()}
    again = {(r.name, r.item, r.measure): r.value for r in refresh.run_refresh(spark, odd, tmp_folder).collect()}
    assert again == pytest.approx(got, nan_ok=True)
    tables = sorted(glob.glob(f"{tmp_folder}/tables-*"))[0]
    for name in ("posts", "votes", "tags"):
        loaded = getattr(dumps, f"load_{name}_store")(spark, odd)
        merged = spark.read.parquet(f"{tables}/{name}.parquet")
        assert got[name, "", "n_rows"] == loaded.count() == merged.count()
        assert merged.exceptAll(loaded.select(*merged.columns)).count() == 0
    con = duckdb.connect()
    for path in glob.glob(f"{tables}/*.parquet"):
        con.execute(f"CREATE VIEW {path.split('/')[-1][:-8]} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    for name, sql in KEYED.items():
        columns = con.sql(sql).columns
        key = refresh.REPORTS[name][1]
        expected = {}
        for row in rows_of_duck(con, sql):
            named = dict(zip(columns, row))
            if named[key] is not None:
                expected |= {(name, str(named[key]), c): v for c, v in named.items() if c not in (key, "countrycode")}
        found = {k: v for k, v in got.items() if k[0] == name and k[2] != "n_rows"}
        assert found == pytest.approx(expected, abs=1e-6, nan_ok=True) and found


def test_tables_are_loaded_side_by_side(spark, sf001, tmp_folder, monkeypatch):
    merge, meeting = refresh.merge_by_key, threading.Barrier(2, timeout=60)  # fails if no second load comes

    def merge_in_company(*args):
        meeting.wait()
        return merge(*args)

    monkeypatch.setattr(refresh, "merge_by_key", merge_in_company)
    assert len(os.listdir(refresh.load_all(spark, sf001, tmp_folder))) == 11
