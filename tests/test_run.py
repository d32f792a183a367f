"""Jobs started from the command line, and every file they write."""

import pytest

from forumlens import run
from forumlens.functions.sentiment import CLASSES
from forumlens.operators import comments as C
from forumlens.operators import geo as G
from forumlens.operators import posts as P
from forumlens.operators import text as X
from forumlens.operators import votes as V
from forumlens.plans import activity, comments, posts, text, users
from forumlens.sources.reports import read_report
from tests.oracle import assert_same, duck

REPORTS = {
    "posts-reports": {
        "qa_per_year": (posts.qa_per_year, P.QA_PER_YEAR_SQL),
        "qa_per_site": (posts.qa_per_site, P.QA_PER_SITE_SQL),
        "avg_resp_time_days": (posts.response_time, P.RESPONSE_TIME_SQL),
        "avg_acc_ans_words": (posts.accepted_answer_words, P.ACCEPTED_ANSWER_WORDS_SQL),
        "avg_num_of_ans_per_site": (posts.answers_per_question, P.ANSWERS_PER_QUESTION_SQL),
    },
    "votes-reports": {
        "votes_per_site": (activity.votes_per_site, V.VOTES_PER_SITE_SQL),
        "votes_per_post": (activity.votes_per_post, V.VOTES_PER_POST_SQL),
    },
    "users-reports": {
        "user_base": (users.users_per_country, G.USERS_PER_COUNTRY_SQL),
        "reputation_base": (users.reputation_per_country, G.REPUTATION_PER_COUNTRY_SQL),
        "highest_reputation": (users.top_user_per_country, G.TOP_USER_PER_COUNTRY_SQL),
        "top100_rep": (users.top100_reputation, G.TOP100_REPUTATION_SQL),
    },
    "comments-reports": {
        "avg_score_per_site": (comments.comment_score_per_site, C.COMMENT_SCORE_PER_SITE_SQL),
        **{f"{c.lower().replace(' ', '_')}_comments": (
            comments.sentiment_distribution,
            f"SELECT * FROM ({C.SENTIMENT_DISTRIBUTION_SQL}) WHERE sentiment = '{c}'") for c in CLASSES},
    },
    "common-terms": {"": (text.common_terms_report, X.COMMON_TERMS_REPORT_SQL)},
}


@pytest.mark.parametrize("job", REPORTS)
def test_written_reports_match_sql_on_every_run(spark, odd, tmp_folder, job):
    for _ in range(2):
        run.main([job, odd, f"{tmp_folder}/out"])
    for name, (query, sql) in REPORTS[job].items():
        written = read_report(spark, f"{tmp_folder}/out/{name}", query(spark, odd).schema)
        assert_same(written, duck(odd), sql)


def test_unknown_job_is_refused(capsys):
    with pytest.raises(SystemExit):
        run.main(["no-such-job", "a", "b"])
    assert "invalid choice" in capsys.readouterr().err
