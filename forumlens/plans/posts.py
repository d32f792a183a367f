"""Entry points for the posts reports and the posts report job.

Each ``(spark, root)`` function reads the stored tables under ``root`` and returns
the query's DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import dashboards
from forumlens.operators import posts as P
from forumlens.session import new_run_folder
from forumlens.sources.reports import materialize, write_report
from forumlens.sources.tables import latest_posts

_COUNT_COLS = ("posttypeid", "creationdate")
_PAIR_COLS = ("posttypeid", "acceptedanswerid", "creationdate")


def qa_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Questions and answers created per year over all sites (years with both)."""
    return P.qa_per_year(latest_posts(spark, root, _COUNT_COLS))


def qa_per_site(spark: SparkSession, root: str) -> DataFrame:
    """Questions and answers per site (sites with both)."""
    return P.qa_per_site(latest_posts(spark, root, _COUNT_COLS))


def answers_per_question(spark: SparkSession, root: str) -> DataFrame:
    """Answer rows per question row on each site."""
    return P.answers_per_question(latest_posts(spark, root, _COUNT_COLS))


def accepted_answers(spark: SparkSession, root: str) -> DataFrame:
    """Each question with its accepted answer on the same site."""
    cols = ("posttypeid", "acceptedanswerid", "creationdate", "body", "title")
    return P.accepted_answers(latest_posts(spark, root, cols)).select(
        "sites", "question_id", "answer_id", "title", "body", "asked", "answered"
    )


def response_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation of days from question to accepted answer, per site."""
    return P.response_time(latest_posts(spark, root, _PAIR_COLS))


def response_time_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of days to the accepted answer, per site."""
    return P.response_time_quantiles(latest_posts(spark, root, _PAIR_COLS))


def accepted_answer_words(spark: SparkSession, root: str) -> DataFrame:
    """Mean word count of accepted answers' raw bodies, per site."""
    return P.accepted_answer_words(latest_posts(spark, root, (*_PAIR_COLS, "body")))


def first_answer_latency_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Days from question to its first answer per site and tag: count, mean and approximate median."""
    return P.first_answer_latency_by_tag(
        latest_posts(spark, root, ("posttypeid", "parentid", "creationdate", "tags"))
    )


def accepted_share_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Share of answered questions with an accepted answer, per site and tag."""
    return P.accepted_share_by_tag(
        latest_posts(spark, root, ("posttypeid", "parentid", "acceptedanswerid", "tags"))
    )


def daily_question_trend(spark: SparkSession, root: str) -> DataFrame:
    """Questions per active day, one row per year and one column per site."""
    return dashboards.daily_trend(latest_posts(spark, root, _COUNT_COLS), kind=1)


def daily_answer_trend(spark: SparkSession, root: str) -> DataFrame:
    """Answers per active day, one row per year and one column per site."""
    return dashboards.daily_trend(latest_posts(spark, root, _COUNT_COLS), kind=2)


def measure_series(spark: SparkSession, root: str) -> DataFrame:
    """The per-year question and answer report as one long series with a record count."""
    report = P.qa_per_year(latest_posts(spark, root, _COUNT_COLS))
    return dashboards.measure_series(report, "year", ["no_of_ques", "no_of_ans"])


def slice_report(spark: SparkSession, root: str) -> DataFrame:
    """The per-site question and answer report restricted to alder, dune and kelp."""
    report = P.qa_per_site(latest_posts(spark, root, _COUNT_COLS))
    return dashboards.slice_report(report, {"sites": ["alder", "dune", "kelp"]})


def distinct_measure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values in each site column of the daily question trend table."""
    trend = dashboards.daily_trend(latest_posts(spark, root, _COUNT_COLS), kind=1)
    return dashboards.distinct_measure_counts(trend, [c for c in trend.columns if c != "year"])


def run_posts_reports(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The posts report job.

    Writes ``qa_per_year``, ``qa_per_site``, ``avg_resp_time_days``,
    ``avg_acc_ans_words`` and ``avg_num_of_ans_per_site`` as header CSV folders under
    ``out_dir`` (replacing earlier ones) and returns the per-year rows. The
    de-duplicated posts are written once and shared by all five reports.
    """
    posts = materialize(
        latest_posts(spark, root, (*_PAIR_COLS, "body")), new_run_folder(spark, "latest_posts")
    )
    per_year = P.qa_per_year(posts)
    write_report(per_year, f"{out_dir}/qa_per_year")
    write_report(P.qa_per_site(posts), f"{out_dir}/qa_per_site")
    write_report(P.response_time(posts), f"{out_dir}/avg_resp_time_days")
    write_report(P.accepted_answer_words(posts), f"{out_dir}/avg_acc_ans_words")
    write_report(P.answers_per_question(posts), f"{out_dir}/avg_num_of_ans_per_site")
    return per_year


def posts_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run the posts report job into a fresh run folder; return the per-year rows."""
    return run_posts_reports(spark, root, new_run_folder(spark, "posts_reports"))


