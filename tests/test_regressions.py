"""Cases with a plain right answer on a few made-up rows."""

import datetime

from pyspark.sql import functions as F

from forumlens.operators.overview import site_overview
from forumlens.plans.posts import run_posts_reports
from forumlens.sources.tables import read_table
from forumlens.streaming.common import file_stream, run_available


def test_site_with_only_favourite_votes_is_listed(spark, sf001):
    tables = {t: read_table(spark, sf001, t) for t in ("posts", "votes", "comments", "users", "badges")}
    own = tables["votes"].limit(1).select(
        *[F.lit(5).alias(c) if c == "votetypeid" else F.lit("lonely").alias(c) if c == "sites" else F.col(c)
          for c in tables["votes"].columns]
    )
    none = {t: df.limit(0) for t, df in tables.items()}
    row = site_overview(none["posts"], own, none["comments"], none["users"], none["badges"]).first()
    assert (row.sites, row.upvotes, row.downvotes) == ("lonely", 0, 0)


def test_stream_reads_a_folder_of_part_files(spark, sf001, tmp_folder):
    votes = read_table(spark, sf001, "votes")
    votes.repartition(5).write.parquet(f"{tmp_folder}/votes.parquet")
    seen = []
    stream = file_stream(spark, tmp_folder, "votes.parquet")
    run_available(stream.writeStream.foreachBatch(lambda df, _: seen.append(df.count())), f"{tmp_folder}/ckpt")
    assert seen == [votes.count()]


def test_report_job_can_run_again_into_one_folder(spark, sf001, tmp_folder):
    first = sorted(map(tuple, run_posts_reports(spark, sf001, tmp_folder).collect()))
    assert sorted(map(tuple, run_posts_reports(spark, sf001, tmp_folder).collect())) == first
