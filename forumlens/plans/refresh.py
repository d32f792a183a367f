"""One job from a new dump batch to fresh reports: load all tables, then run every report job."""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.plans import activity, comments, posts, users
from forumlens.schemas import ENTITIES, Entity, table_name
from forumlens.session import new_run_folder
from forumlens.sources import dumps
from forumlens.sources.conform import conform
from forumlens.sources.reports import materialize, write_report
from forumlens.sources.store import merge_by_key
from forumlens.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

SIDE_TABLES = ("location_rules", "country_codes", "lexicon")
# Reports by name: where the jobs write them, and the column that names a row; None where rows
# are only counted.
REPORTS = {
    "qa_per_year": ("posts/qa_per_year", "year"),
    "qa_per_site": ("posts/qa_per_site", "sites"),
    "avg_resp_time_days": ("posts/avg_resp_time_days", "sites"),
    "avg_acc_ans_words": ("posts/avg_acc_ans_words", "sites"),
    "avg_num_of_ans_per_site": ("posts/avg_num_of_ans_per_site", "sites"),
    "user_base": ("users/user_base", "country"),
    "reputation_base": ("users/reputation_base", "country"),
    "highest_reputation": ("users/highest_reputation", None),
    "top100_rep": ("users/top100_rep", "country"),
    "downvote_per_site": ("votes/votes_per_site", "sites"),
    "up_down_per_post": ("votes/votes_per_post", None),
    "comment_score_per_site": ("comments/avg_score_per_site", "sites"),
    "sentiment_per_site": ("comments/sentiment_per_site", "sites"),
}
# Columns that hold text beside a row's name.
TEXT_COLUMNS = ("countrycode",)


def load_all(spark: SparkSession, root: str, out_dir: str) -> str:
    """Merge the dump batch into all eight tables under ``root`` and return the folder of the results.

    The tables go to a new folder below ``out_dir``, so a failed load leaves nothing half
    replaced. Batch rows with a null key are rejected and counted.
    """
    folder, lines = f"{out_dir}/tables-{uuid.uuid4().hex[:12]}", read_table(spark, root, "dump_lines")
    work = new_run_folder(spark, "refresh")

    def load(e: Entity) -> None:
        name, columns = table_name(e.name), e.typed_schema().names
        raw, _ = dumps.parse_dump_lines(lines, e.name)
        batch = materialize(conform(raw, e.name), f"{work}/{name}")
        complete = batch.dropna(subset=list(e.key))
        merge_by_key(read_table(spark, root, name).select(*columns), complete, e.key).write.parquet(table_path(folder, name))
        loaded = complete.count()
        log.info("%s: %d rows loaded, %d with a null key rejected", name, loaded, batch.count() - loaded)

    # A table's last tasks leave machines idle, so the tables are loaded side by side.
    with ThreadPoolExecutor(len(ENTITIES)) as pool:
        list(pool.map(load, ENTITIES.values()))
    for name in SIDE_TABLES:
        read_table(spark, root, name).write.parquet(table_path(folder, name))
    return folder


def report_values(report: DataFrame, name: str, key: str | None) -> DataFrame:
    """``(name, item, measure, value)``: a report's number of rows, and every number in it by row and column."""
    size = report.agg(F.count("*").cast("double").alias("value")).select(
        F.lit(name).alias("name"), F.lit("").alias("item"), F.lit("n_rows").alias("measure"), "value"
    )
    measures = [c for c in report.columns if c != key and c not in TEXT_COLUMNS]
    if key is None or not measures:
        return size
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures]))
    return size.unionByName(report.select(F.lit(name).alias("name"), F.col(key).cast("string").alias("item"), each))


def run_refresh(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Load the batch into all tables, write all reports below ``out_dir``, and return what they say.

    All loads finish before the first report. Reports replace those of an earlier run; the
    tables under ``root`` stay as they are.
    """
    tables, reports = load_all(spark, root, out_dir), f"{out_dir}/reports"

    def report_comments(spark: SparkSession, tables: str, folder: str) -> None:
        write_report(comments.run_comments_reports(spark, tables, folder), f"{folder}/sentiment_per_site")

    jobs = {"posts": posts.run_posts_reports, "users": users.run_users_reports,
            "votes": activity.run_votes_reports, "comments": report_comments}
    with ThreadPoolExecutor(len(jobs)) as pool:
        list(pool.map(lambda name: jobs[name](spark, tables, f"{reports}/{name}"), jobs))
    read = spark.read.option("header", "true").option("escape", '"')
    values = [report_values(read_table(spark, tables, table_name(e)), table_name(e), None) for e in ENTITIES]
    values += [report_values(read.csv(f"{reports}/{path}"), name, key) for name, (path, key) in REPORTS.items()]
    return reduce(DataFrame.unionByName, values)


def refresh_from_dump(spark: SparkSession, root: str) -> DataFrame:
    """Load the dump batch into all tables and rerun every report; return the reports' numbers."""
    return run_refresh(spark, root, new_run_folder(spark, "refresh_from_dump"))
