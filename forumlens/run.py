"""Run one report or load job from the command line.

    python -m forumlens.run posts-reports /data/tables /data/reports/posts
    spark-submit --py-files forumlens.zip forumlens/run.py load-votes /data/tables /data/stores/votes

The job reads the tables folder and writes into the output folder.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from forumlens.plans import activity, comments, dumps, posts, refresh, tagging, text, users
from forumlens.schemas import ENTITIES
from forumlens.session import build_session
from forumlens.sources.reports import write_report

Job = Callable[[SparkSession, str, str], object]


def _report(query: Callable[[SparkSession, str], DataFrame]) -> Job:
    return lambda spark, tables, out: write_report(query(spark, tables), out)


def _per_entity(job: Callable[[SparkSession, str, str, str], DataFrame], name: str) -> Job:
    return lambda spark, tables, out: job(spark, tables, name, out)


def jobs() -> dict[str, Job]:
    """Job names with functions of ``(spark, tables, out)``."""
    names = [e.name for e in ENTITIES.values()]
    return {
        "posts-reports": posts.run_posts_reports,
        "votes-reports": activity.run_votes_reports,
        "users-reports": users.run_users_reports,
        "comments-reports": comments.run_comments_reports,
        "refresh": refresh.run_refresh,
        "common-terms": _report(text.common_terms_report),
        "predict-tags": _report(tagging.tag_predictor),
        **{f"parse-{n.lower()}": _per_entity(dumps.dump_to_raw, n) for n in names},
        **{f"load-{n.lower()}": _per_entity(dumps.load_store, n) for n in names},
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="forumlens.run", description="Run one report or load job.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables", help="folder that holds one Parquet table per entity")
    parser.add_argument("out", help="folder to write into")
    args = parser.parse_args(argv)
    jobs()[args.job](build_session(), args.tables, args.out)


if __name__ == "__main__":
    main()
