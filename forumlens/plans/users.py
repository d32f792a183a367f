"""Entry points for the country reports and the users report job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import geo as G
from forumlens.session import new_run_folder
from forumlens.sources.reports import materialize, write_report
from forumlens.sources.tables import read_table

log = logging.getLogger(__name__)


def _located(spark: SparkSession, root: str, mode: str = "word") -> DataFrame:
    return G.resolve_country(read_table(spark, root, "users"), read_table(spark, root, "location_rules"), mode)


def resolve_country(spark: SparkSession, root: str) -> DataFrame:
    """Each user account with its country from whole-word location rules."""
    return _located(spark, root, "word")


def resolve_country_substring(spark: SparkSession, root: str) -> DataFrame:
    """Each user account with its country from first-match substring rules."""
    return _located(spark, root, "substring")


def users_per_country(spark: SparkSession, root: str) -> DataFrame:
    """User accounts per coded country."""
    return G.users_per_country(_located(spark, root), read_table(spark, root, "country_codes"))


def reputation_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Total reputation per coded country."""
    return G.reputation_per_country(_located(spark, root), read_table(spark, root, "country_codes"))


def top_user_per_country(spark: SparkSession, root: str) -> DataFrame:
    """The highest-reputation user or users of each resolved country."""
    return G.top_user_per_country(_located(spark, root))


def top100_reputation(spark: SparkSession, root: str) -> DataFrame:
    """Mean reputation of each country's 100 highest-ranked users, ties included."""
    return G.top_n_reputation(_located(spark, root), read_table(spark, root, "country_codes"), 100)


def run_users_reports(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The users report job.

    Resolves locations once (written once and shared by all
    reports), writes ``user_base``, ``reputation_base``, ``highest_reputation`` and
    ``top100_rep`` as header CSV, writes ``rules_without_code`` listing rules whose
    country has no code (their users could never be reported), and returns the
    users per country.
    """
    rules = read_table(spark, root, "location_rules")
    codes = read_table(spark, root, "country_codes")
    missing = G.rules_without_code(rules, codes)
    write_report(missing, f"{out_dir}/rules_without_code")
    for row in spark.read.option("header", "true").csv(f"{out_dir}/rules_without_code").collect():
        log.warning("location rule %s maps to %r, which has no country code", row.pattern, row.country)
    located = materialize(
        G.resolve_country(read_table(spark, root, "users"), rules), new_run_folder(spark, "located_users")
    )
    per_country = G.users_per_country(located, codes)
    write_report(per_country, f"{out_dir}/user_base")
    write_report(G.reputation_per_country(located, codes), f"{out_dir}/reputation_base")
    write_report(G.top_user_per_country(located), f"{out_dir}/highest_reputation")
    write_report(G.top_n_reputation(located, codes, 100), f"{out_dir}/top100_rep")
    return per_country


def users_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run the users report job into a fresh run folder; return users per country."""
    return run_users_reports(spark, root, new_run_folder(spark, "users_reports"))
