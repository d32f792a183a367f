"""Comparing a Spark result with DuckDB running the SQL that states what a query returns."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "posts", "users", "comments", "votes", "badges", "tags", "postlinks", "posthistory",
    "dump_lines", "country_codes", "location_rules", "lexicon",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def assert_same(df, con, sql, ordered=False):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs oracle {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"spark {g} != oracle {w}"
