"""Tables behind the trend dashboard: per-day trends pivoted by site, long series,
slices and distinct-value counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.schemas import TREND_SITES


def daily_trend(posts: DataFrame, kind: int, sites: Sequence[str] = TREND_SITES) -> DataFrame:
    """Posts of one type per active day: one row per year, one column per listed site.

    A cell is the year's posts on that site divided by the number of distinct dates
    of that year with such a post; null when the site has none that year. Counting
    happens per ``(year, site, date)`` first, so the pivot works on a small table,
    and listing the sites avoids a separate job to discover pivot values.
    """
    daily = (
        posts.where((F.col("posttypeid") == F.lit(kind)) & F.col("sites").isin(list(sites)))
        .groupBy(
            F.year("creationdate").cast("int").alias("year"), "sites",
            F.to_date("creationdate").alias("day"),
        )
        .count()
    )
    per_year = daily.groupBy("year", "sites").agg(
        (F.sum("count") / F.count("*")).alias("per_day")
    )
    out = per_year.groupBy("year").pivot("sites", list(sites)).agg(F.first("per_day"))
    return out.select("year", *[F.col(s).cast("double").alias(s) for s in sites]).orderBy("year")


def daily_trend_sql(kind: int, sites: Sequence[str] = TREND_SITES) -> str:
    """Oracle SQL (DuckDB) for :func:`daily_trend` over de-duplicated posts ``p``."""
    cells = ",\n       ".join(
        f"max(per_day) FILTER (WHERE sites = '{s}') AS {s}" for s in sites
    )
    listed = ", ".join(f"'{s}'" for s in sites)
    return f"""
d AS (SELECT CAST(year(creationdate) AS INTEGER) AS year, sites,
             count(*)::DOUBLE / count(DISTINCT CAST(creationdate AS DATE)) AS per_day
      FROM p WHERE posttypeid = {kind} AND sites IN ({listed}) GROUP BY 1, 2)
SELECT year,
       {cells}
FROM d GROUP BY year ORDER BY year
"""


def measure_series(
    report: DataFrame, by: str, measures: Sequence[str], record_count: str = "Number of Records"
) -> DataFrame:
    """Sum chosen measures by a dimension and stack them as ``(by, measure, value)``.

    The number of report rows per ``by`` value is added as the measure
    ``record_count``.
    """
    sums = report.groupBy(by).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in measures],
        F.count("*").cast("bigint").alias(record_count),
    )
    cols = [*measures, record_count]
    return sums.unpivot([by], cols, "measure", "value").orderBy(by, "measure")


def slice_report(report: DataFrame, selection: Mapping[str, Sequence]) -> DataFrame:
    """Keep report rows whose columns take one of the selected values (exact match)."""
    cond = F.lit(True)
    for column, values in selection.items():
        cond = cond & F.col(column).isin(list(values))
    return report.where(cond)


def distinct_measure_counts(report: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``(measure, n_distinct)``: distinct non-null values of each measure column.

    One aggregate row holds every count, then it is stacked, so every measure gets a
    row even when the report is empty.
    """
    counts = report.agg(
        *[F.count_distinct(F.col(m)).cast("bigint").alias(m) for m in measures]
    )
    return counts.unpivot([], list(measures), "measure", "n_distinct")


def _latest_posts_sql() -> str:
    from forumlens.operators.posts import LATEST_POSTS_SQL

    return LATEST_POSTS_SQL


# Oracle SQL (DuckDB) for the dashboard tables over the raw ``posts`` table.
DAILY_QUESTION_TREND_SQL = f"WITH p AS ({_latest_posts_sql()}),\n" + daily_trend_sql(1)
DAILY_ANSWER_TREND_SQL = f"WITH p AS ({_latest_posts_sql()}),\n" + daily_trend_sql(2)

MEASURE_SERIES_SQL = f"""
WITH p AS ({_latest_posts_sql()}),
r AS (SELECT CAST(year(creationdate) AS INTEGER) AS year,
             count(*) FILTER (WHERE posttypeid = 1) AS q, count(*) FILTER (WHERE posttypeid = 2) AS a
      FROM p GROUP BY 1 HAVING q > 0 AND a > 0)
SELECT year, 'no_of_ques' AS measure, CAST(q AS BIGINT) AS value FROM r
UNION ALL SELECT year, 'no_of_ans', CAST(a AS BIGINT) FROM r
UNION ALL SELECT year, 'Number of Records', CAST(1 AS BIGINT) FROM r
"""

SLICE_REPORT_SQL = f"""
WITH p AS ({_latest_posts_sql()})
SELECT sites, CAST(count(*) FILTER (WHERE posttypeid = 2) AS BIGINT) AS ans,
       CAST(count(*) FILTER (WHERE posttypeid = 1) AS BIGINT) AS ques
FROM p WHERE sites IN ('alder', 'dune', 'kelp') GROUP BY sites HAVING ans > 0 AND ques > 0
"""

DISTINCT_MEASURE_COUNTS_SQL = (
    f"WITH p AS ({_latest_posts_sql()}),\n"
    + daily_trend_sql(1).replace("\nSELECT year,", ",\nt AS (SELECT year,", 1).replace(
        "ORDER BY year", ")", 1
    )
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{s}' AS measure, CAST(count(DISTINCT {s}) AS BIGINT) AS n_distinct FROM t"
        for s in TREND_SITES
    )
)
