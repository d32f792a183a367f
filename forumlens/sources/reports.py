"""Writing reports and intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_report(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> str:
    """Write a report as CSV (with a header by default), replacing an earlier report there."""
    (
        df.write.mode(mode)
        .option("header", str(header).lower())
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and return a DataFrame reading it back.

    Used for intermediate tables that several later steps read: they are computed
    once, survive the loss of executors, and cut the lineage of what follows.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV report written by :func:`write_report` back with its schema."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
