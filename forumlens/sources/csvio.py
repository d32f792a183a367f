"""Raw tables as header CSV files, written and read back without changing any value.

Every raw value is text parsed from XML, which can never contain the character
U+0000, so a marker starting with it stands for null: nulls and empty strings stay
distinct. Values are quoted when needed with doubled quotes (RFC 4180), surrounding
spaces are kept, and files are read with multi-line records so line breaks inside
values survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_MARKER = "\u0000N"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_raw_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a raw table (with its ``sites`` column) as header CSV files."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_raw_csv` back with the same schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
