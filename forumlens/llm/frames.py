"""Cutting long jobs into steps that survive lost executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.session import checkpoint_root, new_run_folder


def checkpointed(df: DataFrame) -> DataFrame:
    """A small table kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """A table written as Parquet to a new folder below the shared checkpoint folder, and read back."""
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def set_aside(df: DataFrame, used: Sequence[str]) -> DataFrame:
    """The ``used`` columns, and all others inside one column ``set_aside``.

    What is then added to the table can't clash with them. :func:`restored` brings them back.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*[c for c in df.columns if c in used], F.struct(*others, F.lit(0)).alias("set_aside"))


def restored(df: DataFrame, columns: Sequence[str], used: Sequence[str]) -> DataFrame:
    """The ``columns`` of a table that went through :func:`set_aside` with ``used``, in their order."""
    return df.select(*[F.col(c) if c in used else F.col("set_aside").getField(c).alias(c) for c in columns])
