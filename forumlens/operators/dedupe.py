"""Reducing repeated rows to one row per key.

Two kinds of repeats occur in the stored tables:

* exact copies (users, comments, votes, badges, ...): any copy is the row, so a
  ``distinct`` over just the columns a query needs is enough. It runs as a hash
  aggregate with map-side combining and shuffles only those columns;
* posts, whose key may repeat with a later state: the row kept is the greatest one,
  comparing the non-key columns in table order with nulls lowest and strings by
  code point (Spark's struct ordering).

For the greatest row only a prefix of the columns matters when a query needs only
some of them: the lexicographic maximum of full rows starts with the maximum of
their prefixes. So :func:`greatest_per_key` compares just the columns up to the last
one needed. Where that prefix holds a text column nobody asked for (a post's body comes
before its title), only keys that really repeat are compared in full; all other rows
travel with the needed columns alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SITE_KEY = ("sites", "id")

# 64-bit words of the filter that marks repeated keys: at most this many rows are
# broadcast (about 50 MB), whatever the size of the table.
FILTER_WORDS = 1 << 20


def greatest_per_key(
    df: DataFrame, key: Sequence[str] = SITE_KEY, needed: Iterable[str] | None = None
) -> DataFrame:
    """One row per ``key``: the greatest row by the other columns in table order.

    ``needed`` names the columns the caller uses (all columns when ``None``); others
    that had to be compared may follow them in the result.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key]
    if needed is not None:
        wanted = [c for c in needed if c not in key]
        missing = [c for c in wanted if c not in others]
        if missing:
            raise ValueError(f"columns not in table: {missing}")
        last = max((others.index(c) for c in wanted), default=-1)
        others = others[: last + 1]
        if any(df.schema[c].dataType == StringType() for c in others if c not in wanted):
            return _greatest_of_repeated(df, key, others, list(dict.fromkeys(wanted)))
    if not others:
        return df.select(*key).distinct()
    return (
        df.groupBy(*key)
        .agg(F.max(F.struct(*others)).alias("_greatest"))
        .select(*key, "_greatest.*")
    )


def _greatest_of_repeated(df: DataFrame, key: list[str], compared: list[str], wanted: list[str]) -> DataFrame:
    """The ``wanted`` columns of the greatest row per key, comparing ``compared`` columns
    only where a key repeats.

    Repeated keys, found from the keys alone, set bits in a table of ``FILTER_WORDS``
    words. That table is broadcast and lets through every row of a repeated key, with a
    few others that share a bit by chance; those turn out to be single and are dropped,
    as the first part already holds them.
    """
    single = (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_rows"), F.first(F.struct(*wanted)).alias("_only"))
        .where(F.col("_rows") == 1)
        .select(*key, "_only.*")
    )
    slot = F.xxhash64(*key)
    word = F.pmod(F.shiftrightunsigned(slot, 6), F.lit(FILTER_WORDS)).alias("_word")
    bit = slot.bitwiseAND(F.lit(63)).cast("int").alias("_bit")
    marks = (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
        .select(word, bit)
        .groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    )
    repeated = (
        df.select(*key, *compared, word, bit)
        .join(F.broadcast(marks), "_word")
        .where(F.getbit("_marks", F.col("_bit")) == 1)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_rows"), F.max(F.struct(*compared)).alias("_greatest"))
        .where(F.col("_rows") > 1)
        .select(*key, *[F.col("_greatest")[c].alias(c) for c in wanted])
    )
    return single.unionByName(repeated)
