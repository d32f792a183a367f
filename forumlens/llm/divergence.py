"""How far the sources of each language differ in their use of words, in exact integers.

Every source gets a smoothed word distribution in parts of a thousand million, and two
distributions differ by the sum of ``(p - q)**2 / (p + q)`` over the words. Most words are
used a few times only, so a source has few different probabilities: for every source and
count, a bitmap holds the terms used that often. AND and a bit count then tell how many
terms two sources use ``a`` and ``b`` times, and the difference of the two probabilities is
worked out once for all of them. Bitmaps never hold unused terms; those follow from what
the stored ones leave over.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.frames import written

# A term needs this many documents of its language.
LEAST_DOCUMENTS = 10
SMOOTHING = 2
SCALE = 1_000_000_000
# Terms whose counts a task holds before it hands them on.
HELD_TERMS = 1 << 18

# Turns A-Z to lower case and all other ASCII characters but letters to spaces.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses and documents of each term by language and source, added up within a task.

    A language and source also get a row with a null term, so that none is lost.
    """
    uses, documents = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            found = documents[lang, source]
            columns = [
                pa.array([lang] * (len(terms) + 1), pa.string()),
                pa.array([source] * (len(terms) + 1), pa.string()),
                pa.array([None, *terms], pa.binary()).cast(pa.string()),
                pa.array([0, *terms.values()], pa.int64()),
                pa.array([0, *map(found.__getitem__, terms)], pa.int64()),
            ]
            yield pa.record_batch(columns, ["lang", "source", "term", "uses", "documents"])
        uses.clear()
        documents.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = text.encode().translate(WORD_BYTES).split()
            own = uses[lang, source]
            held -= len(own)
            own.update(words)
            held += len(own)
            documents[lang, source].update(set(words))
            if held > HELD_TERMS:
                yield from counted()
                held = 0
    yield from counted()


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, uses, documents)``; null languages, sources and texts read as ``''``."""
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(count_terms, "lang string, source string, term string, uses long, documents long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def probability(uses: Column, total: Column) -> Column:
    """Smoothed share of ``total`` (uses and smoothing of all terms), from 1 to ``SCALE`` + 1."""
    scaled = (uses + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE)
    return 1 + F.call_function("div", scaled, F.greatest(total, F.lit(1)).cast("decimal(20,0)"))


def difference(p: Column, q: Column) -> Column:
    """``(p - q)**2 / (p + q)`` without its fraction; the same both ways round."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def kept_terms(counts: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(lang, term, lang_uses, slice, bit)`` of the terms in ``least`` documents of a language.

    Terms of similar frequency share the 64 bits of a slice. A term that sources use more than
    four times on average has a slice of its own: its counts hardly ever agree.
    """
    sources = counts.groupBy("lang").agg(F.count_distinct("source").alias("sources"))
    number = F.monotonically_increasing_id()
    return (
        counts.where("term IS NOT NULL")
        .groupBy("lang", "term")
        .agg(F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= least)
        .join(sources, "lang")
        .repartitionByRange("lang", F.desc("lang_uses"), "term")
        .sortWithinPartitions("lang", F.desc("lang_uses"), "term")
        .withColumn("number", number)
        .withColumn("alone", F.col("lang_uses") > 4 * F.col("sources"))
        .select(
            "lang", "term", "lang_uses",
            F.when(F.col("alone"), -1 - F.col("number")).otherwise(F.shiftright("number", 6)).alias("slice"),
            F.when(F.col("alone"), 0).otherwise(F.col("number").bitwiseAND(F.lit(63))).cast("int").alias("bit"),
        )
    )


def source_totals(counts: DataFrame, terms: DataFrame, used: DataFrame) -> DataFrame:
    """``(lang, source, n_terms, total, lang_total, unused)``, a row for each source of a language.

    ``unused`` is the probability of a term that the source never uses.
    """
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_uses").alias("all_uses"))
    own = used.groupBy("lang", "source").agg(F.sum("uses").alias("own_uses"))
    smoothing = 2 * F.col("n_terms")
    return (
        counts.select("lang", "source").distinct()
        .join(langs, "lang", "left").join(own, ["lang", "source"], "left")
        .fillna(0, ["n_terms", "all_uses", "own_uses"])
        .select(
            "lang", "source", "n_terms", (F.col("own_uses") + smoothing).alias("total"),
            (F.col("all_uses") + smoothing).alias("lang_total"),
        )
        .withColumn("unused", probability(F.lit(0).cast("long"), F.col("total")))
    )


def count_bitmaps(used: DataFrame, totals: DataFrame) -> DataFrame:
    """``(lang, slice, source, uses, terms, p, unused)``: the terms of a slice that a source
    uses ``uses`` times, as bits."""
    return (
        used.groupBy("lang", "slice", "source", "uses")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("terms"))
        .join(totals.select("lang", "source", "total", "unused"), ["lang", "source"])
        .withColumn("p", probability(F.col("uses"), F.col("total")))
        .drop("total")
    )


def source_differences(bitmaps: DataFrame, totals: DataFrame) -> DataFrame:
    """``(lang, source, other, value)``: how far each two sources of a language differ.

    All terms start as unused by both. Terms of one source, whatever the other does with
    them, and terms of both are corrections to that.
    """
    a, b = bitmaps.alias("a"), bitmaps.alias("b")
    p, q, p0, q0 = F.col("a.p"), F.col("b.p"), F.col("a.unused"), F.col("b.unused")
    shared = F.bit_count(F.col("a.terms").bitwiseAND(F.col("b.terms")))
    both = (
        a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.slice") == F.col("b.slice"))
               & (F.col("a.source") < F.col("b.source")) & (F.col("a.terms").bitwiseAND(F.col("b.terms")) != 0))
        .select(
            "a.lang", "a.source", F.col("b.source").alias("other"),
            (shared * (difference(p, q) - difference(p, q0) - difference(p0, q) + difference(p0, q0))).alias("value"),
        )
    )
    levels = bitmaps.groupBy("lang", "source", "p", "unused").agg(F.sum(F.bit_count("terms")).alias("n"))
    others = totals.select("lang", F.col("source").alias("other"), F.col("unused").alias("other_unused"), "n_terms")
    first, second = F.least("source", "other").alias("source"), F.greatest("source", "other").alias("other")
    one = levels.join(others, "lang").where("source <> other").select(
        "lang", first, second,
        (F.col("n") * (difference(F.col("p"), F.col("other_unused")) - difference(F.col("unused"), F.col("other_unused"))))
        .alias("value"),
    )
    neither = totals.drop("n_terms").join(others, "lang").where("source < other").select(
        "lang", "source", "other", (F.col("n_terms") * difference(F.col("unused"), F.col("other_unused"))).alias("value")
    )
    pairs = both.unionByName(one).unionByName(neither).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    return pairs.unionByName(pairs.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))


def telling_terms(used: DataFrame, totals: DataFrame) -> DataFrame:
    """``(lang, source, term, value)`` of terms that a source uses more than its language does."""
    p, q = probability(F.col("uses"), F.col("total")), probability(F.col("lang_uses"), F.col("lang_total"))
    return (
        used.join(totals, ["lang", "source"])
        .select("lang", "source", "term", p.alias("p"), q.alias("q"))
        .where("p > q")
        .select("lang", "source", "term", difference(F.col("p"), F.col("q")).alias("value"))
    )


def audit_sources(docs: DataFrame, most_terms: int = 10, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` over all rows of ``docs``.

    Part ``pair`` ranks the other sources of the language, part ``term`` the up to
    ``most_terms`` terms that tell the source from its language; most different first,
    ties by ``item``. Repeated rows count again. Without terms all pairs differ by 0; a
    language's only source has no pairs, and an empty table gives no rows. Other columns
    of ``docs`` are not read.
    """
    counts = written(term_counts(docs), "term-counts")
    terms = written(kept_terms(counts, least), "kept-terms")
    used = written(counts.drop("documents").join(terms, ["lang", "term"]), "used-terms")
    totals = written(source_totals(counts, terms, used), "source-totals")
    bitmaps = written(count_bitmaps(used, totals), "count-bitmaps")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")

    def ranked(values: DataFrame, part: str, item: str) -> DataFrame:
        return values.withColumnRenamed(item, "item").select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)

    pairs = ranked(source_differences(bitmaps, totals), "pair", "other")
    return pairs.unionByName(ranked(telling_terms(used, totals), "term", "term").where(F.col("rank") <= most_terms))
