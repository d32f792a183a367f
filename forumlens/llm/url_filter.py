"""URL filter: host and path rules, and character language models for all other URLs.

Rules judge the URLs that they fit. Those URLs also teach two variable-order Markov models,
one of allowed and one of blocked URLs: the chance of a character after the ``ORDER``
characters before it, smoothed with the chance after one character less, and so on. A URL
that no rule fits is judged by the mean over its characters of the log-likelihood ratio of
the two models. The border is set on labelled URLs that the models have not seen.

Everything is DataFrame work. The models are tables that grow with the URLs. Character
sequences that make up more than one in ``COMMON`` of all places are joined by broadcast
(there can be no more than ``COMMON`` of them), so that no frequent one, such as ``http``,
fills a shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.frames import written

ORDER = 4
SMOOTHING = 2.0
ALPHABET = 128
COMMON = 20_000
BIN = 0.01
WIDEST = 10.0
START, END = "\x02", "\x03"

# (verdict, host, path): holds for the host and its subdomains, where the path begins so.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def grams(urls: DataFrame) -> DataFrame:
    """A row for each character of ``url`` and its end: the character after those before it.

    The URL is split into characters once; reading each place of a long text by its number
    would start from the beginning every time.
    """
    others = [c for c in urls.columns if c != "url"]
    characters = F.split(F.concat(F.lit(START * ORDER), F.col("url"), F.lit(END)), "")
    places = F.sequence(F.lit(0), F.size("characters") - ORDER - 1)
    gram = F.transform(places, lambda i: F.concat(*[F.get("characters", i + k) for k in range(ORDER + 1)]))
    return urls.select(*others, characters.alias("characters")).select(*others, F.explode(gram).alias("gram"))


def log_ratios(counts: DataFrame) -> DataFrame:
    """``(gram, n, ratio)``: log of the chance in allowed over that in blocked URLs.

    ``counts`` has a row for each sequence that occurs, with its number of places in all
    URLs (``n``), allowed ones (``allowed``) and blocked ones (``blocked``).
    """
    sides = ("allowed", "blocked")
    chances = None
    for order in range(ORDER + 1):
        shorter = F.col("gram").substr(ORDER + 1 - order, order + 1)
        level = counts.groupBy(shorter.alias("gram")).agg(*[F.sum(s).alias(s) for s in ("n", *sides)])
        context = Window.partitionBy(F.substring("gram", 1, order)) if order else None
        if context is None:
            totals = counts.agg(*[F.sum(s).alias(f"{s}_all") for s in sides])
            level = level.join(F.broadcast(totals), F.lit(True)).fillna(0)
            below = {s: F.lit(1 / ALPHABET) for s in sides}
        else:
            level = level.select("*", *[F.sum(s).over(context).alias(f"{s}_all") for s in sides])
            level = level.withColumn("end", F.col("gram").substr(2, order)).join(chances, "end")
            below = {s: F.col(f"{s}_below") for s in sides}
        chance = {s: (F.col(s) + SMOOTHING * below[s]) / (F.col(f"{s}_all") + SMOOTHING) for s in sides}
        if order == ORDER:
            return level.select("gram", "n", (F.log(chance["allowed"]) - F.log(chance["blocked"])).alias("ratio"))
        chances = level.select(F.col("gram").alias("end"), *[chance[s].alias(f"{s}_below") for s in sides])


def url_scores(judged: DataFrame) -> DataFrame:
    """``(url, score, learnt, verdict)`` of distinct URLs; ``verdict`` is null where no rule fits.

    Rows with ``learnt`` true taught the models. The score is the mean log-likelihood
    ratio of a URL's characters.
    """
    is_learnt = F.col("verdict").isNotNull() & (F.pmod(F.xxhash64("url"), F.lit(5)) != 0)
    urls = judged.select("url", "verdict").where("url IS NOT NULL").distinct().withColumn("learnt", is_learnt)
    side = {s: (F.col("learnt") & (F.col("verdict") == v)).cast("long") for s, v in (("allowed", "allow"), ("blocked", "block"))}
    counts = (
        grams(urls.select("url", *[F.coalesce(x, F.lit(0)).alias(s) for s, x in side.items()]))
        .groupBy("gram")
        .agg(F.count("*").alias("n"), F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    )
    model = written(log_ratios(written(counts, "url-grams")), "url-model")
    places = model.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") > places / COMMON
    # two seeds: one 64-bit hash could join URLs of a very large crawl
    keys = [F.xxhash64("url").alias("key"), F.xxhash64(F.lit(1), "url").alias("key2")]
    found = grams(urls.select(*keys, "url")).join(
        F.broadcast(model.where(common).select("gram", F.col("ratio").alias("known"))), "gram", "left"
    )
    rare = found.where("known IS NULL").join(model.where(~common).select("gram", "ratio"), "gram")
    sums = (
        found.where("known IS NOT NULL").select("key", "key2", F.col("known").alias("ratio"))
        .unionByName(rare.select("key", "key2", "ratio"))
        .groupBy("key", "key2")
        .agg(F.avg("ratio").alias("score"))
    )
    return urls.select("*", *keys).join(sums, ["key", "key2"]).drop("key", "key2")


def calibrated_border(scores: DataFrame) -> float:
    """The score from which URLs are allowed: the one with the fewest errors, each side
    weighed alike, on labelled URLs that taught nothing. 0 without such URLs of both kinds.
    Between two scores it lies in the middle, as new URLs score less clearly than labelled ones.

    Counts scores in bins, of which there is a fixed number.
    """
    clipped = F.greatest(F.least("score", F.lit(WIDEST)), F.lit(-WIDEST))
    bins = (
        scores.where("verdict IS NOT NULL AND NOT learnt")
        .groupBy(F.floor(clipped / BIN).alias("bin"), "verdict")
        .count()
        .collect()
    )
    total = {v: sum(r["count"] for r in bins if r.verdict == v) for v in ("allow", "block")}
    if not all(total.values()):
        return 0.0
    places = sorted({r.bin for r in bins})
    errors = []
    for below, above in zip([places[0] - 1, *places], [*places, places[-1] + 1]):
        lost = sum(r["count"] for r in bins if r.verdict == "allow" and r.bin < above) / total["allow"]
        passed = sum(r["count"] for r in bins if r.verdict == "block" and r.bin >= above) / total["block"]
        border = (below + 1 + above) / 2
        errors.append((lost + passed, abs(border), border))
    return min(errors)[2] * BIN


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every page's ``url``.

    The longest fitting rule decides; without one, ``rule`` is null and the models decide.
    A null or empty URL has an empty host and path and a score of 0. Repeated rows stay.
    """
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.select("page_id", "url", "host", "path", "found.rule", "found.verdict")
    scores = written(url_scores(judged), "url-scores")
    border = calibrated_border(scores)
    scored = judged.join(scores.where("verdict IS NULL").select("url", "score"), "url", "left")
    by_model = F.when(F.coalesce("score", F.lit(0.0)) >= border, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")
