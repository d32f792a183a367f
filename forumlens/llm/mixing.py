"""Mixing sources to target weights with a hypergeometric splitting tree.

The documents of a source are dealt by hash into blocks. A source's target says how many
words the mix takes from it: every block as often as the target holds the whole source,
and for the rest a random set of blocks whose words add up to what is missing. The draws
of all sources are then split between the output shards: the number that each half of the
shards gets from each source follows the multivariate hypergeometric distribution, and so
on down to single shards. Every shard thus holds an exact random share of the mix, and
rows only need a random order inside their shard.

Only block totals are gathered, at most ``BLOCKS`` a source; documents never meet in one
task.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.frames import checkpointed, restored, set_aside

BLOCKS = 4096
MOST_REPEATS = 3
WEIGHTS = (5.0, 2.0, 1.0)


def count_words(text: Column) -> Column:
    """Runs of anything but white space (space and 0x09 to 0x0D); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def share_out(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Targets that share ``sum(sizes)`` by weight, none above ``most`` times its size.

    What a source cannot take is shared by weight among those below their limit.
    """
    targets = [0.0] * len(sizes)
    open_sources = set(range(len(sizes)))
    left = float(sum(sizes))
    while open_sources:
        weight = sum(weights[i] for i in open_sources)
        over = {i for i in open_sources if left * weights[i] / weight > most * sizes[i]} if weight else set()
        if not over:
            for i in open_sources:
                targets[i] = left * weights[i] / weight if weight else 0.0
            break
        for i in over:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in over)
        open_sources -= over
    return targets


def draw_blocks(words: np.ndarray, target: float, seed: int) -> np.ndarray:
    """How often each block is taken, so that the words taken come near ``target``.

    A random order decides which blocks fill the part below one whole pass; a block that
    would overshoot is passed over for a later, smaller one.
    """
    total = int(words.sum())
    if not total:
        return np.zeros(len(words), dtype=np.int64)
    passes = min(int(target // total), MOST_REPEATS)
    times = np.full(len(words), passes, dtype=np.int64)
    missing = target - passes * total
    if passes == MOST_REPEATS:
        return times
    order = np.random.default_rng(seed).permutation(len(words))
    for i in order:
        if words[i] <= missing:
            times[i] += 1
            missing -= words[i]
    spare = [i for i in order if times[i] == passes]
    if spare:  # one more block if that comes nearer
        i = min(spare, key=lambda i: words[i])
        times[i] += words[i] - missing < missing
    return times


def split_draws(draws: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Divide each source's draws between shards of equal size: an array (source, shard)."""
    rng = np.random.default_rng(seed)
    shares = np.zeros((len(draws), shards), dtype=np.int64)
    open_nodes = [(0, shards, draws)]
    while open_nodes:
        first, last, here = open_nodes.pop()
        if last - first == 1:
            shares[:, first] = here
            continue
        middle = (first + last) // 2
        size = int(here.sum()) * (middle - first) // (last - first)
        left = rng.multivariate_hypergeometric(here, size, method="marginals") if here.sum() else here
        open_nodes += [(first, middle, left), (middle, last, here - left)]
    return shares


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``(source, source_size, target)``, a row for each source.

    ``sizes`` has the columns ``source`` and ``size``. Sources take the weights in turn, in
    code point order with null last. This gathers one row a source on the driver.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    ordered = sorted(totals, key=lambda r: (r.source is None, (r.source or "").encode()))
    targets = share_out([r.source_size for r in ordered], [w for _, w in zip(ordered, cycle(weights))])
    rows = [(r.source, r.source_size, t) for r, t in zip(ordered, targets)]
    return sizes.sparkSession.createDataFrame(rows, "source string, source_size long, target double")


def draw_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int = 64, seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``mix_shards`` to every document.

    ``mix_shards`` lists the output shards that hold the document, one entry for each time
    that the mix takes it; it is empty for a document that is left out. Equal input and
    ``seed`` give equal draws. Rows that repeat a ``doc_id`` are drawn together. A source
    without words has target 0. Existing columns of these names are replaced.
    """
    added = ("size", "source_size", "target", "mix_shards", "mix_block")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    sized = docs.select(
        *kept,
        count_words(F.col("text")).alias("size"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int").alias("mix_block"),
    )
    blocks = sized.groupBy("source", "mix_block").agg(F.sum("size").alias("size")).transform(checkpointed)
    targets = source_targets(blocks, weights)

    def drawn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("mix_block")
        times = draw_blocks(group["size"].to_numpy(), group["target"].iloc[0], seed)
        return group[["source", "source_size", "target", "mix_block"]].assign(times=times)

    draws = (
        blocks.join(F.broadcast(targets), blocks["source"].eqNullSafe(targets["source"]))
        .select(blocks["source"], "source_size", "target", "mix_block", "size")
        .groupBy("source")
        .applyInPandas(drawn, "source string, source_size long, target double, mix_block int, times int")
        .transform(checkpointed)
    )
    # the shares of each source, as running totals over the shards
    totals = draws.groupBy("source").agg(F.sum("times").alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()
    shares = split_draws(np.array([r.n for r in totals], dtype=np.int64), shards, seed).cumsum(axis=1)
    ends = draws.sparkSession.createDataFrame(
        [(r.source, s.tolist()) for r, s in zip(totals, shares)], "source string, ends array<long>"
    )
    in_turn = Window.partitionBy("source").orderBy(F.xxhash64("mix_block", "pass", F.lit(seed)), "mix_block", "pass")
    placed = (
        draws.where("times > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(1), "times")))
        .withColumn("place", F.row_number().over(in_turn))
        .alias("d")
        .join(F.broadcast(ends).alias("e"), F.expr("d.source <=> e.source"))
        .selectExpr("d.source", "d.mix_block", "size(filter(ends, x -> x < place)) AS shard")
        .groupBy("source", "mix_block")
        .agg(F.sort_array(F.collect_list("shard")).alias("mix_shards"))
    )
    plan = draws.alias("d").join(placed.alias("p"), F.expr("d.source <=> p.source AND d.mix_block = p.mix_block"), "left")
    plan = plan.selectExpr(
        "d.source AS plan_source", "d.mix_block AS plan_block", "source_size", "target",
        "coalesce(mix_shards, array()) AS mix_shards",
    )
    same = F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("mix_block") == F.col("plan_block"))
    return sized.join(plan, same).drop("plan_source", "plan_block", "mix_block")


def mixed_documents(drawn: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: a row for each time that a document is taken, shuffled inside ``shard``.

    Takes the result of :func:`draw_mix`; write it with ``partitionBy("shard")`` to get one
    folder a shard.
    """
    taken = drawn.select("*", F.posexplode("mix_shards").alias("copy", "shard")).drop("mix_shards")
    return taken.repartition("shard", F.pmod(F.xxhash64("doc_id"), F.lit(64))).sortWithinPartitions(
        "shard", F.xxhash64("doc_id", "copy", F.lit(seed))
    )


def mix_of(docs: DataFrame) -> DataFrame:
    """The mix with the columns of ``docs``: shard after shard, each in random order."""
    used = ("doc_id", "text", "source")
    return restored(mixed_documents(draw_mix(set_aside(docs, used))), docs.columns, used)


def words_taken(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, shards)``: the words that the mix takes of each
    document, and the output shards that hold it, one for each time that it is taken."""
    return draw_mix(docs.select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("mix_shards")).alias("taken"),
        F.col("mix_shards").alias("shards"),
    )
