"""Near copies by the Jaccard similarity of word n-grams, with a prefix-tree join.

A document is the set of its distinct word 5-grams, kept as 64-bit hashes in ascending
order, which is the same order everywhere. Documents with equal sets are one node of the
join. Finding the pairs with similarity 0.8 or more takes two steps:

1. Candidates. The keys of a set are runs of ``RUN`` neighbours among its lowest hashes,
   and one shared key puts two sets into the same candidate group, through whatever other
   sets hold it. Members that only one of two sets has break the order of their union into
   runs; with similarity 0.8 at most one member in five does, too few to leave no run of
   four in a union of 16 members or more. Smaller sets use runs of two. So no link of sets
   up to ``KEYS`` members is missed. Of larger sets only the lowest hashes, a random sample,
   give keys; one in a billion pairs with similarity 0.8 has no run there, and far fewer of
   closer ones. Documents that only quote the same passage rarely share a run.
2. The join. Inside each group, a prefix tree holds all sets. A set is compared with all
   others in one walk that shares the overlap counted so far between sets with a common
   beginning, and leaves a branch when the lengths below it rule out a link.

Groups above ``GROUP`` sets are joined in pairs of blocks, so a task never holds more than
two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.components import smallest_reachable
from forumlens.llm.frames import restored, set_aside, written
from forumlens.llm.hashing import BASES, Powers, PrefixHashes, mix

WORDS = 5
KEYS = 96
# Neighbours in a key, also for sets below SMALL members.
RUN, SMALL_RUN = 4, 2
SMALL = 16
GROUP = 4_000
PIECE = 1 << 20

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
STEPS = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def word_hashes(text: np.ndarray, powers: Powers) -> np.ndarray:
    """Hashes of the words of a text (bytes), A-Z in lower case; words end at white space."""
    found, at = [], 0
    while at < len(text):
        piece = text[at : at + PIECE]
        if at + len(piece) < len(text) and not SPACE[text[at + len(piece)]]:
            spaces = np.flatnonzero(SPACE[piece])
            if len(spaces):
                piece = piece[: spaces[-1] + 1]
            else:  # a word longer than a piece
                beyond = np.flatnonzero(SPACE[text[at:]])
                piece = text[at : at + beyond[0]] if len(beyond) else text[at:]
        edges = np.flatnonzero(np.diff(~SPACE[piece], prepend=False, append=False))
        found.append(mix(PrefixHashes(LOWER[piece], powers).of(edges[::2], edges[1::2]) + (edges[1::2] - edges[::2]).astype(np.uint64)))
        at += len(piece)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: np.ndarray, powers: Powers) -> np.ndarray:
    """Sorted hashes of the distinct word 5-grams; a shorter text is one n-gram."""
    words = word_hashes(text, powers)
    if not len(words):
        return words
    size = min(WORDS, len(words))
    grams = np.zeros(len(words) - size + 1, np.uint64)
    for step in range(size):
        grams += words[step : len(words) - size + 1 + step] * STEPS[step]
    return np.unique(mix(grams + np.uint64(size)))


def candidate_keys(own: np.ndarray) -> np.ndarray:
    """Keys of a sorted set; two sets with similarity 0.8 or more share one.

    Sets a little below ``SMALL`` have keys of both kinds, as either may match.
    """
    keys = [np.zeros(0, np.uint64)]
    for size, used in ((RUN, 5 * len(own) >= 4 * SMALL), (SMALL_RUN, len(own) < SMALL)):
        count = min(KEYS, len(own) - size + 1)
        if used and count > 0:
            keys.append(mix(sum(own[step : step + count] * STEPS[step] for step in range(size))))
    return np.concatenate(keys)


def bytes_of(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)


def profiles(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, low, high, keys)``: a digest of each set and its candidate keys."""

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers(BASES[0])
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch["text"]:
                own = shingles(bytes_of(text), powers)
                sizes.append(len(own))
                digests.append((int(mix(own).sum()), int(mix(own ^ STEPS[0]).sum())))
                keys.append(candidate_keys(own).view(np.int64))
            low, high = np.array(digests, dtype=np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys or [np.zeros(0, np.int64)])))
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(low), pa.array(high), keys]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "low", "high", "keys"])

    schema = "doc_id long, n_shingles long, low long, high long, keys array<long>"
    return docs.select("doc_id", "text").mapInArrow(profiled, schema)


def candidate_ties(sets: DataFrame) -> DataFrame:
    """``(a, b)``: sets tied to the smallest id that has one of their keys."""
    keyed = sets.select("node", F.explode("keys").alias("key"))
    first = keyed.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    ties = keyed.join(first.select("key", "first"), "key").where("node <> first")
    return ties.select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()


class PrefixTree:
    """Sets of small whole numbers, stored along their common beginnings.

    Sets are kept in lexicographic order, and each adds only the members after the ``depth``
    that it shares with an earlier set, its parent. The sets that branch off from what a set
    adds follow it, up to ``after``.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.sizes = [len(sets[i]) for i in self.order]
        self.depths, self.parents, self.branch_at, added = [], [], [], []
        self.begins = [0]
        self.after = [len(sets)] * len(sets)
        self.shortest, self.longest = self.sizes.copy(), self.sizes.copy()
        path: list[int] = []
        for at, own in enumerate(self.order):
            depth = 0
            if at:
                size = min(self.sizes[at - 1], self.sizes[at])
                differ = np.flatnonzero(sets[self.order[at - 1]][:size] != sets[own][:size])
                depth = int(differ[0]) if len(differ) else size
            while path and self.depths[path[-1]] >= depth:
                self.after[path.pop()] = at
            parent = path[-1] if path else -1
            self.depths.append(depth)
            self.parents.append(parent)
            self.branch_at.append(self.begins[parent] + depth - self.depths[parent] if path else 0)
            added.append(sets[own][depth:])
            self.begins.append(self.begins[-1] + len(added[-1]))
            path.append(at)
        for at in range(len(sets) - 1, 0, -1):
            if (parent := self.parents[at]) >= 0:
                self.shortest[parent] = min(self.shortest[parent], self.shortest[at])
                self.longest[parent] = max(self.longest[parent], self.longest[at])
        self.members = np.concatenate(added)

    def linked(self, own: np.ndarray, universe: int) -> list[int]:
        """Sets with a similarity of 0.8 or more to ``own``: 9 * shared >= 4 * (sum of sizes)."""
        has = np.zeros(universe, np.int64)
        has[own] = 1
        counted = np.append(0, np.cumsum(has[self.members]))
        begins = np.array(self.begins)
        before, gained = counted[begins[:-1]].tolist(), np.diff(counted[begins]).tolist()
        branch = counted[self.branch_at].tolist()
        size, found, at = len(own), [], 0
        overlap = [0] * len(gained)  # up to the depth where the set leaves its parent
        while at < len(gained):
            parent = self.parents[at]
            shared = overlap[at] = overlap[parent] + branch[at] - before[parent] if parent >= 0 else 0
            most = shared + min(size - shared, self.longest[at] - self.depths[at])
            if 9 * most < 4 * (size + self.shortest[at]):
                at = self.after[at]
                continue
            if 9 * (shared + gained[at]) >= 4 * (size + self.sizes[at]):
                found.append(self.order[at])
            at += 1
        return found


def spanning_links(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets that any chain of similarities connects.

    Sets outside the largest component are compared with all others until none is left, so
    links between it and them are found from their side.
    """
    members, flat = np.unique(np.concatenate(sets), return_inverse=True)
    common = np.bincount(flat)
    rank = np.empty(len(members), np.int64)
    rank[np.argsort(-common, kind="stable")] = np.arange(len(members))  # shared members first: long common beginnings
    ends = np.cumsum([len(s) for s in sets])
    ranked = [np.sort(rank[flat[end - len(s) : end]]) for s, end in zip(sets, ends)]
    tree = PrefixTree(ranked)
    component = np.arange(len(sets))
    compared = np.zeros(len(sets), bool)
    links = []
    while True:
        largest = np.bincount(component).argmax()
        outside = np.flatnonzero(~compared & (component != largest))
        if not len(outside):
            return links
        for i in outside[: max(1, len(outside) // 8)]:
            compared[i] = True
            for j in tree.linked(ranked[i], len(members)):
                if component[i] != component[j]:
                    component[component == component[i]] = component[j]
                    links.append((int(ids[i]), int(ids[j])))


def similar_pairs(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``(a, b)``: links between the documents of each candidate group, enough to connect them."""
    sizes = groups.groupBy("component").agg((1 + F.count("*") / GROUP).cast("int").alias("blocks"))
    placed = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    schema = "doc_id long, component long, block int, blocks int, grams binary"

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers(BASES[0])
        for batch in batches:
            grams = pa.array([shingles(bytes_of(t), powers).tobytes() for t in batch["text"]], pa.binary())
            columns = [batch[c] for c in ("doc_id", "component", "block", "blocks")]
            yield pa.RecordBatch.from_arrays([*columns, grams], ["doc_id", "component", "block", "blocks", "grams"])

    # grouped documents grow with the corpus, so they are never broadcast
    texts = docs.select("doc_id", "text").join(placed.hint("merge"), F.col("doc_id") == F.col("node"))
    sets = texts.select("doc_id", "component", "block", "blocks", "text").mapInArrow(sets_of, schema)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = sets.withColumn("other", other).select(
        "doc_id", "component", "grams", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")
    )

    def joined(group: pd.DataFrame) -> pd.DataFrame:
        group = group[group["grams"].str.len() > 0]
        sets = [np.frombuffer(g, np.uint64) for g in group["grams"]]
        links = spanning_links(group["doc_id"].to_numpy(), sets) if len(sets) > 1 else []
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return pairs.groupBy("component", "left", "right").applyInPandas(joined, "a long, b long")


def near_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links of similarity 0.8 or more lead
    to, itself included. A text without words has no n-grams and links with nothing. Rows
    that share a ``doc_id`` count as one document; rows without one link with nothing and
    have a null component.
    """
    rows = written(profiles(docs), "shingle-profiles")
    sets = rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("low", "high")
    sets = written(sets.agg(F.min(F.struct("doc_id", "keys")).alias("one")).select("low", "high", "one.*"), "shingle-sets")
    sets = sets.withColumnRenamed("doc_id", "node")
    groups = written(smallest_reachable(candidate_ties(sets)), "candidate-groups")
    links = similar_pairs(docs, groups)
    copies = rows.where("n_shingles > 0").join(sets.select("low", "high", "node"), ["low", "high"])
    copies = copies.select("doc_id", "node").where("doc_id <> node").toDF("a", "b")
    reached = smallest_reachable(links.unionByName(copies))
    return rows.join(reached, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def first_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    A document is known by its id and its text, so different texts with one id, or without
    one, are judged each by itself. Ids come before null. Of rows with equal id and text one
    stays. All columns are kept.
    """
    used = ("doc_id", "text")
    keyed = set_aside(docs, used).withColumn("key", F.xxhash64("doc_id", "text"))
    found = near_copies(keyed.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    ids = keyed.select("doc_id", "key").distinct()
    members = written(found.distinct().join(ids, "key"), "copies")
    by_id = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = members.groupBy("component_id").agg(F.count("*").alias("n"), F.min(by_id).alias("first")).where("n > 1")
    gone = members.join(first, "component_id").where("key <> first.key").select("key")
    one_row = Window.partitionBy("key").orderBy(F.xxhash64(F.lit(1), "text"))
    rest = keyed.join(gone, "key", "left_anti").withColumn("place", F.row_number().over(one_row)).where("place = 1")
    return restored(rest, docs.columns, used)
