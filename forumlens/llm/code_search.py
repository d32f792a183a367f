"""Approximate nearest neighbours with multi-index hashing.

A rotation learnt on a sample turns each vector into a binary code of up to 64 bits, such
that near vectors differ in few bits. Codes are cut into bytes, and each byte is indexed.
If two codes differ in at most ``r`` of their bits, then some byte differs in at most
``r // bytes`` bits, so looking up the close values of every byte finds all codes within
the radius. These are then ranked by the true distance of the vectors. The radius is the
one that covers nearly all true neighbours in the sample; where it holds too few codes, it
is widened.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.frames import written
from forumlens.llm.vectors import (
    CELL, FOUND, best, blocks_of, for_each_block, for_each_length, matrix, ranked, sampled, usable, without_copies,
)

BITS = 64
ROTATIONS = 30
COVERED = 0.99
VALUES = np.arange(256, dtype=np.uint8)


@dataclass(frozen=True)
class Coder:
    """Turns vectors into rows of code bytes: signs after centring and rotating."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def bits_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)


def fit_coder(sample: np.ndarray, k: int) -> Coder:
    """Learn the rotation that loses least when only signs are kept, and the search radius."""
    centre = sample.mean(0)
    centred = sample - centre
    bits = min(BITS, sample.shape[1])
    axes = np.linalg.svd(centred.T @ centred)[0][:, :bits]
    projected = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(bits, bits)))[0]
    for _ in range(ROTATIONS):
        left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    coder = Coder(centre, axes @ turn)
    codes, squares = coder.codes(sample), (sample**2).sum(1)
    some = slice(0, 256)
    nearest = np.argsort(squares - 2 * sample[some] @ sample.T, axis=1)[:, 1 : k + 1]
    apart = bits_apart(codes[some][:, None], codes[nearest])
    return Coder(centre, coder.rotation, int(np.quantile(apart, COVERED, method="higher")) if apart.size else 0)


class MultiIndex:
    """A look-up table for each byte of the codes of one cell."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.begins = np.array([np.searchsorted(np.sort(column), np.arange(257)) for column in codes.T])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes that differ from ``code`` in at most ``radius`` bits."""
        maybe = np.zeros(len(self.codes), bool)
        for byte, value in enumerate(code):
            begins = self.begins[byte]
            for close in VALUES[np.bitwise_count(VALUES ^ value) <= radius // len(code)]:
                maybe[self.order[begins[close] : begins[int(close) + 1], byte]] = True
        places = np.flatnonzero(maybe)
        return places[bits_apart(self.codes[places], code) <= radius]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found; score is the Euclidean distance.

    Both tables have the columns ``vec_id`` and ``vector``. Candidates are the vectors as long
    as the query, but for its own id; ties go to lower ids; each query gets ``k`` rows, or all
    candidates if there are fewer.
    """
    return for_each_length(nearest_of_one_length, vectors, queries, k)


def nearest_of_one_length(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    distinct = written(without_copies(vectors, k), "distinct-vectors")
    sample = sampled(distinct)
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    coder = fit_coder(sample, k)
    cells = 1 + distinct.count() // CELL
    index = distinct.withColumn("cell", F.pmod(F.xxhash64("vector"), F.lit(cells)).cast("int"))
    asked, blocks = blocks_of(queries)
    asked = asked.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))

    def search(cell: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(cell) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        stored, own = matrix(cell["vector"]), matrix(block["vector"])
        index = MultiIndex(coder.codes(stored))
        found = []
        for i, (query, code) in enumerate(zip(own, coder.codes(own))):
            radius = coder.radius
            places = index.within(code, radius)
            while len(places) < min(k + 1, len(stored)):
                radius += code.size
                places = index.within(code, radius)
            distance = np.sqrt(((stored[places] - query) ** 2).sum(1))
            near = distance <= np.partition(distance, min(k, len(distance) - 1))[min(k, len(distance) - 1)]
            found.append((np.full(near.sum(), i), places[near], -distance[near]))
        return ranked(block["query_id"].to_numpy(), cell["ids"].tolist(), *map(np.concatenate, zip(*found)), k)

    place = ["cell", "block"]
    results = for_each_block(index, blocks).groupBy(place).cogroup(asked.groupBy(place)).applyInPandas(search, FOUND)
    return best(results, k).withColumn("score", -F.col("score"))


def nearest_embeddings(embeddings: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for every row whose id is divisible by 100.

    Vectors that are null, zero or hold null or non-finite components take no part.
    """
    vectors = usable(embeddings).where(F.exists("vector", lambda x: x != 0))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), k)
