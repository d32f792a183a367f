"""Exact top-k search by inner product with a pivot-distance index.

Vectors are lengthened by one component so that all have the same norm; the highest inner
product then belongs to the nearest vector. Every vector is keyed by its nearest pivot and
its distance to it. A query visits the annuli around each pivot in order of the least
distance that the triangle inequality allows, and stops where no vector in them can enter
its ``k`` best. Scores of a sample of the vectors give each query a first bound, so whole
cells are left out before anything is sent to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.frames import written
from forumlens.llm.vectors import (
    CELL, FOUND, best, blocks_of, for_each_block, for_each_length, matrix, ranked, sampled, usable, without_copies,
)

PIVOTS = 16
ANNULUS = 256
SCALE = 1024
# Room for rounding where bounds are compared.
SLACK = 1e-6


def spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors of the sample that lie far apart: each is the farthest from those before it."""
    chosen = [sample[0]]
    nearest = np.linalg.norm(sample - chosen[0], axis=1)
    while len(chosen) < min(count, len(sample)):
        chosen.append(sample[nearest.argmax()])
        nearest = np.minimum(nearest, np.linalg.norm(sample - chosen[-1], axis=1))
    return np.array(chosen)


def distances(vectors: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """From vectors, lengthened by ``extra``, to pivots that are lengthened already."""
    products = vectors @ pivots[:, :-1].T + extra[:, None] * pivots[:, -1]
    squares = (vectors**2).sum(1)[:, None] + extra[:, None] ** 2 + (pivots**2).sum(1) - 2 * products
    return np.sqrt(np.maximum(squares, 0))


def highest_product(least_distance: np.ndarray, norms: np.ndarray, longest: float) -> np.ndarray:
    """Bound on the inner product of queries with vectors at least that far away."""
    bound = (norms[:, None] ** 2 + longest**2 - np.maximum(least_distance, 0) ** 2) / 2
    return bound + SLACK * (1 + norms[:, None] * longest)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query.

    Both tables have the columns ``vec_id`` and ``vector``. Candidates are the vectors as long
    as the query, but for its own id; ties go to lower ids; fewer than ``k`` candidates are all
    returned. Products are exact for whole numbers as long as they stay below 2**53.
    """
    return for_each_length(products_of_one_length, vectors, queries, k)


def products_of_one_length(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    spark = vectors.sparkSession
    distinct = written(without_copies(vectors, k), "distinct-vectors")
    sample = sampled(distinct)
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = distinct.agg(F.count("*"), F.sqrt(F.max(square))).first()
    extended = np.column_stack([sample, np.sqrt(np.maximum(longest**2 - (sample**2).sum(1), 0))])
    pivots = spread_pivots(extended, PIVOTS)
    parts = 1 + count // (CELL * len(pivots))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = matrix(batch["vector"])
                away = distances(own, np.sqrt(np.maximum(longest**2 - (own**2).sum(1), 0)), pivots)
                yield batch.assign(pivot=away.argmin(1).astype("int32"), distance=away.min(1))

    index = distinct.mapInPandas(keyed, "vector array<double>, ids array<long>, pivot int, distance double")
    part = F.pmod(F.xxhash64("vector"), F.lit(parts)).cast("int")
    index = written(index.withColumn("part", part), "pivot-index")
    # one row a cell, of which there are PIVOTS for each PIVOTS * CELL vectors
    ranges = index.groupBy("pivot").agg(F.min("distance"), F.max("distance")).collect()
    asked, blocks = blocks_of(queries)

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            own = matrix(batch["vector"])
            norms = np.linalg.norm(own, axis=1)
            away = distances(own, np.zeros(len(own)), pivots)
            known = -np.sort(-(own @ sample.T), axis=1)
            floor = known[:, k] if known.shape[1] > k else np.full(len(own), -np.inf)
            for pivot, near, far in ranges:
                least = np.maximum(near - away[:, pivot], away[:, pivot] - far)
                open_ = highest_product(least[:, None], norms, longest)[:, 0] >= floor
                yield batch[open_].assign(pivot=pivot, away=away[open_, pivot], floor=floor[open_])

    schema = "query_id long, vector array<double>, block int, pivot int, away double, floor double"
    sent_queries = asked.mapInPandas(sent, schema).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(cell: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(cell) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        cell = cell.sort_values("distance", ignore_index=True)
        stored, distance = matrix(cell["vector"]), cell["distance"].to_numpy()
        own, away = matrix(block["vector"]), block["away"].to_numpy()
        norms = np.linalg.norm(own, axis=1)
        begins = np.arange(0, len(cell), ANNULUS)
        ends = np.minimum(begins + ANNULUS, len(cell))
        least = np.maximum(distance[begins] - away[:, None], away[:, None] - distance[ends - 1])
        bound = highest_product(least, norms, longest)
        top = np.repeat(block["floor"].to_numpy()[:, None], k + 1, axis=1)
        found = []
        for annulus in np.argsort(-bound.max(0)):  # the most promising first
            active = np.flatnonzero(bound[:, annulus] >= top.min(1))
            if not len(active):
                continue
            span = slice(begins[annulus], ends[annulus])
            scores = own[active] @ stored[span].T
            query, vector = np.nonzero(scores >= top[active].min(1)[:, None])
            found.append((active[query], vector + begins[annulus], scores[query, vector]))
            both = np.concatenate([top[active], scores], axis=1)
            top[active] = -np.partition(-both, k, axis=1)[:, : k + 1]
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return ranked(block["query_id"].to_numpy(), cell["ids"].tolist(), *map(np.concatenate, zip(*found)), k)

    place = ["pivot", "part", "block"]
    results = for_each_block(index, blocks).groupBy(place).cogroup(sent_queries.groupBy(place)).applyInPandas(search, FOUND)
    return best(results, k)


def top_integer_products(embeddings: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score long)`` on components ``floor(1024 * x)``.

    Every row whose id is divisible by 100 is a query against all other rows. Null vectors
    and those with null or non-finite components take no part.
    """
    vectors = usable(embeddings, lambda x: F.floor(x * SCALE).cast("double"))
    found = top_products(vectors, vectors.where("vec_id % 100 = 0"), k)
    return found.withColumn("score", F.col("score").cast("long"))
