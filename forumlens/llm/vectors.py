"""What both vector searches share: usable vectors, copies, samples and merging of results.

A search takes a stated set of queries against all vectors. The vectors are split into
cells of bounded size, the queries into blocks, and each task searches one cell for one
block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors in a cell and queries in a block, about.
CELL = 20_000
QUERY_BLOCK = 5_000
# Vectors that an index is fitted on, at most; every vector is indexed.
SAMPLE = 4_096
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame, prepare: Callable[[Column], Column] = lambda x: x) -> DataFrame:
    """``(vec_id, vector)`` of rows with an id whose vector has only finite components."""
    infinite = F.lit(float("inf"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where("vec_id IS NOT NULL AND size(vector) > 0").where(finite)
    return rows.select("vec_id", F.transform("vector", prepare).alias("vector"))


def without_copies(vectors: DataFrame, k: int) -> DataFrame:
    """``(vector, ids)``: distinct vectors, each with its ``k + 1`` lowest ids.

    Equal vectors score alike and ties go to the lower id, so that no further copy can be
    among the ``k`` best of any query. However common a vector is, each task passes on
    only that many of its rows.
    """
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    lowest = vectors.withColumn("place", F.dense_rank().over(by_id)).where(F.col("place") <= k + 1)
    return lowest.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))


def sampled(distinct: DataFrame) -> np.ndarray:
    """Up to ``SAMPLE`` distinct vectors, those with the lowest hash, as rows of a matrix."""
    rows = distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE).collect()
    return np.array([r.vector for r in rows], dtype=float)


def for_each_length(
    search: Callable[[DataFrame, DataFrame, int], DataFrame], vectors: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Results of ``search`` for the queries of each length among the vectors of that length."""
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = F.size("vector")
    for row in queries.select(length.alias("length")).distinct().orderBy("length").collect():
        found = found.unionByName(search(vectors.where(length == row.length), queries.where(length == row.length), k))
    return found


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


def ranked(
    queries: np.ndarray, ids: list, query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int
) -> pd.DataFrame:
    """The ``k`` best ids of each query from scored ``(query, vector)`` places; high scores first."""
    lowest = np.array([i[0] for i in ids], dtype=np.int64)
    order = np.lexsort((lowest[vector], -score, query))
    query, vector, score = query[order], vector[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    near = place <= k
    rows = [
        (queries[q], i, s)
        for q, v, s in zip(query[near].tolist(), vector[near].tolist(), score[near].tolist())
        for i in ids[v]
        if i != queries[q]
    ]
    found = pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id", sort=False).head(k)


def best(found: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest scores of all cells, ties to lower ids."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranks = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranks.select("query_id", "rank", "vec_id", "score")


def blocks_of(queries: DataFrame) -> tuple[DataFrame, int]:
    """Queries with their block, ``(query_id, vector, block)``, and the number of blocks."""
    blocks = 1 + queries.count() // QUERY_BLOCK
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    return queries.distinct().select(F.col("vec_id").alias("query_id"), "vector", block.alias("block")), blocks


def for_each_block(cells: DataFrame, blocks: int) -> DataFrame:
    return cells.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
