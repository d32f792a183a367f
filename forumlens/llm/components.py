"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.frames import written


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)``: each linked node with the smallest node that links lead to.

    ``links`` has the columns ``a`` and ``b``. Alternates two steps until nothing changes:
    every node ties its larger neighbours, then its smaller ones, to the smallest of all it
    knows. Each step only needs minima, which are combined before they are shuffled. The
    component's smallest node has a row too.
    """
    ties = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "ties")
    state = None
    while (now := ties.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        around = ties.unionByName(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        larger = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        ties = written(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), "ties")
    roots = ties.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return ties.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
