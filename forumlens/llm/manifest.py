"""A Merkle tree over a table: one digest that vouches for all rows, and a short proof for each.

The rows of each partition value are the leaves of a tree, in the order of their ids, and up
to eight neighbours share a parent. The trees' top digests are in turn the leaves of one
last tree. Every node is labelled with the interval of leaf places that it covers, so a
node's parent is the node one level up whose interval contains its own, and its siblings are
the nodes that cover the rest of the parent's interval. A row's proof is the list of these
siblings' digests up to the root: whoever has the row, its proof and the root can tell that
the row is unchanged, without the other rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.frames import written

FAN_OUT = 8
PATH = "array<struct<left: string, right: string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``size``, the number of leaves of a ``tree``, and each leaf's place as ``first`` and ``last``.

    Tasks hold ranges of the ordered leaves and number them; the counts of earlier tasks are
    added, so no task needs a whole tree.
    """
    task = F.shiftright("number", 33).alias("task")
    numbered = written(
        leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("number", F.monotonically_increasing_id()), "ordered-leaves",
    )
    parts = numbered.groupBy("tree", task).agg(F.count("*").alias("rows"), F.min("number").alias("start"))
    tree = Window.partitionBy("tree")
    parts = parts.select(
        "tree", "task", F.sum("rows").over(tree).alias("size"),
        (F.sum("rows").over(tree.orderBy("task")) - F.col("rows") - F.col("start")).alias("shift"),
    )
    place = F.col("number") + F.col("shift")
    return (
        numbered.withColumn("task", task).join(parts, ["tree", "task"])
        .withColumns({"first": place, "last": place}).drop("task", "number", "shift")
    )


def parents(nodes: DataFrame, width: int) -> DataFrame:
    """The next level, whose nodes cover ``width`` leaves and keep their ``children`` in order."""
    child = F.struct("first", "last", "digest")
    return (
        nodes.groupBy("tree", "size", F.floor(F.col("first") / width).alias("bucket"))
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sort_array(F.collect_list(child)).alias("children"))
        .withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256))
    )


def with_siblings(nodes: DataFrame, above: DataFrame, width: int) -> DataFrame:
    """Add to each node its ``path`` (siblings to the left and right, for each level up to the
    top) and the ``top`` digest, from its ancestor in ``above``.

    A node without ancestor is a top itself.
    """
    up = above.select(
        *[F.col(c).alias(f"up_{c}") for c in ("tree", "bucket", "first", "last", "children", "path", "top")]
    )
    contained = (
        (F.col("tree") == F.col("up_tree")) & (F.floor(F.col("first") / width) == F.col("up_bucket"))
        & (F.col("up_first") <= F.col("first")) & (F.col("last") <= F.col("up_last"))
    )
    sibling = F.struct(
        F.array_join(F.filter("up_children", lambda c: c["last"] < F.col("first"))["digest"], "").alias("left"),
        F.array_join(F.filter("up_children", lambda c: c["first"] > F.col("last"))["digest"], "").alias("right"),
    )
    path = F.when(F.col("up_tree").isNotNull(), F.concat(F.array(sibling), "up_path")).otherwise(F.array().cast(PATH))
    return nodes.join(up, contained, "left").select(
        *nodes.columns, path.alias("path"), F.coalesce("up_top", "digest").alias("top")
    )


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees over ``(tree, size, first, last, digest)``, leaves first."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, width = [leaves], 1
    while width < largest:
        growing = levels[-1].where(F.col("size") > width)
        width *= FAN_OUT
        levels.append(written(parents(growing, width), "tree-level"))
    return levels


def with_paths(levels: list[DataFrame]) -> DataFrame:
    """Hand the siblings of all ancestors down from the top level to the leaves."""
    above = levels[-1].withColumns({"path": F.array().cast(PATH), "top": F.col("digest")})
    for level in range(len(levels) - 2, -1, -1):
        above = with_siblings(levels[level], above, FAN_OUT ** (level + 1))
    return above


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to leaves with the columns ``part``, ``id`` and ``digest``.

    Each ``part`` (a string) has a tree of its own; null is a part like any other and comes
    first. Null ids come first too. Rows that repeat an id are leaves of their own, ordered by
    digest. An empty table stays empty.
    """
    tree = F.coalesce(F.concat(F.lit("="), "part"), F.lit(""))
    # written first, as ordering reads its input twice and the rows' own columns may be long
    levels = tree_levels(placed(written(leaves.withColumn("tree", tree), "leaves"), ["id", "digest"]))
    tops = [
        nodes.where("first = 0 AND last = size - 1").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
        for nodes in levels
    ]
    roots = with_paths(tree_levels(placed(reduce(DataFrame.unionByName, tops), ["name"]))).select(
        F.col("name").alias("tree"), F.col("path").alias("root_path"), F.col("top").alias("root")
    )
    return (
        with_paths(levels).join(written(roots, "tree-roots"), "tree")
        .select(*leaves.columns, F.col("top").alias("subroot"), "root", F.concat("path", "root_path").alias("path"))
    )


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest and path lead to."""
    return F.aggregate(path, digest, lambda below, x: F.sha2(F.concat(x["left"], below, x["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), ""), 256)


def tamper_check(docs: DataFrame) -> DataFrame:
    """Whether the proofs of ``docs`` notice changed texts.

    Returns ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``. A third of
    the documents, chosen by the CRC-32 of their id, are checked with their text in lower case
    (A-Z only); they verify only if that changes nothing. Null texts stay null.
    """
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    digest = row_digest(*columns, F.col("text"))
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select(
        F.col("doc_id").alias("id"), F.col("lang").alias("part"), digest.alias("digest"),
        F.when(chosen, row_digest(*columns, lower)).alias("changed"),
    )
    result = with_proofs(leaves).withColumn("folded_root", folded(F.coalesce("changed", "digest"), F.col("path")))
    return result.select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        path_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
