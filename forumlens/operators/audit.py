"""Checking after a load that references between the stored tables lead somewhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.posts import LATEST_POSTS_SQL

# Columns that hold the id of a post or of a user.
POST_REFERENCES = (
    "posts.parentid", "posts.acceptedanswerid", "comments.postid", "votes.postid", "postlinks.postid",
    "postlinks.relatedpostid", "posthistory.postid", "tags.excerptpostid", "tags.wikipostid",
)
USER_REFERENCES = (
    "posts.owneruserid", "posts.lasteditoruserid", "comments.userid", "badges.userid", "posthistory.userid",
)
TABLES = ("posts", "users", "comments", "votes", "badges", "tags", "postlinks", "posthistory")
POST_COLUMNS = tuple(r.split(".")[1] for r in POST_REFERENCES + USER_REFERENCES if r.startswith("posts."))


def _checked(tables: dict[str, DataFrame], references: tuple[str, ...], target: str) -> DataFrame:
    """``(reference, sites, n_refs, n_dangling)`` of all references to one table.

    References are counted by the id they name before they meet the ids that exist, so an
    id that a tenth of all rows name is a single row by then, and all references share one join.
    """
    named = []
    for table in dict.fromkeys(r.split(".")[0] for r in references):
        columns = [r.split(".")[1] for r in references if r.startswith(f"{table}.")]
        rows = tables[table].select("sites", "id", *columns)
        if table != "posts":  # posts come with one row for each key, other tables may repeat rows
            rows = rows.distinct()
        each = F.inline(F.array(*[F.struct(F.lit(f"{table}.{c}").alias("reference"), F.col(c).alias("id")) for c in columns]))
        named.append(rows.select("sites", each).where("id IS NOT NULL").groupBy("reference", "sites", "id").agg(F.count("*").alias("n")))
    ids = tables[target].select("sites", "id", F.lit(True).alias("found")).distinct()
    return (
        reduce(DataFrame.unionByName, named).join(ids, ["sites", "id"], "left").groupBy("reference", "sites")
        .agg(F.sum("n").alias("n_refs"), F.sum(F.when(F.col("found"), 0).otherwise(F.col("n"))).alias("n_dangling"))
    )


def reference_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``(reference, sites, n_refs, n_dangling)``: references with a value, and those to no stored row.

    ``tables`` maps each name in ``TABLES`` to its table; posts hold one row for each key.
    """
    return _checked(tables, POST_REFERENCES, "posts").unionByName(_checked(tables, USER_REFERENCES, "users"))


def _reference_sql(reference: str, target: str) -> str:
    table, column = reference.split(".")
    rows = "p" if table == "posts" else f"(SELECT DISTINCT sites, id, {column} FROM {table})"
    return f"""SELECT '{reference}' AS reference, r.sites, CAST(count(*) AS BIGINT) AS n_refs,
       CAST(count(*) FILTER (WHERE (r.sites, r.{column}) NOT IN (SELECT (sites, id) FROM {target})) AS BIGINT) AS n_dangling
FROM {rows} r WHERE r.{column} IS NOT NULL GROUP BY r.sites"""


# Oracle SQL (DuckDB): each reference on its own.
REFERENCE_AUDIT_SQL = f"WITH p AS ({LATEST_POSTS_SQL})\n" + "\nUNION ALL\n".join(
    [_reference_sql(r, "p") for r in POST_REFERENCES] + [_reference_sql(r, "users") for r in USER_REFERENCES]
)
