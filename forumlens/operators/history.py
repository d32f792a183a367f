"""Reports over post links and post history, the two entities that are loaded but
otherwise not analysed: the link graph per site, close reasons and edit activity.

Repeated keys in both tables are exact copies, so each is de-duplicated over just
the columns a report needs; every report is a grouped aggregate with map-side
combining, and the post-existence check is a semi/anti join on post keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.schemas import LINK_DUPLICATE, LINK_LINKED

# History type codes of edits: edit title (4), edit body (5), edit tags (6),
# and the later codes 24 and 25, which the dump also uses for changes to a post.
EDIT_TYPES = (4, 5, 6, 24, 25)
CLOSE_TYPE = 10
# History types that set a field: when the post was written, edited or rolled back.
FIELD_TYPES = {"title": (1, 4, 7), "body": (2, 5, 8), "tags": (3, 6, 9)}


def link_graph_summary(postlinks: DataFrame, post_keys: DataFrame) -> DataFrame:
    """Per site: ``links, linked, duplicate, self_links, dangling``.

    ``post_keys`` is ``(sites, id)`` of existing posts. A link is dangling when its
    post or its related post does not exist on the site.
    """
    links = postlinks.select("sites", "id", "postid", "relatedpostid", "linktypeid").distinct()
    keys = post_keys.select("sites", F.col("id").alias("_pid")).distinct()
    src_ok = links.join(keys.withColumnRenamed("_pid", "postid"), ["sites", "postid"], "left_semi")
    both_ok = src_ok.join(keys.withColumnRenamed("_pid", "relatedpostid"), ["sites", "relatedpostid"], "left_semi")
    resolved = both_ok.groupBy("sites").agg(F.count("*").alias("_resolved"))
    totals = links.groupBy("sites").agg(
        F.count("*").alias("links"),
        F.count_if(F.col("linktypeid") == LINK_LINKED).alias("linked"),
        F.count_if(F.col("linktypeid") == LINK_DUPLICATE).alias("duplicate"),
        F.count_if(F.col("postid") == F.col("relatedpostid")).alias("self_links"),
    )
    return totals.join(resolved, "sites", "left").select(
        "sites", "links", "linked", "duplicate", "self_links",
        (F.col("links") - F.coalesce(F.col("_resolved"), F.lit(0))).alias("dangling"),
    )


def close_reasons_per_site(posthistory: DataFrame) -> DataFrame:
    """``(sites, closereasonid, closes)``: close events per site and reason code."""
    closes = posthistory.where(F.col("posthistorytypeid") == CLOSE_TYPE).select(
        "sites", "id", "closereasonid"
    ).distinct()
    return closes.groupBy("sites", "closereasonid").agg(F.count("*").alias("closes"))


def edit_activity_per_year(posthistory: DataFrame) -> DataFrame:
    """``(sites, year, edits, editors)``: edit events and distinct known editors per year."""
    edits = posthistory.where(F.col("posthistorytypeid").isin(*EDIT_TYPES)).select(
        "sites", "id", F.year("creationdate").cast("int").alias("year"), "userid"
    ).distinct()
    return edits.groupBy("sites", "year").agg(
        F.count("*").alias("edits"), F.count_distinct("userid").alias("editors")
    )


# Oracle SQL (DuckDB) over the raw tables.
LINK_GRAPH_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT sites, id, postid, relatedpostid, linktypeid FROM postlinks),
k AS (SELECT DISTINCT sites, id FROM posts WHERE sites IS NOT NULL AND id IS NOT NULL)
SELECT sites, CAST(count(*) AS BIGINT) AS links,
       CAST(count(*) FILTER (WHERE linktypeid = 1) AS BIGINT) AS linked,
       CAST(count(*) FILTER (WHERE linktypeid = 3) AS BIGINT) AS duplicate,
       CAST(count(*) FILTER (WHERE postid = relatedpostid) AS BIGINT) AS self_links,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.sites = l.sites AND k.id = l.postid)
                             OR NOT EXISTS (SELECT 1 FROM k WHERE k.sites = l.sites AND k.id = l.relatedpostid))
            AS BIGINT) AS dangling
FROM l GROUP BY sites
"""

CLOSE_REASONS_PER_SITE_SQL = """
SELECT sites, closereasonid, CAST(count(*) AS BIGINT) AS closes
FROM (SELECT DISTINCT sites, id, closereasonid FROM posthistory WHERE posthistorytypeid = 10)
GROUP BY 1, 2
"""

EDIT_ACTIVITY_PER_YEAR_SQL = """
SELECT sites, year, CAST(count(*) AS BIGINT) AS edits, CAST(count(DISTINCT userid) AS BIGINT) AS editors
FROM (SELECT DISTINCT sites, id, CAST(year(creationdate) AS INTEGER) AS year, userid
      FROM posthistory WHERE posthistorytypeid IN (4, 5, 6, 24, 25))
GROUP BY 1, 2
"""


def post_versions(posthistory: DataFrame) -> DataFrame:
    """``(sites, postid, version, revisionguid, title, body, tags, valid_from, valid_to)``.

    The events of one revision are gathered first, each field as the last text it was set to,
    wrapped so that a field set to null differs from one left alone. Then every version takes
    what it doesn't set from the versions before it. Repeated rows change nothing.
    """
    kind = F.col("posthistorytypeid")
    set_to = [F.max(F.when(kind.isin(*types), F.struct("id", "text"))).alias(f) for f, types in FIELD_TYPES.items()]
    revisions = (
        posthistory.where(kind.isin(*[t for types in FIELD_TYPES.values() for t in types]))
        .groupBy("sites", "postid", "revisionguid")
        .agg(F.min("creationdate").alias("valid_from"), F.min("id").alias("first_id"), *set_to)
    )
    order = Window.partitionBy("sites", "postid").orderBy("valid_from", "first_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return revisions.select(
        "sites", "postid", F.row_number().over(order).alias("version"), "revisionguid",
        *[F.last(f, ignorenulls=True).over(so_far)["text"].alias(f) for f in FIELD_TYPES],
        "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
    )


POST_VERSIONS_SQL = """
WITH r AS (SELECT sites, postid, revisionguid, min(creationdate) AS valid_from, min(id) AS first_id,
                  arg_max({'v': text}, id) FILTER (posthistorytypeid IN (1, 4, 7)) AS title,
                  arg_max({'v': text}, id) FILTER (posthistorytypeid IN (2, 5, 8)) AS body,
                  arg_max({'v': text}, id) FILTER (posthistorytypeid IN (3, 6, 9)) AS tags
           FROM posthistory WHERE posthistorytypeid BETWEEN 1 AND 9 GROUP BY 1, 2, 3)
SELECT sites, postid, CAST(row_number() OVER w AS INTEGER) AS version, revisionguid,
       (last_value(title IGNORE NULLS) OVER w).v AS title, (last_value(body IGNORE NULLS) OVER w).v AS body,
       (last_value(tags IGNORE NULLS) OVER w).v AS tags, valid_from, lead(valid_from) OVER w AS valid_to
FROM r WINDOW w AS (PARTITION BY sites, postid ORDER BY valid_from, first_id)
"""
