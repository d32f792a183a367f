"""Entry points for dump parsing, load audits, CSV export and keyed-store loads.

Every run writes into its own fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from forumlens.schemas import ENTITIES, entity, table_name
from forumlens.session import new_run_folder
from forumlens.sources import csvio, dumps
from forumlens.sources.changes import change_log
from forumlens.sources.conform import conform
from forumlens.sources.reports import materialize
from forumlens.sources.store import VersionedStore
from forumlens.sources.tables import read_table

log = logging.getLogger(__name__)


def dump_to_raw(spark: SparkSession, root: str, entity_name: str, out_dir: str) -> DataFrame:
    """Parse one entity's records from the dump lines under ``root``.

    Writes the raw table as gzip Parquet split by site to ``out_dir/raw`` and the
    malformed row lines (with file and line number) to ``out_dir/quarantine``;
    returns the raw table read back. Unknown entity names raise ``ValueError``.
    """
    e = entity(entity_name)
    raw, quarantine = dumps.parse_dump_lines(read_table(spark, root, "dump_lines"), e.name)
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    dumps.write_raw(raw, f"{out_dir}/raw")
    return dumps.read_raw(spark, f"{out_dir}/raw", e.name)


def _raw_query(entity_name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return dump_to_raw(spark, root, entity_name, new_run_folder(spark, f"raw_{entity_name.lower()}"))

    run.__name__ = f"xml_dump_to_raw_{entity_name.lower()}"
    run.__doc__ = f"Raw all-string {entity_name} records of the dump lines, with their site."
    return run


xml_dump_to_raw_posts = _raw_query("Posts")
xml_dump_to_raw_users = _raw_query("Users")
xml_dump_to_raw_comments = _raw_query("Comments")
xml_dump_to_raw_votes = _raw_query("Votes")
xml_dump_to_raw_badges = _raw_query("Badges")
xml_dump_to_raw_tags = _raw_query("Tags")
xml_dump_to_raw_postlinks = _raw_query("PostLinks")
xml_dump_to_raw_posthistory = _raw_query("PostHistory")


def dump_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Records read and malformed row lines rejected, per entity and site."""
    return dumps.load_audit(read_table(spark, root, "dump_lines"))


def raw_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The raw Posts table written as header CSV and read back unchanged."""
    raw, _ = dumps.parse_dump_lines(read_table(spark, root, "dump_lines"), "Posts")
    path = csvio.write_raw_csv(raw, f"{new_run_folder(spark, 'raw_csv')}/posts")
    return csvio.read_raw_csv(spark, path, entity("Posts").raw_schema())


def load_store(spark: SparkSession, root: str, entity_name: str, store_root: str) -> DataFrame:
    """Upsert one entity's dump batch into its stored table kept under ``store_root``.

    The stored table under ``root``, reduced to one row per key, becomes version 0
    (if the store is empty); the cast batch becomes the next complete version, which
    is returned.
    """
    e = entity(entity_name)
    store = VersionedStore(spark, store_root, key=e.key)
    if not store.versions():
        stored = read_table(spark, root, table_name(e.name)).select(*e.typed_schema().names)
        store.write_version(stored, 0, reduce_keys=True)
    raw, _ = dumps.parse_dump_lines(read_table(spark, root, "dump_lines"), e.name)
    out = store.upsert(conform(raw, e.name))
    log.info("%s store: %s", e.name, store.metrics)
    return out


def _load_query(entity_name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return load_store(spark, root, entity_name, new_run_folder(spark, f"store_{entity_name.lower()}"))

    run.__name__ = f"load_{entity_name.lower()}_store"
    run.__doc__ = f"The stored {entity_name.lower()} table after upserting the dump batch's typed records."
    return run


load_posts_store = _load_query("Posts")
load_users_store = _load_query("Users")
load_comments_store = _load_query("Comments")
load_votes_store = _load_query("Votes")
load_badges_store = _load_query("Badges")
load_tags_store = _load_query("Tags")
load_postlinks_store = _load_query("PostLinks")
load_posthistory_store = _load_query("PostHistory")


def dump_change_log(spark: SparkSession, root: str) -> DataFrame:
    """What the dump batch would change in all eight stored tables, which stay as they are."""
    folder, lines, changes = new_run_folder(spark, "dump_change_log"), read_table(spark, root, "dump_lines"), []
    for e in ENTITIES.values():
        raw, _ = dumps.parse_dump_lines(lines, e.name)
        batch = materialize(conform(raw, e.name), f"{folder}/{table_name(e.name)}")
        incomplete = batch.where(" OR ".join(f"{k} IS NULL" for k in e.key)).count()
        log.info("%s: %d records with a null key rejected", e.name, incomplete)
        changes.append(change_log(read_table(spark, root, table_name(e.name)), batch, e.name))
    return reduce(DataFrame.unionByName, changes)
