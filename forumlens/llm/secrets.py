"""Credentials in texts, told from copied examples by who else has them.

Patterns find what is written like a credential: an assignment to a name such as
``password``, a cloud access key or a long hexadecimal number. A random-looking string
without such a mark may be one as well, or an example that everybody copies. The whole
corpus decides: a live credential occurs in texts of one owner only, an example spreads over
many. So the hashes of all candidates are counted by distinct owners and repositories,
and those of few owners are taken for live.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.frames import written

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Strings without a mark: candidates from 20 characters, if they mix digits with both cases.
BARE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
# Lengths from which matches of the first two patterns count.
LEAST_VALUE, LEAST_ACCESS = 6, 20
# A credential whose candidates come from more owners than this is a copied example.
MOST_OWNERS = 1
KINDS = ("assign", "access", "hex", "bare")
# A value with more than this share of all candidates is looked up by broadcast.
FREQUENT_SHARE = 1 / 1000

FOUND = "n_assign long, n_access long, n_hex long, base_sha256 string"
SPAN = "struct<start: int, kind: int, end: int, value: binary>"


def looks_random(value: str) -> bool:
    """Whether digits, lower and upper case letters mix, with changes at a third of all places.

    Signs between them don't count, so that paths and hyphenated names pass for words.
    """
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" for c in value if c.isalnum()]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return {"d", "u", "l"} <= set(kinds) and 3 * changes >= len(value)


def marked_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, value)`` of all matches of the patterns, by start."""
    spans = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    spans += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    spans += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(spans)


def bare_spans(text: str, marked: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Random-looking strings that no marked span touches."""
    spans, at = [], 0
    for m in BARE.finditer(text):
        while at < len(marked) and marked[at][2] <= m.start():
            at += 1
        if (at == len(marked) or marked[at][0] >= m.end()) and looks_random(m[0]):
            spans.append((m.start(), 3, m.end(), m[0]))
    return spans


def written_spans(spans: list[tuple[int, int, int, str]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the candidates of each ``text`` in its place, their values as hashes only."""
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            marked = marked_spans(text or "")
            counts = [sum(kind == k for _, kind, _, _ in marked) for k in range(3)]
            candidates = [
                {"start": start, "kind": kind, "end": end, "value": hashlib.sha256(value.encode()).digest()[:16]}
                for start, kind, end, value in sorted(marked + bare_spans(text or "", marked))
            ]
            rows.append((*counts, hashlib.sha256(written_spans(marked).encode()).hexdigest(), candidates))
        columns = list(zip(*rows)) or [[]] * 5
        span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.binary())])
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(span)]
        kept = batch.drop_columns(["text"])
        names = [*kept.schema.names, "n_assign", "n_access", "n_hex", "base_sha256", "candidates"]
        yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, columns, types)], names)


def ownership(candidates: DataFrame) -> DataFrame:
    """``(value, owners, repositories, copies)`` of candidates with ``value``, ``owner`` and ``repository``.

    Null owners together count as one owner, and so do null repositories.
    """
    places = candidates.groupBy("value", "owner", "repository").agg(F.count("*").alias("copies"))
    by_owner = places.groupBy("value", "owner").agg(F.count("*").alias("repositories"), F.sum("copies").alias("copies"))
    return by_owner.groupBy("value").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.sum("copies").alias("copies")
    )


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", most_owners: int = MOST_OWNERS) -> DataFrame:
    """Credentials of every whole ``text``, one row for each row of ``docs``.

    Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the matches of each pattern;
    ``base_sha256``, the digest of their list; ``spans``, that list with the ``bare`` strings
    of at most ``most_owners`` owners; and ``live``, the spans of both sorts with so few owners.
    Lists read ``kind:start:end`` by start, in characters, end exclusive, joined by commas.
    A string that repeats in different repositories of one owner stays live. Null texts
    count as empty. Further columns of ``docs`` are not read.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id"), F.col(owner).alias("owner"),
        F.col(repository).alias("repository"), "text",
    )
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    found = written(texts.mapInArrow(scan, f"{kept}, {FOUND}, candidates array<{SPAN}>"), "secret-candidates")
    candidates = found.select("row", "owner", "repository", F.inline("candidates"))
    owners = written(ownership(candidates), "secret-owners").withColumn("live", F.col("owners") <= most_owners)

    # One value may have very many copies, so frequent values are looked up where their copies
    # are. There are fewer than 1 / FREQUENT_SHARE of them.
    frequent = F.col("copies") > (owners.agg(F.sum("copies")).first()[0] or 0) * FREQUENT_SHARE
    spans = candidates.select("row", "start", "kind", "end", "value").join(
        F.broadcast(owners.where(frequent).select("value", F.col("live").alias("known"))), "value", "left"
    )
    judged = (
        spans.where("known IS NULL").drop("known").join(owners.where(~frequent).select("value", "live"), "value")
        .unionByName(spans.where("known IS NOT NULL").withColumnRenamed("known", "live"))
    )
    shown = F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1), "start", "end")
    span = F.struct("start", "kind", shown.alias("shown"), "live")
    lists = judged.where(F.col("live") | (F.col("kind") < len(KINDS) - 1)).groupBy("row").agg(
        F.sort_array(F.collect_list(span)).alias("listed")
    )
    listed = F.coalesce("listed", F.array().cast("array<struct<start: int, kind: int, shown: string, live: boolean>>"))
    return found.join(lists, "row", "left").select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
        F.array_join(listed["shown"], ",").alias("spans"),
        F.array_join(F.filter(listed, lambda s: s["live"])["shown"], ",").alias("live"),
    )
