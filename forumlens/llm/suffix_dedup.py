"""Removal of every byte that lies in a string of ``LENGTH`` bytes found elsewhere too.

A suffix array of the whole corpus would show such strings as neighbours that share
``LENGTH`` bytes. Most suffixes cannot have such a neighbour, so they are sifted first:

1. Every window of ``LENGTH`` bytes has an anchor, the ``ANCHOR``-byte string in it with the
   lowest hash. Equal windows have equal anchors. Neighbouring windows with the same anchor
   form a stretch, and there is one stretch to about 85 bytes.
2. Anchors are counted over the corpus. A stretch whose anchor is unique holds no repeated
   window. One whose whole content occurs again is repeated from end to end.
3. What is left, mostly at the ends of shared passages, is cut out and brought together by
   anchor. There the suffixes are sorted by the hashes of their first ``LENGTH`` bytes,
   taken from prefix hashes; neighbours with equal hashes are compared byte by byte.

Counts are combined before each shuffle, and anchors with very many different stretches are
split by window hash, so that no task has to hold all copies of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.frames import restored, set_aside, written
from forumlens.llm.hashing import BASES, Powers, PrefixHashes, mix

LENGTH = 200
ANCHOR = 32
PLACE_BITS = 20
# Window starts handled at once; longer texts are read in pieces that overlap.
PIECE = (1 << PLACE_BITS) - LENGTH
# Stretches with one anchor that a task sorts together; more are split by window hash.
GROUP = 10_000
# Bytes sorted at once, but for a group that is larger.
SORTED_BYTES = 1 << 20

Spans = list[tuple[int, int]]


def anchored_stretches(data: np.ndarray, powers: list[Powers]) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, start and end of each stretch of a piece of text."""
    windows = len(data) - LENGTH + 1
    width = LENGTH - ANCHOR + 1
    anchors = mix(PrefixHashes(data, powers[0]).of(slice(0, windows + width - 1), slice(ANCHOR, len(data) + 1)))
    place = np.uint64((1 << PLACE_BITS) - 1)
    ranked = (anchors & ~place) | np.arange(len(anchors), dtype=np.uint64)
    # lowest of each run of `width`: the end of one block of that size and the beginning of the next
    blocks = np.append(ranked, np.full(-len(ranked) % width, ~np.uint64(0))).reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:windows]
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : width - 1 + windows]
    chosen = (np.minimum(to_end, from_start) & place).astype(np.int64)
    starts = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    ends = np.append(starts[1:], windows) + LENGTH - 1
    contents = PrefixHashes(data, powers[1], 1).of(starts, ends)
    return anchors[chosen[starts]], mix(contents ^ (ends - starts).astype(np.uint64)), starts, ends


def stretches(docs: DataFrame) -> DataFrame:
    """``(anchor, content, doc_id, text_key, start, size)`` of all texts."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = [Powers(b) for b in BASES]
        for batch in batches:
            parts, rows = [], []
            for row, text in enumerate(batch["text"]):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
                for at in range(0, len(data) - LENGTH + 1, PIECE):
                    anchor, content, start, end = anchored_stretches(data[at : at + PIECE + LENGTH - 1], powers)
                    parts.append((anchor.view(np.int64), content.view(np.int64), start + at, end - start))
                    rows.append(np.full(len(anchor), row))
            if parts:
                anchor, content, start, size = map(np.concatenate, zip(*parts))
                keys = batch.select(["doc_id", "text_key"]).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(content), keys[0], keys[1], pa.array(start), pa.array(size, pa.int32())],
                    ["anchor", "content", "doc_id", "text_key", "start", "size"],
                )

    return docs.select("doc_id", "text_key", "text").mapInArrow(
        found, "anchor long, content long, doc_id long, text_key int, start long, size int"
    )


def cut_out(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of wanted stretches, ``(anchor, part, parts, doc_id, text_key, start, bytes)``.

    An anchor with more stretches than ``GROUP`` is dealt into ``parts``; a stretch goes to
    each part that one of its window hashes falls into.
    """
    lists = wanted.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("anchor", "parts", "start", "size")).alias("wanted"))
    schema = "anchor long, part int, parts int, doc_id long, text_key int, start long, bytes binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers(BASES[0])
        for batch in batches:
            rows = []
            for doc_id, key, text, lot in zip(*[batch[c] for c in ("doc_id", "text_key", "text", "wanted")]):
                data = memoryview(text.as_buffer())
                for w in lot.as_py():
                    own = bytes(data[w["start"] : w["start"] + w["size"]])
                    parts = {0}
                    if w["parts"] > 1:
                        parts = set((window_hashes(np.frombuffer(own, np.uint8), powers) % np.uint64(w["parts"])).tolist())
                    rows += [(w["anchor"], p, w["parts"], doc_id.as_py(), key.as_py(), w["start"], own) for p in parts]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    names = ["anchor", "part", "parts", "doc_id", "text_key", "start", "bytes"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    return join_on_text(docs, lists, "inner").mapInArrow(cut, schema)


def window_hashes(data: np.ndarray, powers: Powers) -> np.ndarray:
    return mix(PrefixHashes(data, powers).of(slice(0, len(data) - LENGTH + 1), slice(LENGTH, len(data) + 1)))


def repeated_windows(pieces: list[bytes], part: np.ndarray, parts: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Piece and offset of every window that also begins elsewhere in ``pieces``.

    Sorts the suffixes of all pieces by the hash of their first ``LENGTH`` bytes. Windows
    that belong to another part are left out.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    counts = sizes - LENGTH + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = window_hashes(data, powers)[begins[piece] + offset]
    own = hashes % parts[piece].astype(np.uint64) == part[piece].astype(np.uint64)
    piece, offset, hashes = piece[own], offset[own], hashes[own]
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    repeated = np.zeros(len(order), bool)
    for some in np.array_split(same, len(same) // 10_000 + 1):
        left, right = order[some], order[some + 1]
        equal = (windows[begins[piece[left]] + offset[left]] == windows[begins[piece[right]] + offset[right]]).all(axis=1)
        repeated[left[equal]] = repeated[right[equal]] = True
    return piece[repeated], offset[repeated]


def sorted_repeats(cuttings: DataFrame) -> DataFrame:
    """``(doc_id, text_key, start, size)``: runs of repeated windows among cut-out stretches."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers(BASES[0])

        def repeats(rows: pa.Table) -> pa.RecordBatch:
            piece, offset = repeated_windows(
                rows["bytes"].to_pylist(), rows["part"].to_numpy(), rows["parts"].to_numpy(), powers
            )
            first = np.append(True, (np.diff(piece) != 0) | (np.diff(offset) != 1))[: len(piece)]
            begin = np.flatnonzero(first)
            size = np.diff(np.append(begin, len(piece))) + LENGTH - 1
            keys = rows.select(["doc_id", "text_key", "start"]).take(pa.array(piece[begin])).combine_chunks()
            start = keys["start"].to_numpy() + offset[begin]
            return pa.RecordBatch.from_arrays(
                [pa.array(keys["doc_id"].to_pylist(), pa.int64()), pa.array(keys["text_key"].to_numpy(), pa.int32()),
                 pa.array(start, pa.int64()), pa.array(size, pa.int32())],
                ["doc_id", "text_key", "start", "size"],
            )

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.nbytes for b in waiting) < SORTED_BYTES:
                continue
            rows = pa.Table.from_batches(waiting)
            anchor, part = rows["anchor"].to_numpy(), rows["part"].to_numpy()
            ends = np.flatnonzero((anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])) + 1
            if len(ends):  # the last group may go on in the next batch
                for begin, end in chunks_of(ends, rows["bytes"]):
                    yield repeats(rows.slice(begin, end - begin))
                waiting = rows.slice(int(ends[-1])).to_batches()
        if waiting:
            yield repeats(pa.Table.from_batches(waiting))

    return (
        cuttings.repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(search, "doc_id long, text_key int, start long, size int")
    )


def chunks_of(ends: np.ndarray, data: pa.ChunkedArray) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of whole groups with about ``SORTED_BYTES`` each."""
    sizes = np.cumsum([len(x.as_buffer()) for x in data])
    begin = 0
    for end in ends.tolist():
        if sizes[end - 1] - (sizes[begin - 1] if begin else 0) >= SORTED_BYTES or end == ends[-1]:
            yield begin, end
            begin = end


def join_on_text(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Join by ``doc_id`` (null equals null) and ``text_key``, which tells rows with one id apart."""
    lists = lists.withColumnsRenamed({"doc_id": "own_id", "text_key": "own_key"})
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key"))
    return docs.join(lists, same, how).drop("own_id", "own_key")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, spans)``: where ``docs`` (``doc_id``, ``text_key``, ``text``) repeat."""
    found = stretches(docs)
    anchors = (
        found.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
        .where("n > 1")
        .select("anchor", (F.col("low") != F.col("high")).alias("mixed"), (1 + F.col("n") / GROUP).cast("int").alias("parts"))
    )
    shared = written(found.join(anchors, "anchor"), "repeated-anchors")
    contents = written(
        shared.where("mixed")
        .groupBy("anchor", "content")
        .agg(F.count("*").alias("n"), F.max("parts").alias("parts"), F.min(F.struct("doc_id", "text_key", "start", "size")).alias("one")),
        "stretch-contents",
    )
    place = ["doc_id", "text_key", "start", "size"]
    whole = shared.where("NOT mixed").select(place).unionByName(
        shared.where("mixed").join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select(place)
    )
    partly = sorted_repeats(cut_out(docs, contents.select("anchor", "parts", "one.*")))
    return (
        whole.unionByName(partly)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    )


def merged(spans: list[dict] | None) -> Spans:
    """Sorted, disjoint ``(start, end)`` of spans that may overlap or touch."""
    result: Spans = []
    for start, size in sorted((s["start"], s["size"]) for s in spans or ()):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(result[-1][1], start + size))
        else:
            result.append((start, start + size))
    return result


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add ``kept`` (the bytes that stay, binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are judged as UTF-8 bytes, all copies alike: a passage is removed wherever it
    stands, and matches never cross documents. A null text counts as empty. Texts below
    ``LENGTH`` bytes are kept whole. Existing columns of these names are replaced.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans", "text_key"]
    keyed = docs.drop(*added).withColumn("text_key", F.hash("text"))
    joined = join_on_text(keyed, repeated_spans(keyed), "left")

    @F.arrow_udf("struct<kept:binary,n_spans:bigint>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, count = [], []
        for text, own in zip(texts, spans):
            data = bytes(text.as_buffer()) if text.is_valid else b""
            removed = merged(own.as_py())
            count.append(len(removed))
            stays = zip([0, *(end for _, end in removed)], [*(start for start, _ in removed), len(data)])
            kept.append(b"".join(data[a:b] for a, b in stays))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(count, pa.int64())], ["kept", "n_spans"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (
        joined.withColumn("cut", cut("text", "spans"))
        .select(*keyed.drop("text_key").columns, "cut.*", size.alias("n_bytes"))
        .withColumn("n_removed", F.col("n_bytes") - F.length("kept"))
    )


def removal_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` of every document."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; rows and columns stay.

    A character that loses some of its bytes goes whole. ``n_chars`` is counted anew where
    there is such a column.
    """
    valid, mended = F.is_valid_utf8("cut_text"), F.replace(F.make_valid_utf8("cut_text"), F.lit("�"), F.lit(""))
    used = ("doc_id", "text", "n_chars")
    cut = remove_repeats(set_aside(docs, used)).withColumn("cut_text", F.col("kept").cast("string"))
    cut = cut.withColumn("text", F.when(F.col("text").isNotNull(), F.when(valid, F.col("cut_text")).otherwise(mended)))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return restored(cut, docs.columns, used)
