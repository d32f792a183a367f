"""Byte-level BPE encoding and decoding with a public rank file.

A piece of text (one match of the split pattern) is encoded without replaying its
merges. Its bytes are read as Latin-1 characters, so that an Aho-Corasick automaton over
the vocabulary finds the longest token at every position. Tokens are then taken greedily
from the left; where a token cannot follow the one before it, a shorter one is tried, and
where none fits, the last token is taken back. Two tokens fit if the merges of their joined
bytes give exactly these two. A sequence whose neighbours all fit is the one that the
merges produce, and positions found to lead nowhere are remembered, so the work
grows linearly with the piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Entries kept by each in-memory cache of a worker; a full cache starts afresh.
CACHE_ENTRIES = 1 << 19
# Texts whose ids are held at once before they are handed back to Spark.
TEXTS = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS):
            yield batch.slice(start, TEXTS)


class PieceEncoder:
    """Encodes single pieces to the ids that byte-pair merging by rank would give."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.unmade: set[int] = set()
        self.prefixes: dict[int, int | None] = {}

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a single byte.

        A token that merging its own bytes never makes counts as a single byte too. It
        can only stand for a whole piece, which needs no merges.
        """
        if token in self.parts:
            return self.parts[token]
        whole, never = self.tokens[token], len(self.ranks)
        parts = [whole[i : i + 1] for i in range(len(whole))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == never:
                self.unmade.add(token)
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        self.parts[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.parts[token]

    def can_follow(self, left: int, right: int) -> bool:
        """Whether the merges keep these two tokens apart; every answer is remembered.

        Merges happen in order of rank. Undoing the later of the two tokens' own merges
        again and again gives each pair of parts that met at the border. They would have
        merged if their joined token ranks before the merge that used one of them up; of
        equal ranks, the leftmost merges first.
        """
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= CACHE_ENTRIES:
                self.fits.clear()
            known = self.fits[left, right] = self._keeps_border(left, right)
        return known

    def _keeps_border(self, a: int, b: int) -> bool:
        before = len(self.ranks)
        split_a, split_b = self.halves(a), self.halves(b)
        if a in self.unmade or b in self.unmade:
            return False
        while True:
            if self.ranks.get(self.tokens[a] + self.tokens[b], before) < before:
                return False
            if split_a and (a > b or not split_b):
                before, a = a, split_a[1]
                split_a = self.halves(a)
            elif split_b:
                before, b = b + 1, split_b[0]
                split_b = self.halves(b)
            else:
                return True

    def shorter(self, token: int) -> int | None:
        """The longest token that begins ``token``, itself excepted."""
        if token not in self.prefixes:
            whole = self.tokens[token]
            shorter = (self.ranks.get(whole[:n]) for n in range(len(whole) - 1, 0, -1))
            self.prefixes[token] = next((rank for rank in shorter if rank is not None), None)
        return self.prefixes[token]

    def __call__(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        lengths, size = self.lengths, len(piece)
        longest: list[int | None] = [None] * (size + 1)
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end - lengths[token] + 1] = token  # ends ascend, so the longest comes last
        taken: list[int] = []
        dead_ends: set[int] = set()
        at, token = 0, longest[0]
        while at < size:
            while token is not None and (
                at + lengths[token] in dead_ends or taken and not self.can_follow(taken[-1], token)
            ):
                token = self.shorter(token)
            if token is not None:
                taken.append(token)
                at += lengths[token]
                token = longest[at]
            elif taken:
                dead_ends.add(at)
                last = taken.pop()
                at -= lengths[last]
                token = self.shorter(last)
            else:
                raise ValueError("the vocabulary lacks single bytes that the text needs")
        return taken


class PackedPieces(dict):
    """Ids of pieces seen so far, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.encode = PieceEncoder(ranks)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        packed = np.array(self.encode(piece.encode()), dtype="<u4").tobytes()
        if len(piece) < 100:
            self[piece] = packed
        return packed


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text`` as a binary column of little-endian uint32 values.

    Null and empty texts give no ids. Whole texts are encoded, however long. Special
    tokens are ordinary text. An existing column ``into`` is replaced; all others stay.
    """
    # a worker keeps the pieces it has seen beside the broadcast ranks, for its next tasks
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if "pieces" not in shared.value:
            shared.value["pieces"] = PackedPieces(shared.value["ranks"])
        ids_of = shared.value["pieces"].__getitem__
        pieces = regex.compile(SPLIT_PATTERN).findall
        for batch in in_slices(batches):
            yield pa.array([b"".join(map(ids_of, pieces(t.as_py() or ""))) for t in batch], pa.binary())

    return docs.withColumn(into, encoded(F.col(f"`{text}`")))


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give no bytes.

    The result is binary, as a slice of ids may end inside a character.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_of = {rank: token for token, rank in shared.value.items()}.__getitem__
        for batch in in_slices(batches):
            ids = (np.frombuffer(x.as_py() or b"", dtype="<u4").tolist() for x in batch)
            yield pa.array([b"".join(map(token_of, x)) for x in ids], pa.binary())

    return docs.withColumn(into, decoded(F.col(f"`{ids}`")))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of every document's text."""
    both = decode(encode(docs.select("doc_id", "text"), ranks), ranks)
    return both.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
