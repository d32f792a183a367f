"""Placing rows in shards with a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size. The
shards take turns, each claiming the first free slot in its order, until the table is full;
so all get the same number of slots, give or take one. A row's hash picks a slot. When a
shard is added or removed, nearly all slots keep their shard, and so do the rows.

The table has a fixed size and is broadcast; placing rows needs no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[str]:
    """The shard of every slot; ``slots`` is a prime well above the number of shards.

    A shard's order starts at an offset and goes on in steps, both taken from a hash of its
    name. As the size is prime, the steps reach every slot.
    """
    if len(set(shards)) != len(shards) or not shards:
        raise ValueError("shards need distinct names, one at least")
    places, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        places.append(int.from_bytes(digest[:8], "little") % slots)
        steps.append(int.from_bytes(digest[8:16], "little") % (slots - 1) + 1)
    table: list[str | None] = [None] * slots
    free = slots
    while True:
        for i, name in enumerate(shards):
            while table[places[i]] is not None:
                places[i] = (places[i] + steps[i]) % slots
            table[places[i]] = name
            free -= 1
            if not free:
                return table


def place(rows: DataFrame, key: str, otherwise: str, shards: Sequence[str] = SHARDS) -> DataFrame:
    """Add the ``shard`` of each row by the hash of ``key``.

    Rows with a null key are spread by the column ``otherwise``. Equal keys share a shard.
    An existing column ``shard`` is replaced; all others stay.
    """
    table = rows.sparkSession.createDataFrame(list(enumerate(lookup_table(shards))), "slot int, shard string")
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(otherwise))
    slotted = rows.drop("shard").withColumn("slot", F.pmod(hashed, F.lit(SLOTS)).cast("int"))
    return slotted.join(F.broadcast(table), "slot").drop("slot")


def placed_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, shard)`` of every document."""
    return place(docs.select("doc_id", "source", "text"), "doc_id", "text").select("doc_id", "source", "shard")
