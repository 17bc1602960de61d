"""Place documents on shards through a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table by a permutation of its own.
The shards take turns: each claims its best slot that is still free, until the
table is full. Shares differ by one slot at most, and adding or removing a shard
moves little besides its own share. A document hashes to a slot; the small table
is broadcast, so its shard is one lookup away and no row is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.frames import own_column
from leafline.sources.tables import read_table

#: Slots of the table: a prime well above a hundred times the number of shards.
TABLE_SLOTS = 65_537
SHARDS = tuple(f"shard-{k:03d}" for k in range(128))


def fill_table(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """The index of the shard that holds each slot; ``slots`` is a prime above the number of shards."""
    if not 0 < len(shards) < slots or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime above the number of shards, and there must be a shard")
    if len(set(shards)) < len(shards):
        raise ValueError("shard names must differ")
    cursors = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        cursors.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    table: list[int] = [-1] * slots
    for turn in range(slots):
        cursor = cursors[turn % len(shards)]
        while table[cursor[0]] >= 0:
            cursor[0] = (cursor[0] + cursor[1]) % slots
        table[cursor[0]] = turn % len(shards)
    return table


def assign_shards(docs: DataFrame, key: str, shards: Sequence[str] = SHARDS, slots: int = TABLE_SLOTS, into: str = "shard") -> DataFrame:
    """``docs`` with the name of each row's shard in ``into``, which replaces a column of that name.

    Equal keys share a shard; null keys share one too. Every row stays.
    """
    slot, place = own_column("slot"), own_column("place")
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",").cast("array<int>")
    lookup = docs.sparkSession.range(1).select(F.posexplode(table).alias(slot, place)).select(slot, names[F.col(place)].alias(place))
    rows = docs.withColumn(slot, F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    placed = rows.join(F.broadcast(lookup), slot)  # one row per slot
    return placed.select(*[c for c in docs.columns if c.lower() != into.lower()], F.col(place).alias(into))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its shard, by doc_id."""
    return assign_shards(read_table(spark, base_dir, "documents"), "doc_id")
