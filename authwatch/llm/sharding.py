"""Placing documents in shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming the first slot in its order that is
still free, until the table is full. A document's hash names a slot and the slot
its shard: shards get equal shares, and when a shard is added or lost, few other
documents move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.llm.storage import small_table

#: Slots; a prime far above the number of shards. Bounds the broadcast table.
SLOTS = 65_537


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[str]:
    """The shard of each slot."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names, at least one and no more than slots")
    turns = []
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        turns.append([int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:16]) % (slots - 1) + 1])
    table: list[str | None] = [None] * slots
    left = slots
    while True:
        for shard, turn in zip(shards, turns, strict=True):
            while table[turn[0]] is not None:
                turn[0] = (turn[0] + turn[1]) % slots
            table[turn[0]] = shard
            left -= 1
            if not left:
                return table


def place_in_shards(docs: DataFrame, shards: Sequence[str], key_cols: Sequence[str] = ("doc_id", "text"),
                    slots: int = SLOTS) -> DataFrame:
    """``docs`` plus ``slot`` and ``shard``, by a hash of ``key_cols``.

    Columns of ``docs`` with those names are replaced. Nulls are hashed like any
    value, equal rows go to the same shard, and an id that very many documents
    share still spreads, by their texts.
    """
    table = small_table(docs.sparkSession, enumerate(fill_table(shards, slots)), "slot int, shard string")
    slot = F.pmod(F.xxhash64(*key_cols), F.lit(slots)).cast("int")
    placed = docs.drop("shard").withColumn("slot", slot)
    return placed.join(F.broadcast(table), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write each shard as a folder ``shard=<name>`` below ``path``."""
    placed.drop("slot").write.partitionBy("shard").parquet(path)
