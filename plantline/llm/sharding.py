"""Placement of rows on shards by a permutation-filled lookup table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_table(shards: Sequence[str], slots: int) -> np.ndarray:
    """Shard number of each of ``slots`` slots (a prime number, well above the number of shards).

    Every shard prefers the slots in an order of its own: it starts at an offset and moves on by a
    fixed step, which reaches every slot because their number is prime.  The shards take turns, each
    claiming the first free slot of its order.  Shares differ by one slot at most, and when a shard
    joins or leaves, few slots change hands among the others.
    """
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots:
        raise ValueError("shard names must be distinct, at least one, and no more than there are slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    position = [xxhash.xxh64_intdigest(s, seed=1) % slots for s in shards]
    step = [xxhash.xxh64_intdigest(s, seed=2) % (slots - 1) + 1 for s in shards]
    owner, free = np.full(slots, -1, dtype=np.int32), slots
    while free:
        for i in range(min(len(shards), free)):
            while owner[position[i]] >= 0:
                position[i] = (position[i] + step[i]) % slots
            owner[position[i]] = i
            free -= 1
    return owner


def assign_shards(rows: DataFrame, key: str, shards: Sequence[str], slots: int = 65537) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by its key alone.

    Equal keys share a shard; a null key has a fixed slot like any other.  The table has one small
    row per slot, whatever the data, so it is broadcast.  Columns of ``rows`` named ``slot`` or
    ``shard`` are replaced.
    """
    owner = lookup_table(shards, slots)
    table = rows.sparkSession.createDataFrame(
        [(i, shards[o]) for i, o in enumerate(owner.tolist())], "slot int, shard string")
    placed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")
