"""Placement of documents on shards through a lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns claiming the next free slot of their preference, so all
get equal parts, and a change in the set of shards moves few slots.  A
document's id is hashed to a slot; the table says which shard it is on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.tables import read_table

SLOTS = 65_537  # prime, far above the number of shards
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def claimed_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that claims each slot.

    A shard's preference starts at one hashed place and goes on in hashed
    steps; since the size is prime, it comes by every slot.
    """
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct, at least one, at most a slot each")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    at, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        owner[at[shard]] = shard
    return owner


def assign_shards(docs: DataFrame, shards: Sequence[str] = SHARDS,
                  slots: int = SLOTS) -> DataFrame:
    """Add ``shard`` to every document by its ``doc_id``.

    The table has one small row per slot, whatever the data, and is
    broadcast.  Equal ids go to the same shard, and so do all rows without an
    id.  A column of that name is replaced.
    """
    spark = docs.sparkSession
    rows = [(slot, shards[owner]) for slot, owner in
            enumerate(claimed_slots(shards, slots))]
    table = spark.createDataFrame(rows, "__slot long, __shard string")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots))
    return (docs.drop("shard").withColumn("__at", slot)
            .join(F.broadcast(table), F.col("__at") == F.col("__slot"))
            .withColumnRenamed("__shard", "shard").drop("__at", "__slot"))


def sharded_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, whole, with its shard."""
    return assign_shards(read_table(spark, data_dir, "documents"))
