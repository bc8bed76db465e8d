"""Placement of documents on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own. The shards take turns, each claiming the first
free slot of its order, until the table is full. Shards get equal parts of the slots, and when one is added or removed
most slots keep their owner, so few documents move.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Prime number of slots, well over a hundred for each shard.
SLOTS = 65537


def slot_owners(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Position in ``shards`` of the shard that owns each slot. The order of the names doesn't matter for who owns what."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be one or more different names, at most one per slot")
    turns = sorted(range(len(shards)), key=lambda s: shards[s])
    at = [zlib.crc32(f"{name}/offset".encode()) % slots for name in shards]
    step = [zlib.crc32(f"{name}/step".encode()) % (slots - 1) + 1 for name in shards]
    owners, free = [-1] * slots, slots
    while free:
        for s in turns[:free]:
            while owners[at[s]] >= 0:
                at[s] = (at[s] + step[s]) % slots
            owners[at[s]] = s
            free -= 1
    return owners


def place(docs: DataFrame, shards: list[str], id_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add slot and shard to every document; input columns of these names are replaced.

    The slot follows from the id alone, so repeated ids share a shard. Rows without an id are spread by all of their columns.
    The table of owners has ``slots`` rows, whatever the number of documents, and is broadcast. No documents give no rows.
    """
    rows = ", ".join(f"({slot}, {owner})" for slot, owner in enumerate(slot_owners(shards, slots)))
    names = F.array(*map(F.lit, shards))
    owners = docs.sparkSession.sql(f"select * from values {rows} as t(slot, owner)").select(
        F.col("slot").cast("long").alias("slot"), names[F.col("owner")].alias("shard"))
    docs = docs.drop("slot", "shard")
    key = F.when(F.col(id_col).isNull(), F.xxhash64(*docs.columns)).otherwise(F.xxhash64(id_col))
    return docs.withColumn("slot", F.pmod(key, F.lit(slots))).join(F.broadcast(owners), "slot").select(
        *docs.columns, "slot", "shard")


def sharded_documents(spark, tables_dir: str, shards: int = 64) -> DataFrame:
    """Shard of every row of the ``documents`` table, with the size of its text: doc_id, n_chars, slot, shard."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    docs = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
    return place(docs, [f"shard-{i:04d}" for i in range(shards)])
