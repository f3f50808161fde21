"""Placing rows on shards through a permutation-filled lookup table."""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_dataset_table

#: Slots of the lookup table: a prime, at least a hundred times the number of shards.
TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Index of the shard that owns each of ``size`` slots.

    Every shard prefers the slots in an order of its own, given by its name: from a first
    slot in equal steps, which visit all since ``size`` is prime. In turn each shard claims
    the free slot it likes best. Shares differ by one slot at most, and a shard that comes or
    goes moves few slots between the others.
    """
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= size:
        raise ValueError("shard names must be distinct, and no more than slots")
    if size < 2 or size > 1 << 20 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime up to 2^20")
    at = [xxhash.xxh64_intdigest(s, 1) % size for s in shards]
    step = [xxhash.xxh64_intdigest(s, 2) % (size - 1) + 1 for s in shards]
    table, free = [-1] * size, size
    while free:
        for i in range(len(shards)):
            while table[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            table[at[i]] = i
            free -= 1
            if not free:
                break
    return table


def place(rows: DataFrame, key: Sequence[str | Column], shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``, looked up by the hash of the ``key`` columns.

    The table of ``size`` slots is broadcast; its size does not depend on the data. Rows of
    equal keys share a shard, null keys included. Columns ``slot`` and ``shard`` are replaced.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(fill_table(shards, size))], "slot int, shard string"
    )
    keyed = rows.withColumn("slot", F.pmod(F.xxhash64(*key), F.lit(size)).cast("int")).drop("shard")
    return keyed.join(F.broadcast(table), "slot").select(*[c for c in rows.columns if c not in ("slot", "shard")], "slot", "shard")


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 512) -> DataFrame:
    """Shard of every document of the dataset, by its id."""
    docs = read_dataset_table(spark, sf_dir, "documents").select("doc_id")
    return place(docs, ["doc_id"], [f"shard-{i:05d}" for i in range(shards)])
