"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import keep


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each ``node`` of (node, other) pairs with the smallest of its others and itself."""
    return pairs.groupBy("node").agg(F.min("other").alias("low")).select(
        "node", F.least("node", "low").alias("low")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest neighbour."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (
        both.join(_to_smallest(both), "node")
        .where("other > node")
        .select(F.col("other").alias("node"), F.col("low").alias("other"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    lowest = _to_smallest(down)
    return (
        down.join(lowest, "node")
        .select(F.col("other").alias("node"), F.col("low").alias("other"))
        .where("node != other")
        .unionByName(lowest.select("node", F.col("low").alias("other")))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links``, root being its component's smallest.

    ``links`` has two columns of one type, ``node`` and ``other``; repeated links, loops and
    either direction are fine, nulls are left out. Stars are merged alternately around larger
    and smaller neighbours (Kiveris et al., 2014) until nothing changes, in about as many
    steps as the logarithm of the longest path. Nodes with many links are pre-aggregated, and
    joins keep one row per node on one side, so Spark can split them.
    """
    found = keep(links.dropna().where("node != other").distinct(), "links")
    mark = None
    while True:
        now = found.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        found = keep(_small_star(_large_star(found)), "links")
    roots = found.select("other").distinct().select(F.col("other").alias("node"), F.col("other").alias("root"))
    return found.select("node", F.col("other").alias("root")).unionByName(roots)
