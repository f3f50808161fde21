"""Mixing sources to target weights by fitting document lengths to a word budget."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shared import keep, words
from tessera.sources.tables import read_dataset_table

_BUCKETS = 1024


def share_budget(sizes: list[int], weights: list[int], most: int = 3) -> list[Fraction]:
    """Shares of the summed sizes by weight, none above ``most`` times its own size.

    What a source cannot take is shared among the others by weight, until none is above.
    """
    target, open_, rest = [Fraction(0)] * len(sizes), set(range(len(sizes))), Fraction(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        share = {i: rest * weights[i] / total for i in open_}
        full = {i for i in open_ if share[i] > most * sizes[i]}
        for i in full or open_:
            target[i] = Fraction(most * sizes[i]) if full else share[i]
        if not full:
            break
        open_ -= full
        rest -= sum(target[i] for i in full)
    return target


def fit_lengths(count: dict[int, int], budget: int, window: int = 1 << 16) -> dict[int, int]:
    """How many documents of each length to take so that their lengths sum up to ``budget``.

    ``count`` has the documents of each positive length. A like share of every length comes
    first. The rest, brought down to about ``window`` by the longest that fit, is a bounded
    knapsack: a bit set of the sums that can be reached, over lengths in powers of two, short
    lengths first, until the budget is met. Without an exact sum the nearest one wins.
    """
    total = sum(n * c for n, c in count.items())
    if budget <= 0 or not total:
        return {}
    take = {n: min(c, c * budget // total) for n, c in count.items()}
    left = budget - sum(n * k for n, k in take.items())
    for n in sorted(count, reverse=True):
        more = min(count[n] - take[n], max(0, left - window) // n)
        take[n] += more
        left -= n * more
    spare = sorted(n for n in count if count[n] > take[n])
    if not spare or left <= 0:
        return take
    limit = (1 << (left + spare[0] + 1)) - 1
    sums, steps = 1, []
    for n in spare:
        free, part = count[n] - take[n], 1
        while free and n * part <= left + spare[0] and not sums >> left & 1:
            part = min(part, free)
            steps.append((n, part, sums))
            sums |= sums << n * part & limit
            free, part = free - part, part * 2
        if sums >> left & 1:
            break
    under = (sums & ((1 << (left + 1)) - 1)).bit_length() - 1
    over = sums >> left
    above = left + (over & -over).bit_length() - 1 if over else None
    at = above if above is not None and above - left < left - under else under
    for n, part, before in reversed(steps):
        if not before >> at & 1:
            take[n] += part
            at -= n * part
    return take


def _order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Measured documents and, per source and length, what the mix takes.

    Sources in order of code points, null last, weigh ``weights`` in turn and share as many
    words as all documents have; none gets over ``most`` times its own. The first table has
    ``doc_id``, ``source``, ``size`` (words) and ``order`` of every document, the second
    ``source``, ``size``, ``source_size``, ``target``, ``copies`` (of each document) and
    ``cut``: those with an ``order`` up to it are taken once more. One row per source, with
    its total, reaches the driver; lengths are counted and fitted in tasks.
    """
    spark = docs.sparkSession
    sized = keep(
        docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), _order(seed).alias("order")),
        "document-sizes",
    )
    sources = sorted(
        map(tuple, sized.groupBy("source").agg(F.sum("size")).collect()), key=lambda r: (r[0] is None, r[0] or "")
    )
    targets = share_budget([n for _, n in sources], [weights[i % len(weights)] for i in range(len(sources))], most)
    budget = spark.createDataFrame(
        [(s, n, float(t), int(t // n) if n else 0, round(t % n) if n else 0) for (s, n), t in zip(sources, targets)],
        "from string, source_size long, target double, copies int, rest long",
    )
    slot = F.shiftright("order", 54)
    slots = sized.groupBy("source", "size", slot.alias("slot")).agg(F.count("*").alias("n"))
    lengths = slots.groupBy("source", "size").agg(F.sum("n").alias("n")).join(
        F.broadcast(budget), F.col("source").eqNullSafe(F.col("from"))
    ).drop("from")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        some = pdf[pdf["size"] > 0]
        taken = fit_lengths(dict(zip(some["size"].tolist(), some["n"].tolist())), int(pdf["rest"].iloc[0]))
        return pdf.assign(once=[taken.get(n, 0) for n in pdf["size"]]).drop(columns=["rest", "n"])

    plan = keep(
        lengths.groupBy("source").applyInPandas(
            fit, "source string, size long, source_size long, target double, copies int, once long"
        ),
        "length-plan",
    )
    same = lambda a, b: a["source"].eqNullSafe(b["source"]) & (a["size"] == b["size"])
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("slot")) - F.col("n")
    counted, wanted = slots.withColumn("before", before).alias("c"), plan.where("once > 0").alias("p")
    edge = counted.join(wanted, same(counted, wanted)).where("before < once and once <= before + n").select(
        "c.source", "c.size", "slot", (F.col("once") - F.col("before")).alias("nth")
    ).alias("e")
    rows = sized.select("source", "size", "order", slot.alias("slot")).alias("r")
    inside = rows.join(edge, same(rows, edge) & (F.col("r.slot") == F.col("e.slot"))).select("r.source", "r.size", "order", "nth")
    cuts = (
        inside.withColumn("at", F.row_number().over(Window.partitionBy("source", "size").orderBy("order")))
        .where("at = nth").select("source", "size", F.col("order").alias("cut")).alias("k")
    )
    plan = plan.alias("p")
    full = plan.join(cuts, same(plan, cuts), "left").select("p.source", "p.size", "source_size", "target", "copies", "cut")
    return sized, keep(full, "mix-plan")


def _apply(rows: DataFrame, plan: DataFrame, size: str, source: str, order: str) -> DataFrame:
    """``rows`` with the plan's columns and ``_taken``, the number of copies of each."""
    plan = plan.select(*(F.col(c).alias(f"_{c}") for c in plan.columns))
    times = F.col("_copies") + F.coalesce(F.col(order) <= F.col("_cut"), F.lit(False)).cast("int")
    return rows.join(plan, F.col(source).eqNullSafe(F.col("_source")) & (F.col(size) == F.col("_size"))).withColumn("_taken", times)


def mix_sizes(docs: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words of every document.

    See ``plan_mix`` for the options. A null or blank text has size 0 and adds nothing. Rows
    equal in ``doc_id`` and ``text`` are taken alike. An empty table gives an empty result.
    """
    sized, plan = plan_mix(docs, **options)
    return _apply(sized, plan, "size", "source", "order").select(
        "doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("size") * F.col("_taken")).alias("taken"),
    )


def mix_documents(docs: DataFrame, seed: int = 42, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, all columns as they were."""
    _, plan = plan_mix(docs, seed=seed, **options)
    rows = docs.select(
        "source", F.size(words(F.col("text"))).cast("long").alias("size"), _order(seed).alias("order"), F.struct("*").alias("row")
    )
    taken = _apply(rows, plan, "size", "source", "order").where("_taken > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("_taken")))).select("row.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes of every document of the dataset."""
    return mix_sizes(read_dataset_table(spark, sf_dir, "documents"))
