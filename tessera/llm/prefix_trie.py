"""The trie of conversations that start alike, after some borrow the first turns of another.

What precedes a turn is described by three numbers: how many turns, their words, and a hash
product. Two such descriptions in a row combine into one, whatever stood between them before.
So a conversation that takes its head from another and goes on with its own turns gets the
description of every prefix from those of the two originals; no rebuilt text is ever made.
Equal prefixes then meet in one group, and references to the content of their last turns
prove that they are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import keep, words
from tessera.sources.tables import read_dataset_table

_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def power(factor: int, exponents: np.ndarray) -> np.ndarray:
    """``factor`` to each exponent, modulo 2**64."""
    out, square, left = np.ones(len(exponents), np.uint64), factor, exponents.copy()
    while left.any():
        out = np.where(left & 1, out * np.uint64(square), out)
        square, left = square * square % (1 << 64), left >> 1
    return out


def combine(factor: int, first: np.ndarray, second: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """Hash product of two stretches in a row, the second of ``turns`` turns."""
    return first * power(factor, turns) + second


def products(factor: int, conv: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position from 1 in its conversation, and hash product up to there, of turns in order."""
    first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
    start = np.repeat(first, np.diff(np.append(first, len(conv))))
    powers = np.full(len(conv) + 1, factor, np.uint64)
    inverse = np.full(len(conv) + 1, pow(factor, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
    sums = np.append(np.uint64(0), np.cumsum(turn * inverse[:-1], dtype=np.uint64))
    at = np.arange(len(conv))
    return at - start + 1, (sums[at + 1] - sums[start]) * powers[at]


def _numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(c).to_numpy(zero_copy_only=False) for c in names]


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    signed = [c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int64) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in signed], names=names.split())


def prefixes(turns: DataFrame, factor: int) -> DataFrame:
    """``conv_id``, ``at`` (from 1), ``hash`` and ``words`` up to there, ``own`` words and ``turn``,
    the reference to the content, of every turn.

    Turns are dealt by ranges of their order, so that a long conversation lies in many tasks.
    Each task describes its stretch; a conversation cut by the end of a task goes on from what
    the task before found. At most one is cut per task, so the driver gets two rows per task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    marked = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("place"),
        F.xxhash64(role, text).alias("value"), F.xxhash64(F.lit(1), text, role).alias("turn"),
        F.size(words(text)).cast("long").alias("own"), F.monotonically_increasing_id().alias("row"),
    )
    order = ["conv_id", "place", "value", "row"]
    ordered = marked.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("task", F.spark_partition_id().cast("long"))
    names = "conv_id task at hash words own turn"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            conv, task, value, own, turn = _numbers(batch, "conv_id", "task", "value", "own", "turn")
            at, product = products(factor, conv, value.view(np.uint64))
            total = np.cumsum(own)
            total -= (total - own)[np.arange(len(at)) - at + 1]
            if last is not None and last[0] == conv[0]:
                n = np.count_nonzero(conv == conv[0])
                product[:n] = combine(factor, last[2], product[:n], at[:n])
                at[:n] += last[1]
                total[:n] += last[3]
            last = conv[-1], at[-1], product[-1], total[-1]
            yield _batch(names, conv, task, at, product, total, own, turn)

    schema = ", ".join(f"{c} long" for c in names.split())
    local = keep(ordered.mapInArrow(describe, schema), "turn-prefixes")
    ends = local.groupBy("conv_id", "task").agg(F.max(F.struct("at", "hash", "words")).alias("end"))
    cut = ends.groupBy("conv_id").agg(F.count("*").alias("n"), F.sort_array(F.collect_list(F.struct("task", "end"))).alias("ends"))
    before = {}
    for row in cut.where("n > 1").collect():
        so_far = (0, np.zeros(1, np.uint64), 0)
        for task, (at, product, total) in row["ends"]:
            before[row["conv_id"], task] = so_far
            here = np.array([product], np.int64).view(np.uint64)
            so_far = so_far[0] + at, combine(factor, so_far[1], here, np.array([at])), so_far[2] + total
    if not before:
        return local.drop("task")

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, task, at, product, total, own, turn = _numbers(batch, *names.split())
            product = product.view(np.uint64).copy()
            at, total = at.copy(), total.copy()
            for (c, t), (turns_before, hash_before, words_before) in before.items():
                here = (conv == c) & (task == t)
                if here.any():
                    product[here] = combine(factor, hash_before, product[here], at[here])
                    at[here] += turns_before
                    total[here] += words_before
            yield _batch(names, conv, task, at, product, total, own, turn)

    return keep(local.mapInArrow(move, schema), "turn-prefixes").drop("task")


def rebuilt_prefixes(turns: DataFrame, base: Column, head: Column, most: int, factor: int) -> DataFrame:
    """Every prefix of every rebuilt conversation, the empty one included.

    ``base`` and ``head`` are functions of ``conv_id``: the conversation whose first turns are
    taken, and how many, at most ``most``; the conversation's own turns after as many follow.
    """
    known = prefixes(turns, factor)
    entry = F.struct("at", "hash", "words", "own", "turn")
    convs = keep(
        known.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.when(F.col("at") <= most, entry))).alias("first"))
        .withColumns({"base": base, "skip": head.cast("long")}),
        "conversation-heads",
    )
    heads = convs.alias("c").join(
        convs.select(F.col("conv_id").alias("other"), F.col("first").alias("taken")), F.col("base") == F.col("other"), "left"
    )
    none = F.array().cast(convs.schema["first"].dataType)
    heads = keep(
        heads.select(
            "conv_id", "skip", F.slice(F.coalesce("taken", none), F.lit(1), F.col("skip").cast("int")).alias("head"),
            F.slice("first", F.lit(1), F.col("skip").cast("int")).alias("gone"),
        ),
        "conversation-heads",
    )
    last = lambda of, field: F.coalesce(F.get(F.col(of), F.size(of) - 1)[field], F.lit(0))
    join = known.join(
        heads.select(
            "conv_id", "skip", F.size("head").cast("long").alias("taken"), last("head", "hash").alias("head_hash"),
            last("gone", "hash").alias("gone_hash"), (last("head", "words") - last("gone", "words")).alias("more"),
        ),
        "conv_id",
    ).where("at > skip")
    names = "conv_id depth hash words own turn"

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, at, total, own, turn, skip, taken, more = _numbers(batch, "conv_id", "at", "words", "own", "turn", "skip", "taken", "more")
            product, first, gone = (c.view(np.uint64) for c in _numbers(batch, "hash", "head_hash", "gone_hash"))
            suffix = product - combine(factor, gone, np.uint64(0), at - skip)
            yield _batch(names, conv, at - skip + taken, combine(factor, first, suffix, at - skip), total + more, own, turn)

    schema = ", ".join(f"{c} long" for c in names.split())
    zero = F.lit(0).cast("long")
    return (
        join.mapInArrow(rebuild, schema)
        .unionByName(heads.select("conv_id", F.inline("head")).withColumnRenamed("at", "depth"))
        .unionByName(heads.select("conv_id", *(zero.alias(c) for c in names.split()[1:])))
    )


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids that end at each node, fed to it one by one, never as a list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = state = None
        for batch in batches:
            out = []
            for owner, depth, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if (owner, depth) != key:
                    if key:
                        out.append((*key, state.hexdigest()))
                    key, state = (owner, depth), hashlib.sha256(str(conv).encode())
                else:
                    state.update(b",%d" % conv)
            yield pa.RecordBatch.from_pylist([dict(zip(("owner", "depth", "ends"), r)) for r in out], schema=result)
        if key:
            yield pa.RecordBatch.from_pylist([dict(zip(("owner", "depth", "ends"), (*key, state.hexdigest())))], schema=result)

    result = pa.schema([("owner", pa.int64()), ("depth", pa.int64()), ("ends", pa.string())])
    dealt = ends.select("owner", "depth", "conv_id").repartition("owner", "depth").sortWithinPartitions("owner", "depth", "conv_id")
    return dealt.mapInArrow(run, "owner long, depth long, ends string")


def conversation_trie(turns: DataFrame, base: Column, head: Column, most: int) -> DataFrame:
    """Nodes of the trie of rebuilt conversations; see ``rebuilt_prefixes`` for the arguments.

    ``turns`` has whole-number ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by number, null first,
    those of equal number by content; a null role or text is empty; rows without ``conv_id``
    belong to no conversation and are left out. A node is named by its smallest member
    ``conv_id`` and its ``depth``. The others are ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (words that need not be stored twice in its subtree) and
    ``ends_sha256`` of the members that end there. An empty table has no nodes.

    A conversation is the smallest member of all nodes below some depth of its path. It shares
    the turns above with smaller ones, so each node's sums are sums over the members' shares.
    """
    for factor in _FACTORS:
        paths = keep(rebuilt_prefixes(turns, base, head, most, factor), "rebuilt-prefixes")
        nodes = keep(
            paths.groupBy("depth", "hash").agg(
                F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), (F.min("turn") != F.max("turn")).alias("mixed")
            ),
            "trie-nodes",
        )
        if nodes.where("mixed").isEmpty():
            break
    else:
        raise RuntimeError("different prefixes share a hash under every factor")
    placed = keep(paths.join(nodes.drop("mixed"), ["depth", "hash"]).drop("hash", "turn"), "placed-prefixes")
    other = F.col("owner") != F.col("conv_id")
    convs = placed.groupBy("conv_id").agg(
        F.max("depth").alias("turns"), F.coalesce(F.max(F.when(other, F.col("depth"))), F.lit(-1)).alias("shared"),
        F.max_by("owner", F.when(other, F.col("depth"))).alias("from"), F.max(F.when(other, F.col("words"))).alias("shared_words"),
    )
    convs = keep(convs, "conversation-shares")
    grown = convs.where("turns > shared")
    branches = keep(
        grown.where("shared >= 0").groupBy(F.col("from").alias("owner"), F.col("shared").alias("depth")).agg(F.count("*").alias("branches")),
        "trie-branches",
    )
    leaves = grown.select(F.col("conv_id").alias("owner"), F.col("turns").alias("depth")).join(branches, ["owner", "depth"], "left_anti")
    traits = keep(
        convs.join(leaves.select(F.col("owner").alias("conv_id"), F.lit(1).alias("leaf")), "conv_id", "left").fillna(0, ["leaf"]), "conversation-shares"
    )
    guests = placed.where(other).select("conv_id", "owner", "depth").join(traits.select("conv_id", "leaf", "shared_words"), "conv_id")
    sums = guests.groupBy("owner", "depth").agg(F.sum("leaf").alias("leaves"), F.sum("shared_words").alias("shares"))
    ends = traits.select(F.when(F.col("turns") > F.col("shared"), F.col("conv_id")).otherwise(F.col("from")).alias("owner"), F.col("turns").alias("depth"), "conv_id")
    node = placed.where(~other).drop("conv_id").join(
        traits.select(F.col("conv_id").alias("owner"), "turns", "shared", "from", "leaf"), "owner"
    )
    for more in (branches, sums, _digests(ends)):
        node = node.join(more, ["owner", "depth"], "left")
    count = lambda name: F.coalesce(name, F.lit(0))
    return node.select(
        F.col("owner").alias("conv_id"), "depth",
        F.when(F.col("depth") == 0, None).when(F.col("depth") == F.col("shared") + 1, F.col("from")).otherwise(F.col("owner")).alias("parent_conv_id"),
        "n_convs", (count("branches") + (F.col("depth") < F.col("turns")).cast("long")).alias("n_children"),
        (count("leaves") + F.col("leaf")).alias("n_leaves"),
        (count("shares") - (F.col("n_convs") - 1) * (F.col("words") - F.col("own"))).alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trie of the dataset's conversations, each begun with up to 3 turns of the first of its twenty."""
    conv = F.col("conv_id")
    return conversation_trie(
        read_dataset_table(spark, sf_dir, "conversations"), conv - conv % 20, F.crc32(conv.cast("string")) % 4, 3
    )
