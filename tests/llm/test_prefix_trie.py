"""The prefix trie against one built from rebuilt texts. All chat turns are made up."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import prefix_trie as trie


def _expected(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    paths = {}
    for c, ts in own.items():
        head = zlib.crc32(str(c).encode()) % 4
        paths[c] = own.get(c - c % 20, [])[:head] + ts[head:]
    members, children = defaultdict(list), defaultdict(int)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        words = len(node[-1][1].encode().split()) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(convs) - 1) * words
            leaves[node[:d]] += not children[node]
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node)).encode()).hexdigest())
        for node, convs in members.items()
    )


def _trie(turns):
    conv = F.col("conv_id")
    return trie.conversation_trie(turns, conv - conv % 20, F.crc32(conv.cast("string")) % 4, 3)


def _found(turns):
    return sorted(tuple(-1 if v is None else v for v in r) for r in _trie(turns).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_one_of_rebuilt_texts(spark, seed):
    rng = random.Random(seed)
    said = ["hello there", "tell me more about it", "", None, "fine", "one two three four"]
    rows = []
    for c in rng.sample(range(200), 120):
        for t in range(rng.choice([1, 1, 2, 3, 5, 9])):
            rows.append((c, None if t == 0 and rng.random() < 0.2 else t, rng.choice(["user", "assistant", None]), rng.choice(said[: 2 + t])))
    rows += [rows[0]] * 3 + [(None, 0, "user", "no conversation"), (10**12, 4, "user", "far"), (45, 7, None, None)]
    turns = spark.createDataFrame([(*r, 5) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    assert _found(turns) == _expected(rows)


def test_long_conversations_lie_in_many_tasks(spark):
    rows = [(c, t, "user", f"turn {t} of it") for c in (3, 7, 20, 27) for t in range(3000 + c)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(8)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = trie.conversation_trie(turns, F.lit(0), F.lit(0), 3).select("conv_id", "depth", "n_convs", "saved_tokens").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    got = {(r.conv_id, r.depth): (r.n_convs, r.saved_tokens) for r in found}
    assert len(got) == 3028 and got[3, 3003][0] == 4
    assert got[3, 0] == (4, 4 * (3003 * 3 + 4 * 2 + 13)) and got[27, 3027] == (1, 0) and got[20, 3020][0] == 2


def test_products_combine():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 50).astype(np.uint64)
    whole = trie.products(5, np.zeros(50, int), values)[1]
    first, second = (trie.products(5, np.zeros(25, int), v)[1] for v in (values[:25], values[25:]))
    assert (trie.combine(5, first[-1:], second, np.arange(1, 26)) == whole[25:]).all()


def test_empty_table(spark):
    assert _trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
