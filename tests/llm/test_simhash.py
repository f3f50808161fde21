"""Near-duplicate grouping against a brute-force version."""

import random
import re

import numpy as np
import pytest
import xxhash

from tessera.llm import simhash
from tessera.llm.components import connected_components


def _fingerprint(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(nodes, near):
    """Smallest index reachable from each node, by search."""
    root = [None] * len(nodes)
    for i in range(len(nodes)):
        todo = [i] if root[i] is None else []
        while todo:
            at = todo.pop()
            root[at] = i
            todo += [j for j in range(len(nodes)) if root[j] is None and near(nodes[at], nodes[j])]
    return root


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "two Words", "A b C d É e f", "a " * 5000, "x\x0by\x0cz w\r\nq \U0001f600 r"])
def test_fingerprint_of_odd_texts(text):
    assert simhash.text_fingerprint(text) % 2**64 == _fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bucket_roots_match_search(radius):
    rng = random.Random(radius)
    prints, buckets = [], []
    for bucket, size in enumerate([1, 2, 70, 1, 200, 5]):
        seeds = [rng.getrandbits(64) for _ in range(max(1, size // 8))]
        for _ in range(size):
            value = rng.choice(seeds)
            for _ in range(rng.randrange(5)):
                value ^= 1 << rng.randrange(64)
            prints.append(value)
            buckets.append(bucket)
    expected = _groups(list(zip(buckets, prints)), lambda a, b: a[0] == b[0] and (a[1] ^ b[1]).bit_count() <= radius)
    found = simhash.bucket_roots(np.array(buckets), np.array(prints, np.uint64).view(np.int64), radius, step=50)
    assert found.tolist() == expected


@pytest.mark.parametrize("radius,most", [(2, 8192), (2, 3), (3, 3), (1, 3)])
def test_links_connect_the_same_components(spark, radius, most):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(12)]
    values = set(base)
    for _ in range(150):
        value = rng.choice(base)
        for _ in range(rng.randrange(1, 6)):
            value ^= 1 << rng.randrange(64)
        values.add(value)
    values = sorted(v - 2**64 if v >> 63 else v for v in values)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(simhash.fingerprint_links(prints, radius, most)).collect()}
    found = [values.index(roots.get(v, v)) for v in values]
    assert found == _groups(values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= radius)


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, size int")


def test_groups_and_survivors(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    long = " ".join(rng.choice(words) for _ in range(3000))
    rows = [(7, long, "x", 1), (3, long.upper(), "y", 2), (9, long + " tail", "z", 3), (5, "quite another text", None, 4),
            (None, None, None, 5), (2, "", None, 6), (4, " \n ", None, 7), (5, "quite another text", None, 4)]
    docs = _docs(spark, rows)
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(7, 3), (3, 3), (9, 3), (5, 5), (None, 2), (2, 2), (4, 2)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(2, "", None, 6), (3, long.upper(), "y", 2), (5, "quite another text", None, 4)]


def test_empty_table(spark):
    assert simhash.near_duplicates(_docs(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(_docs(spark, [])).collect() == []
