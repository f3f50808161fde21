"""Word budgets of sources and the documents that fill them."""

import itertools
import random

import pytest

from tessera.llm import source_mix as mix


def test_share_budget():
    assert mix.share_budget([100, 100, 100], [5, 2, 1]) == [187.5, 75, 37.5]
    assert [float(x) for x in mix.share_budget([10, 100, 100], [5, 2, 1])] == pytest.approx([30, 120, 60])
    assert mix.share_budget([0, 0], [5, 2]) == [0, 0]
    assert mix.share_budget([], []) == []


@pytest.mark.parametrize("seed", range(30))
def test_fit_lengths_finds_the_nearest_sum(seed):
    rng = random.Random(seed)
    count = {rng.randrange(1, 40): rng.randrange(1, 3) for _ in range(5)}
    items = [n for n, c in count.items() for _ in range(c)]
    budget = rng.randrange(sum(items) + 1)
    # With no like share beforehand (one word over all lengths at most) the knapsack is exact.
    sums = {sum(x) for k in range(len(items) + 1) for x in itertools.combinations(items, k)}
    take = mix.fit_lengths(count, budget)
    assert all(0 <= take.get(n, 0) <= c for n, c in count.items())
    got = sum(n * k for n, k in take.items())
    assert abs(got - budget) <= max(min(abs(s - budget) for s in sums), min(count))


def test_large_budgets_are_met_exactly():
    count = {n: 1000 // n + 1 for n in range(1, 3000)}
    total = sum(n * c for n, c in count.items())
    for budget in (1, 12_345, total // 2 + 1, total - 1, total):
        take = mix.fit_lengths(count, budget, window=1000)
        assert sum(n * k for n, k in take.items()) == budget


def _docs(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.choice([1, 2, 3, 5, 8, 40])), rng.choice(["a", "a", "a", "B", "é", None]), "x") for i in range(900)]
    rows += [(2000 + i, "same length", "a", None) for i in range(500)] + [(3000, None, "a", None), (None, "", "z", None), (3001, "only", "zz", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def test_mix_meets_targets_and_repeats(spark):
    docs = _docs(spark)
    rows = mix.mix_sizes(docs).collect()
    assert len(rows) == docs.count() and sorted(rows, key=str) == sorted(mix.mix_sizes(docs).collect(), key=str)
    source = {r.doc_id: r.source for r in docs.collect()}
    by = {}
    for r in rows:
        assert r["size"] == 0 == r.taken or r.taken % r["size"] == 0 and r.taken <= 3 * r["size"]
        by.setdefault(source[r.doc_id], []).append(r)
    names = ["B", "a", "z", "zz", "é", None]
    sizes = [sum(r["size"] for r in by[n]) for n in names]
    for name, size, target in zip(names, sizes, mix.share_budget(sizes, [5, 2, 1, 5, 2, 1])):
        assert {(r.source_size, r.target) for r in by[name]} == {(size, float(target))}
        assert abs(sum(r.taken for r in by[name]) - target) <= 1
    out = mix.mix_documents(docs)
    assert out.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in out.collect()) == sum(r.taken for r in rows)


def test_empty_table(spark):
    none = _docs(spark).where("false")
    assert mix.mix_sizes(none).collect() == [] and mix.mix_documents(none).collect() == []
