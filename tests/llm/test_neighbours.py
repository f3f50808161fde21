"""Nearest neighbours against brute force."""

import math
import random

import numpy as np
import pytest

from tessera.llm import neighbours


def _rows(seed):
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(60)] + [(2000 + i, [1.0, 2.0, 3.0]) for i in range(4)]
    return rows + [(3000, None), (3001, []), (3002, [0.0] * 8), (3003, [math.nan] * 8), (3004, [math.inf] + [0.0] * 7),
                   (3005, [None] + [1.0] * 7), (None, [1.0] * 8)]


def _brute(rows, queries, k):
    good = {i: v for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in queries:
        if q in good:
            near = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
            out |= {(q, rank, i): -s for rank, (s, i) in enumerate(sorted((round(s, 12), i) for s, i in near)[:k], 1)}
    return out


@pytest.mark.parametrize("blocks", [{}, {"query_rows": 7, "candidate_rows": 50}])
def test_nearest_matches_brute_force(spark, blocks):
    rows = _rows(1)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    asked = table.where("vec_id % 5 = 0")
    got = neighbours.nearest(table, asked.union(asked), k=20, **blocks).collect()
    expected = _brute(rows, {r.vec_id for r in asked.collect()}, 20)
    assert {(r.query_id, r.rank, r.vec_id): r.score for r in got} == pytest.approx(expected, abs=1e-9)
    assert len(got) == len(set(got))


def test_rows_of_the_own_id_take_no_places():
    ids = np.array([1, 1, 1, 1, 2, 3, 4, 1, 1, 1, 5])
    vectors = np.array([[1.0, 0.0]] * 7 + [[3.0, 0.0], [4.0, 0.0], [5.0, 0.0], [0.5, 0.0]])
    assert neighbours.nearest_in_tile(ids[:1], vectors[:1], ids, vectors, 2) == [(1, 2, 1.0), (1, 3, 1.0)]


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(none, none).collect() == []
