"""Balance and stability of the shard lookup table."""

from collections import Counter

import pytest

from tessera.llm import sharding


def test_table_is_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    full = sharding.fill_table(names, 4001)
    share = Counter(full)
    assert len(share) == 20 and max(share.values()) - min(share.values()) <= 1
    fewer = sharding.fill_table(names[:-1], 4001)
    moved = sum(a != b for a, b in zip(full, fewer) if a != 19)
    assert moved < 0.1 * 4001


@pytest.mark.parametrize("names,size", [([], 7), (["a", "a"], 7), (["a"], 8), (list("abcdefgh"), 7)])
def test_bad_tables_are_refused(names, size):
    with pytest.raises(ValueError):
        sharding.fill_table(names, size)


def test_every_row_is_placed_by_key(spark):
    rows = [(i % 50, "x") for i in range(500)] + [(None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, shard string")
    out = sharding.place(docs, ["doc_id"], ["a", "b", "c"], 101).collect()
    assert len(out) == 503 and len({(r.doc_id, r.slot, r.shard) for r in out}) == 51
    assert {r.shard for r in out} == {"a", "b", "c"}
    assert sharding.place(docs.where("false"), ["doc_id"], ["a"], 101).collect() == []
