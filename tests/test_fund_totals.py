"""Keyed tables and the refresh of fund totals, by hand-worked rows."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tessera import workspace
from tessera.plans import fund_totals as totals
from tessera.sinks import keyed_tables as keyed

T = dt.datetime(2026, 1, 1)
A = (1, "A", 2, 100)  # member, fund, dependants, salary
IMAGES = {
    1: [A, A, (1, "A", 0, 50), (2, "A", 1, 10), (3, "B", 4, 7), (4, "C", 0, 1), (5, "D", 3, 30), (6, "E", 0, 5)],
    # 2 removed, 3 moves to F (B ends), 1 loses one of its rows, 5 doubles its salary, 7 is new
    2: [(1, "A", 0, 50), (3, "F", 4, 7), (4, "C", 0, 1), (5, "D", 3, 60), (6, "E", 0, 5), (7, "A", 1, 1)],
    # 2 is restored, 1 leaves with its last row
    3: [(2, "A", 1, 10), (3, "F", 4, 7), (4, "C", 0, 1), (5, "D", 3, 60), (6, "E", 0, 5), (7, "A", 1, 1)],
}
WANTED = {
    1: {("A", 2, 3, 160), ("B", 1, 4, 7), ("C", 1, 0, 1), ("D", 1, 3, 30), ("E", 1, 0, 5)},
    2: {("A", 2, 1, 51), ("F", 1, 4, 7), ("C", 1, 0, 1), ("D", 1, 3, 60), ("E", 1, 0, 5)},
    3: {("A", 2, 2, 11), ("F", 1, 4, 7), ("C", 1, 0, 1), ("D", 1, 3, 60), ("E", 1, 0, 5)},
}


@pytest.fixture
def members(spark):
    history = spark.createDataFrame(
        [(*r, v) for v, rows in IMAGES.items() for r in rows],
        "member_id bigint, fund_code string, dependants int, salary int, version bigint",
    ).withColumn("salary", F.col("salary").cast("decimal(12,2)"))
    commits = spark.createDataFrame(
        [("m", v, dt.datetime(2025, v, 1)) for v in IMAGES], "table_name string, version bigint, committed_at timestamp_ntz"
    )
    return history, commits, workspace.new_area(spark, "totals")


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/*/*.parquet")}


def _run(spark, members, upto, **options):
    history, commits, area = members
    out = totals.refresh_fund_totals(spark, history, commits.where(f"version <= {upto}"), f"{area}/marks", f"{area}/t", "m", "gold", T, **options)
    return out.mode, {(r[0], r[1], r[2], int(r[3])) for r in totals.read_fund_totals(spark, f"{area}/t").collect()}


def test_refresh_equals_a_rebuild_whatever_changed(spark, members):
    # of 64 partitions, those of C and E hold no other fund; of 16 they would share those of F and B
    assert _run(spark, members, 1, buckets=64) == ("full", WANTED[1])
    files = _files(f"{members[2]}/t")
    assert _run(spark, members, 1) == ("unchanged", WANTED[1]) and _files(f"{members[2]}/t") == files
    assert _run(spark, members, 2) == ("incremental", WANTED[2])
    kept = _files(f"{members[2]}/t").items() & files.items()
    still = spark.read.parquet(*[f for f, _ in kept]).select("fund_code").collect()
    assert {"C", "E"} <= {r[0] for r in still} and not {"A", "B", "D"} & {r[0] for r in still}
    assert _run(spark, members, 3) == ("incremental", WANTED[3])
    assert _run(spark, members, 3, restart=True) == ("full", WANTED[3])


def test_changes_applied_again_after_a_crash_count_once(spark, members):
    history, _, area = members
    _run(spark, members, 1)
    changes = totals.total_changes(history, 1, 2)
    for _ in range(2):
        near, touched = keyed.rows_near(spark, f"{area}/t", totals.KEY, changes)
        keyed.replace_partitions(totals.apply_changes(near, changes, 2), f"{area}/t", totals.KEY, touched)
    assert _run(spark, members, 2) == ("incremental", WANTED[2])


def test_merge_of_few_keys_leaves_other_files(spark):
    path = workspace.new_area(spark, "keyed")
    rows = spark.range(500).selectExpr("id", "'old' v").unionByName(spark.sql("select cast(null as bigint) id, 'old' v"))
    keyed.create_keyed_table(rows, path, ["id"], buckets=16)
    files = _files(path)
    changes = spark.createDataFrame([(3, "new"), (None, "new"), (900, "one"), (900, "two")], "id bigint, v string")
    gone = spark.createDataFrame([(4,), (3,), (12345,)], "id bigint")
    for _ in range(2):
        assert keyed.merge_keys(changes, path, ["id"], gone) <= 5
    assert len(_files(path).items() & files.items()) >= 11
    got = sorted(map(tuple, keyed.read_keyed_table(spark, path).collect()), key=str)
    assert got == sorted([(i, "old") for i in range(500) if i not in (3, 4)] + [tuple(r) for r in changes.collect()], key=str)
    keyed.create_keyed_table(rows.limit(0), path, ["id"])
    assert keyed.read_keyed_table(spark, path).collect() == [] and keyed.read_keyed_table(spark, path + "x") is None


def test_upsert_creates_then_replaces_and_refuses_clashes(spark):
    path = workspace.new_area(spark, "keyed")
    frame = lambda *rows: spark.createDataFrame(rows, "id int, v string")
    keyed.upsert_keys(frame((1, "a"), (1, "a"), (None, "n")), path, ["id"])
    keyed.upsert_keys(frame((None, "m"), (2, "b")), path, ["id"])
    assert sorted(map(tuple, keyed.read_keyed_table(spark, path).collect()), key=str) == [(1, "a"), (2, "b"), (None, "m")]
    with pytest.raises(ValueError, match="twice"):
        keyed.upsert_keys(frame((1, "x"), (1, "y")), path, ["id"])
    keyed.upsert_keys(frame((1, "x"), (1, "y")), path, ["id"], order_by=["v"])
    assert keyed.read_keyed_table(spark, path).where("id = 1").first().v == "x"
