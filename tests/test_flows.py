import datetime as dt

import pytest

from tessera import workspace
from tessera.plans import member_flows as flows
from tessera.sinks.keyed_tables import read_keyed_table
from tessera.sinks.tables import read_current_version, write_next_version

T = dt.datetime(2026, 1, 1)


@pytest.fixture
def setup(spark):
    history = spark.createDataFrame(
        [
            (1, 1, "a", dt.datetime(2025, 1, 1)), (1, 2, "b", dt.datetime(2025, 1, 1)),
            (2, 1, "a2", dt.datetime(2025, 2, 1)), (2, 2, "b", dt.datetime(2025, 1, 1)), (2, 3, "c", dt.datetime(2025, 2, 1)),
        ],
        "version bigint, member_id bigint, v string, updated_at timestamp_ntz",
    )
    commits = spark.createDataFrame(
        [("m", 1, dt.datetime(2025, 1, 10)), ("m", 2, dt.datetime(2025, 2, 10))],
        "table_name string, version bigint, committed_at timestamp_ntz",
    )
    area = workspace.new_area(spark, "flow")
    return history, commits, f"{area}/bookmarks", f"{area}/target"


def _rows(spark, root):
    return sorted(tuple(r) for r in read_current_version(spark, root).collect())


def test_first_run_then_rerun_then_restart(spark, setup):
    history, commits, marks, target = setup
    args = (spark, history, commits, marks, target, "m", "c", ["member_id"], [], T)
    first = flows.incremental_merge(*args)
    assert first.mode == "full" and first.version_read == 2
    assert _rows(spark, target) == [(1, "a2", dt.datetime(2025, 2, 1)), (2, "b", dt.datetime(2025, 1, 1)), (3, "c", dt.datetime(2025, 2, 1))]
    assert flows.incremental_merge(*args).mode == "unchanged"
    again = flows.restart_consumer(*args)
    assert again.mode == "full" and len(_rows(spark, target)) == 3


def test_incremental_merge_both_strategies(spark, setup):
    history, commits, marks, target = setup
    write_next_version(history.filter("version = 1").drop("version"), target, spark)
    write_next_version(
        spark.createDataFrame([("m", "c", 1, T)], "table_name string, consumer string, version bigint, tagged_at timestamp_ntz"),
        marks, spark,
    )
    out = flows.incremental_merge(spark, history, commits, marks, target, "m", "c", ["member_id"], [], T)
    assert out.mode == "incremental"
    assert [r[:2] for r in _rows(spark, target)] == [(1, "a2"), (2, "b"), (3, "c")]
    marks2 = marks + "_2"
    target2 = target + "_2"
    write_next_version(history.filter("version = 1").drop("version"), target2, spark)
    write_next_version(
        spark.createDataFrame([("m", "c", 1, T)], "table_name string, consumer string, version bigint, tagged_at timestamp_ntz"),
        marks2, spark,
    )
    by_date = flows.incremental_merge(
        spark, history, commits, marks2, target2, "m", "c", ["member_id"], [], T,
        strategy="date", date_col="updated_at", safety_interval="1 day",
    )
    assert by_date.mode == "incremental"
    assert [r[:2] for r in _rows(spark, target2)] == [(1, "a2"), (2, "b"), (3, "c")]


def test_kv_sync_puts_deletes_and_bookmarks(spark, setup):
    from tests.fakes import FileKVStore

    history, commits, marks, _ = setup
    store = FileKVStore(workspace.new_area(spark, "kvsync") + "/store")
    first = flows.kv_sync(spark, history, commits, marks, "m", "c", [], store, T, sleep=lambda s: None)
    assert sorted((r.member_id, r.action) for r in first.actions.collect()) == [(1, "put"), (2, "put"), (3, "put")]
    assert first.put.written == 3
    assert {r.pk for r in store.read(spark).collect()} == {"MEMBER#1", "MEMBER#2", "MEMBER#3"}
    again = flows.kv_sync(spark, history, commits, marks, "m", "c", [], store, T, sleep=lambda s: None)
    assert again.actions.count() == 0
    marks_at_1 = marks + "_at1"
    write_next_version(
        spark.createDataFrame([("m", "c", 1, T)], "table_name string, consumer string, version bigint, tagged_at timestamp_ntz"),
        marks_at_1, spark,
    )
    store2 = FileKVStore(workspace.new_area(spark, "kvsync") + "/store")
    store2.put_items([{"pk": "MEMBER#2", "sk": "PROFILE", "item_id": 2}])
    inc = flows.kv_sync(spark, history, commits, marks_at_1, "m", "c", [], store2, T, sleep=lambda s: None)
    assert sorted((r.member_id, r.action) for r in inc.actions.collect()) == [(1, "put"), (3, "put")]
    moved = read_current_version(spark, marks_at_1).filter("consumer = 'c'").first()
    assert moved.version == 2


def test_keyed_target_takes_changes_in_place(spark, setup):
    history, commits, marks, target = setup
    args = (marks, target, "m", "c", ["member_id"], [], T)
    first = flows.incremental_merge(spark, history, commits.where("version = 1"), *args, buckets=4)
    assert first.mode == "full" and read_keyed_table(spark, target).count() == 2
    assert flows.incremental_merge(spark, history, commits, *args, buckets=4).mode == "incremental"
    assert flows.incremental_merge(spark, history, commits, *args, buckets=4).mode == "unchanged"
    assert sorted(r[:2] for r in read_keyed_table(spark, target).collect()) == [(1, "a2"), (2, "b"), (3, "c")]
