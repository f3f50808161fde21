import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import bookmarks as bm
from tessera.operators import cdc, versions

COLS = "id int, name string, val int"


def _history(spark, images):
    rows = [(v, *r) for v, image in images.items() for r in image]
    return spark.createDataFrame(rows, f"version bigint, {COLS}")


def _multiset(df, cols=("id", "name", "val")):
    from collections import Counter

    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture
def history(spark):
    return _history(
        spark,
        {
            1: [(1, "a", 1), (2, "b", 1), (3, None, 1), (3, None, 1), (4, "d", 1)],
            2: [(1, "a", 1), (2, "b", 2), (3, None, 1), (3, None, 1), (5, "e", 1), (4, "d", 9)],
            3: [(1, "a", 1), (2, "b", 1), (3, None, 1), (5, "e", 1), (6, "f", 1), (4, "d", 9)],
        },
    )


def test_changelog_applied_to_old_gives_new(spark, history):
    log = cdc.changelog_between(history, 1, 3)
    rebuilt = cdc.replay_changelog(versions.image(history, 1), log)
    assert _multiset(rebuilt) == _multiset(versions.image(history, 3))


def test_multiset_semantics(spark, history):
    log = cdc.changelog_between(history, 2, 3)
    deletes = log.filter(F.col("_change_type") == "DELETE")
    assert _multiset(deletes.filter(F.col("id") == 3)) == {(3, None, 1): 1}
    assert set(log.select("_commit_snapshot_id").distinct().toPandas()["_commit_snapshot_id"]) == {3}
    assert set(log.select("_change_ordinal").distinct().toPandas()["_change_ordinal"]) == {0}


def test_net_changes_equals_summed_changelog(spark, history):
    direct = cdc.net_changes_between(history, 1, 3)
    summed = cdc.net_changes(cdc.changelog_between(history, 1, 3))
    cols = ("id", "name", "val", "_change_type")
    assert _multiset(direct, cols) == _multiset(summed, cols)
    assert _multiset(direct.filter(F.col("id") == 2), cols) == {}


def test_range_errors(spark, history):
    with pytest.raises(ValueError):
        cdc.changelog_between(history, 3, 1)
    with pytest.raises(ValueError):
        cdc.changelog_between(history, 1, 7)
    assert cdc.changelog_between(history, 2, 2).count() == 0


def test_effective_upserts_set_semantics(spark):
    log = spark.createDataFrame(
        [
            (1, "a", 2, "INSERT"), (1, "a", 1, "DELETE"),
            (2, "b", 5, "INSERT"), (2, "b", 5, "INSERT"),
            (3, "c", 1, "INSERT"), (3, "x", 1, "DELETE"),
            (4, None, 1, "INSERT"), (4, None, 3, "DELETE"),
        ],
        f"{COLS}, _change_type string",
    ).withColumn("_change_ordinal", F.lit(0)).withColumn("_commit_snapshot_id", F.lit(2).cast("bigint"))
    out = cdc.effective_upserts(log, ["val"])
    assert _multiset(out) == {(2, "b", 5): 2, (3, "c", 1): 1}
    with pytest.raises(ValueError):
        cdc.effective_upserts(log, ["id", "name", "val"])
    with pytest.raises(ValueError):
        cdc.effective_upserts(log.drop("_change_ordinal"), [])


def test_deleted_keys(spark, history):
    # Id 3 loses one of its two identical rows: the changelog sees a delete, the images
    # show the key is still there.
    from_log = cdc.deleted_keys(cdc.net_changes_between(history, 1, 3), ["id"])
    assert sorted(r.id for r in from_log.collect()) == [3]
    assert cdc.deleted_keys_between(history, 1, 3, ["id"]).count() == 0
    gone = cdc.deleted_keys_between(history, 2, 1, ["id"])
    assert sorted(r.id for r in gone.collect()) == [5]


def _commits(spark):
    return spark.createDataFrame(
        [
            ("t", 1, dt.datetime(2025, 1, 1)),
            ("t", 2, dt.datetime(2025, 2, 1, 0, 0, 0, 250000)),
            ("t", 3, dt.datetime(2025, 2, 1, 0, 0, 0, 870000)),
            ("u", 1, None),
            ("u", 2, None),
            ("w", 1, dt.datetime(2025, 1, 1)),
            ("w", 2, dt.datetime(2025, 1, 1)),
            ("w", 3, None),
        ],
        "table_name string, version bigint, committed_at timestamp_ntz",
    )


def test_current_versions(spark):
    cur = {r.table_name: r.version for r in versions.current_versions(_commits(spark)).collect()}
    assert cur == {"t": 3, "u": 2, "w": 2}


def test_version_as_of(spark):
    commits = _commits(spark)
    assert versions.version_as_of(commits, "t", dt.datetime(2025, 2, 1, 0, 0, 0, 500000)) == 2
    with pytest.raises(ValueError):
        versions.version_as_of(commits, "t", dt.datetime(2024, 1, 1))


def test_commit_times(spark):
    row = versions.commit_times(_commits(spark)).filter("table_name = 't' AND version = 2").first()
    assert row.committed_text == "2025-02-01 00:00:00"
    assert row.bound_ms == (int(dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc).timestamp()) + 1) * 1000


@pytest.mark.parametrize("text", ["1 day", "2 hours", "30 minutes", "7 days", "1 second"])
def test_parse_interval_ok(text):
    assert bm.parse_interval(text).total_seconds() > 0


@pytest.mark.parametrize("text", ["1day", "1 day extra", "1", "day", "1.5 days", ""])
def test_parse_interval_rejects(text):
    with pytest.raises(ValueError):
        bm.parse_interval(text)


def test_incremental_read_modes(spark, history):
    commits = spark.createDataFrame(
        [("t", 1, dt.datetime(2025, 1, 1)), ("t", 2, dt.datetime(2025, 1, 2)), ("t", 3, dt.datetime(2025, 1, 3))],
        "table_name string, version bigint, committed_at timestamp_ntz",
    )
    none = bm.empty_bookmarks(spark)
    first = bm.incremental_changelog(history, commits, none, "t", "c")
    assert first.mode == "full" and first.upper_version == 3 and first.rows.count() == 6
    at3 = bm.advance_bookmark(none, "t", "c", 3, dt.datetime(2025, 1, 4))
    assert bm.incremental_changelog(history, commits, at3, "t", "c").rows.count() == 0
    at1 = bm.advance_bookmark(none, "t", "c", 1, dt.datetime(2025, 1, 4))
    inc = bm.incremental_changelog(history, commits, at1, "t", "c", ["val"])
    assert inc.mode == "incremental"
    assert _multiset(inc.rows) == {(5, "e", 1): 1, (6, "f", 1): 1}
    twice = bm.advance_bookmark(at1, "t", "c", 3, dt.datetime(2025, 1, 5))
    assert twice.count() == 1 and twice.first().version == 3
    assert bm.drop_bookmark(twice, "t", "other").count() == 1
    with pytest.raises(ValueError):
        bm.advance_bookmark(none, "t", "c", None, dt.datetime(2025, 1, 4))


def test_pending_changes(spark):
    marks = spark.createDataFrame(
        [("t", "a", 3, None), ("t", "b", 1, None), ("nope", "c", 1, None)],
        "table_name string, consumer string, version bigint, tagged_at timestamp_ntz",
    )
    status = {r.consumer: (r.current, r.changed) for r in bm.pending_changes(marks, _commits(spark)).collect()}
    assert status == {"a": (3, False), "b": (3, True), "c": (None, False)}
