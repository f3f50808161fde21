import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from tessera import workspace
from tessera.sinks import kv
from tessera.sinks import tables
from tessera.sinks.errors import error_records, error_sample, read_error_log, row_json, write_error_log
from tests.fakes import FileKVStore


def _area(spark, name):
    return workspace.new_area(spark, name)


def test_overwrite_partitions_keeps_other_partitions(spark):
    path = _area(spark, "t") + "/p"
    old = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "id int, cat string")
    tables.overwrite_partitions(old, path, ["cat"])
    tables.overwrite_partitions(spark.createDataFrame([(10, "A")], "id int, cat string"), path, ["cat"])
    got = sorted((r.id, r.cat) for r in spark.read.parquet(path).collect())
    assert got == [(2, "B"), (3, "C"), (10, "A")]


def test_append_and_overwrite(spark):
    path = _area(spark, "t") + "/a"
    df = spark.createDataFrame([(1,), (2,)], "id int")
    tables.append_table(df, path)
    tables.append_table(df, path)
    assert spark.read.parquet(path).count() == 4
    tables.overwrite_table(df, path, num_partitions=3)
    assert spark.read.parquet(path).count() == 2


def test_merge_rows_replace_insert_keep(spark):
    target = spark.createDataFrame([(1, "old"), (1, "old2"), (2, "keep"), (None, "nullkey")], "id int, v string")
    source = spark.createDataFrame([(1, "new"), (3, "ins"), (None, "nullnew"), (3, "ins")], "id int, v string")
    merged = tables.merge_rows(target, source, ["id"])
    assert sorted((r.id or 0, r.v) for r in merged.collect()) == [(0, "nullnew"), (1, "new"), (2, "keep"), (3, "ins")]
    again = tables.merge_rows(merged, source, ["id"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
    clash = spark.createDataFrame([(1, "x"), (1, "y")], "id int, v string")
    with pytest.raises(ValueError):
        tables.merge_rows(target, clash, ["id"])
    ordered = tables.merge_rows(target, clash, ["id"], order_by=["v"])
    assert {r.v for r in ordered.filter("id = 1").collect()} == {"x"}


def test_versioned_merge_and_reset(spark):
    root = _area(spark, "t") + "/m"
    assert tables.reset_table(spark, root) is False
    tables.merge_upsert(spark, spark.createDataFrame([(1, "a")], "id int, v string"), root, ["id"])
    tables.merge_upsert(spark, spark.createDataFrame([(1, "b"), (2, "c")], "id int, v string"), root, ["id"])
    assert tables.table_versions(spark, root) == [1, 2]
    assert sorted(map(tuple, tables.read_current_version(spark, root).collect())) == [(1, "b"), (2, "c")]
    assert tables.reset_table(spark, root) is True
    current = tables.read_current_version(spark, root)
    assert current.count() == 0 and current.columns == ["id", "v"]


def test_write_files_by_day_null_partition(spark):
    path = _area(spark, "t") + "/d"
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 2, 3)), (2, None)], "id int, ts timestamp_ntz")
    tables.write_files(df, path, "ts")
    back = tables.read_files_by_day(spark, path, df.schema)
    assert sorted((r.id, r.day) for r in back.collect()) == [(1, dt.date(2025, 1, 2)), (2, None)]


def test_error_log_round_trip(spark):
    # Made-up error messages with quotes, tabs, CR and LF.
    msgs = ["it's 'quoted'", "tab\there", "cr\rhere", "lf\nhere", "  padded  "]
    df = spark.createDataFrame([(i, m) for i, m in enumerate(msgs)], "id bigint, m string")
    recs = error_records(df, F.lit(None).cast("string"), F.lit("step1"), row_json(["id"]), F.lit("2025-01-01 00:00:00.123456"), "m")
    path = _area(spark, "t") + "/errors"
    write_error_log(recs, path)
    write_error_log(recs, path)
    back = read_error_log(spark, path)
    assert back.count() == 10
    got = {r.row: r for r in back.collect()}
    assert got['{"id":0}'].error == "it's 'quoted'"
    assert got['{"id":2}'].error == "cr\rhere"
    assert got['{"id":3}'].error == "lf\\nhere"
    assert got['{"id":4}'].error == "  padded  "
    assert got['{"id":1}'].source == "UNKNOWN"
    assert got['{"id":1}'].dt == dt.datetime(2025, 1, 1, 0, 0, 0, 123456)


def test_error_log_keeps_every_text(spark):
    # Made-up texts that look like the log's own marks.
    texts = ["\\N", "\\\\N", "N", "\\N\r", "\\Nx", "", " ", "'", "''", "a\\", "\\n", None, "UNKNOWN", ",", "# x"]
    rows = [(t, t, t, t) for t in texts]
    df = spark.createDataFrame(rows, "source string, step string, row string, error string")
    path = _area(spark, "t") + "/errors"
    recs = error_records(df, "source", "step", F.col("row"), F.lit("2025-01-01 00:00:00"), "error")
    write_error_log(recs, path)
    back = read_error_log(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, recs.collect()), key=str)
    broken = spark.createDataFrame([("a\nb", "c\nd", "e\nf", "g\nh")], df.schema)
    write_error_log(error_records(broken, "source", "step", F.col("row"), F.lit(None), "error"), path + "2")
    assert [tuple(r) for r in read_error_log(spark, path + "2").collect()] == [("a\\nb", "c\\nd", "e\\nf", None, "g\\nh")]


def test_error_sample_bounds(spark):
    # Made-up log messages holding a made-up secret.
    df = spark.range(100).select(F.col("id").alias("log_id"), F.lit("secret=x").alias("message"))
    sample = error_sample(df, "log_id", ["log_id", "message"], redact_cols=["message"])
    assert sample.startswith('[{"log_id":0,"message":"[REDACTED]"}') and sample.count("log_id") == 10
    assert error_sample(None, "log_id", ["log_id"]) == "{}"
    assert error_sample(df.limit(0), "log_id", ["log_id"]) == "{}"


def _items(spark, rows):
    return spark.createDataFrame(
        rows, "item_id bigint, pk string, sk string, gsi1_pk string, op string, payload string, changed_at timestamp_ntz"
    )


def test_gzip_round_trip_and_empty(spark):
    df = _items(spark, [(1, "p", "s", None, "PUT", "", None), (2, "p", "t", None, "PUT", "ñandú ✓", None), (3, "p", "u", None, "PUT", None, None)])
    out = {r.item_id: r.payload_gz for r in kv.compress_payload(df).collect()}
    assert gzip.decompress(out[1]).decode() == ""
    assert gzip.decompress(out[2]).decode() == "ñandú ✓"
    assert out[3] is None


def test_size_guard_brute_force(spark):
    import random

    rng = random.Random(7)
    # Made-up payloads: compressible, incompressible and empty, around a small limit.
    payloads = ["a" * 5000, "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(3000)), "", None]
    rows = [(i, "CUST#1", f"S{i}", "G" if i % 2 else None, "PUT", p, None) for i, p in enumerate(payloads)]
    df = _items(spark, rows)
    limit = 1500
    got = {r.item_id: (r.item_size, r.accepted) for r in kv.guard_size(df, limit).collect()}
    for i, p in enumerate(payloads):
        size = len("pk") + len("CUST#1") + len("sk") + len(f"S{i}".encode())
        if i % 2:
            size += len("gsi1_pk") + 1
        if p is not None:
            size += len("payload") + len(gzip.compress(p.encode(), compresslevel=9, mtime=0))
        assert got[i] == (size, size <= limit)
    rejected = {r.item_id for r in kv.rejected_items(df, limit).collect()}
    assert rejected == {i for i, (s, ok) in got.items() if not ok}


def test_put_delete_truncate_with_throttling(spark):
    import random

    rng = random.Random(3)
    noise = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(2000))
    store = FileKVStore(_area(spark, "kv") + "/store", throttle_first=3)
    rows = [
        (1, "CUST#1", "A", None, "PUT", "x", dt.datetime(2025, 1, 1)),
        (2, "CUST#1", "A", None, "PUT", "y", dt.datetime(2025, 1, 2)),
        (3, "CUST#1", "B", "g", "PUT", "z", dt.datetime(2025, 1, 1)),
        (4, "CUST#2", "A", None, "PUT", noise, dt.datetime(2025, 1, 1)),
        (5, "CUST#3", "A", None, "PUT", "v", dt.datetime(2025, 1, 1)),
        (6, "CUST#3", "A", None, "PUT", "v2", dt.datetime(2025, 1, 1)),
    ]
    waits = []
    result = kv.load_items(_items(spark, rows), store, limit=300, sleep=waits.append)
    assert result.counts == kv.LoadCounts(written=3, failed=1)
    assert len(os.listdir(os.path.join(store.root, "_throttle"))) == 3
    held = {(r.pk, r.sk): r.item_id for r in store.read(spark).collect()}
    assert held == {("CUST#1", "A"): 2, ("CUST#1", "B"): 3, ("CUST#3", "A"): 6}
    kv.delete_keys(spark.createDataFrame([("CUST#1", "A"), ("CUST#9", "Z")], "pk string, sk string"), store, sleep=waits.append)
    assert {(r.pk, r.sk) for r in store.read(spark).collect()} == {("CUST#1", "B"), ("CUST#3", "A")}
    deleted = kv.truncate_store(spark, store, segments=4)
    assert {(r.pk, r.sk) for r in deleted.collect()} == {("CUST#1", "B"), ("CUST#3", "A")}
    assert store.read(spark).count() == 0
    assert kv.truncate_store(spark, store, segments=4).count() == 0


def test_retries_run_out(spark):
    store = FileKVStore(_area(spark, "kv") + "/store", throttle_first=100)
    rows = [(1, "CUST#1", "A", None, "PUT", "x", dt.datetime(2025, 1, 1))]
    with pytest.raises(Exception):
        kv.load_items(_items(spark, rows), store, sleep=lambda s: None)


def test_retry_waits_double(monkeypatch):
    waits = []
    calls = {"n": 0}

    def send():
        calls["n"] += 1
        if calls["n"] <= 3:
            raise kv.Throttled("busy")

    kv._send_with_retry(send, waits.append, 6)
    assert waits == [5, 10, 20] and calls["n"] == 4


def test_error_capture_writes_no_secret(spark, data_dir):
    import glob

    from tessera.plans.run_log import capture_error_lines

    folder = os.path.join(data_dir, "sf0.01")
    captured = capture_error_lines(spark, folder)
    assert captured.count() > 0
    area_root = workspace.checkpoint_root(spark)
    newest = max(glob.glob(f"{area_root}/run_log_error_capture-*"), key=os.path.getmtime)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{newest}/errors/*.csv"))
    for marker in ("password=", "secret=", "token=", "api_key=", "api-key=", "apikey="):
        assert marker not in text


def test_first_run_sends_no_deletes(spark):
    store = FileKVStore(_area(spark, "kv") + "/store")
    rows = [
        (1, "CUST#1", "A", None, "PUT", "x", dt.datetime(2025, 1, 1)),
        (2, "CUST#1", "A", None, "DELETE", None, dt.datetime(2025, 1, 2)),
    ]
    first = kv.apply_item_changes(_items(spark, rows), store, first_run=True, sleep=lambda s: None)
    assert first.deleted == kv.LoadCounts(0, 0) and store.read(spark).count() == 1
    later = kv.apply_item_changes(_items(spark, rows), store, sleep=lambda s: None)
    assert later.deleted.written == 1 and store.read(spark).count() == 0
