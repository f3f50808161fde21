import datetime as dt


from tessera import workspace
from tessera.schemas import schema
from tessera.streaming.kv_sync import latest_changes, read_change_counts, read_counts, record_rejected, start_change_counts, start_kv_sync
from tests.fakes import FileKVStore

CLOCK = dt.datetime(2026, 1, 2, 11, 0, tzinfo=dt.timezone.utc)


def _feed_rows(rows):
    out = []
    for rec_id, yr, mo, entity, members in rows:
        out.append((rec_id, "run", 1, dt.datetime(2025, 1, 1), yr, mo, entity, "1", members, "1", "1", "1", "1", "1", "2", "3"))
    return out


KV = schema(
    "item_id BIGINT, pk STRING, sk STRING, gsi1_pk STRING, gsi1_sk STRING, gsi2_pk STRING, "
    "gsi2_sk STRING, op STRING, payload STRING, changed_at TIMESTAMP_NTZ"
)


def test_kv_stream_last_change_wins(spark):
    import random
    import string

    rng = random.Random(11)
    # Made-up incompressible payload, over the size limit even after gzip.
    big = "".join(rng.choice(string.printable[:94]) for _ in range(600_000))
    area = workspace.new_area(spark, "kv_stream_test")
    landing = f"{area}/landing"
    t = lambda d: dt.datetime(2025, 1, d)
    first = [
        (1, "CUST#1", "A", None, None, None, None, "PUT", "p1", t(2)),
        (2, "CUST#1", "B", None, None, None, None, "PUT", "p2", t(1)),
        (3, "CUST#1", "B", None, None, None, None, "DELETE", None, t(3)),
    ]
    second = [
        (4, "CUST#1", "A", None, None, None, None, "PUT", "old", t(1)),
        (5, "CUST#1", "B", None, None, None, None, "PUT", "again", t(4)),
        (6, "CUST#2", "A", None, None, None, None, "DELETE", None, t(1)),
        (7, "CUST#1", "A", None, None, None, None, "PUT", big, t(9)),
    ]
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, KV).coalesce(1).write.mode("append").parquet(landing)
    store = FileKVStore(f"{area}/store")
    q = start_kv_sync(spark, landing, KV, store, f"{area}/cp", f"{area}/counts", glob="*.parquet",
                      max_files_per_trigger=1, sleep=lambda s: None)
    q.awaitTermination()
    record_rejected(spark, q, f"{area}/counts")
    held = {(r.pk, r.sk): r.item_id for r in store.read(spark).collect()}
    assert held == {("CUST#1", "A"): 1, ("CUST#1", "B"): 5}
    counts = read_counts(spark, f"{area}/counts").first()
    assert counts.written >= 2 and counts.rejected == 1


def test_late_and_repeated_changes_write_nothing_and_state_needs_no_python(spark):
    area = workspace.new_area(spark, "kv_late_test")
    landing, at = f"{area}/landing", lambda d: dt.datetime(2025, 1, d)
    # Made-up items.
    kept = (2, "A", "x", None, None, None, None, "PUT", "new", at(5))
    batches = [[kept, (3, "B", "x", None, None, None, None, "DELETE", None, at(5))], [kept, (1, "B", "x", None, None, None, None, "PUT", "late", at(4))]]
    store = FileKVStore(f"{area}/store")
    for rows in batches:
        spark.createDataFrame(rows, KV).coalesce(1).write.mode("append").parquet(landing)
        start_kv_sync(spark, landing, KV, store, f"{area}/cp", f"{area}/counts", glob="*.parquet").awaitTermination()
    assert [tuple(r) for r in store.read(spark).collect()] == [("A", "x", 2)]
    counts = read_counts(spark, f"{area}/counts").first()
    assert (counts.written, counts.deleted) == (1, 1)
    plan = latest_changes(spark.createDataFrame([kept], KV))._jdf.queryExecution().analyzed().toString()
    assert "FlatMapGroupsInPandas" not in plan


def test_change_counts_per_batch(spark):
    area = workspace.new_area(spark, "kv_counts_test")
    landing, at = f"{area}/landing", dt.datetime(2025, 1, 1)
    # Made-up items; the limit below makes the long, varied payload too large.
    long = "".join(chr(33 + i * i % 89) for i in range(4000))
    batches = [
        [(1, "A", "x", "PUT", "{}", at), (2, "A", "x", "DELETE", None, at), (3, "B", "x", "PUT", long, at)],
        [(4, "A", "x", "PUT", None, at), (5, "A", "x", "PUT", "{}", at)],
    ]
    kind = schema("item_id BIGINT, pk STRING, sk STRING, op STRING, payload STRING, changed_at TIMESTAMP_NTZ")
    for rows in batches:
        spark.createDataFrame(rows, kind).coalesce(1).write.mode("append").parquet(landing)
        start_change_counts(
            spark, landing, kind, f"{area}/cp", f"{area}/counts", glob="*.parquet", limit=100
        ).awaitTermination()
    found = read_change_counts(spark, f"{area}/counts").orderBy("batch_id").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 1, 1), (2, 0, 0)]


LOG = schema(
    "log_id BIGINT, run_id STRING, logged_at TIMESTAMP_NTZ, level STRING, step STRING, source STRING, message STRING"
)


def test_log_redaction_restart_exactly_once(spark):
    from tessera.streaming.log_redact import start_log_redaction

    area = workspace.new_area(spark, "log_stream_test")
    landing, safe, cp = f"{area}/landing", f"{area}/safe", f"{area}/cp"
    # Made-up log lines holding made-up secrets.
    lines = [(i, "r", dt.datetime(2025, 1, 1, 0, i), "ERROR", None, None, f"token=abc{i} line\n{i}") for i in range(6)]
    spark.createDataFrame(lines[:3], LOG).coalesce(1).write.mode("append").parquet(landing)
    start_log_redaction(spark, landing, safe, cp, glob="*.parquet").awaitTermination()
    start_log_redaction(spark, landing, safe, cp, glob="*.parquet").awaitTermination()
    spark.createDataFrame(lines[3:], LOG).coalesce(1).write.mode("append").parquet(landing)
    start_log_redaction(spark, landing, safe, cp, glob="*.parquet").awaitTermination()
    out = sorted((r.log_id, r.message) for r in spark.read.parquet(safe).collect())
    assert out == [(i, f"[REDACTED] line {i}") for i in range(6)]


MEMBERS = schema("member_id BIGINT, v STRING, load_no INT, version BIGINT")


def test_member_capture_over_several_runs(spark):
    from tessera.sinks.tables import read_current_version
    from tessera.streaming.member_changes import apply_versions, start_member_capture

    area = workspace.new_area(spark, "member_stream_test")
    landing, target, progress, cp = f"{area}/history", f"{area}/target", f"{area}/progress", f"{area}/cp"
    images = {
        1: [(1, "a", 1), (2, "b", 1), (3, "c", 1)],
        2: [(1, "a", 2), (2, "B", 2), (4, "d", 2)],
        3: [(1, "A", 3), (2, "B", 3), (4, "d", 3)],
    }
    def land(v):
        spark.createDataFrame([(*r, v) for r in images[v]], MEMBERS).coalesce(1).write.mode("append").parquet(landing)
    land(1)
    land(2)
    start_member_capture(spark, landing, landing, target, progress, cp, MEMBERS, exclude_cols=["load_no"], glob="*.parquet").awaitTermination()
    land(3)
    start_member_capture(spark, landing, landing, target, progress, cp, MEMBERS, exclude_cols=["load_no"], glob="*.parquet").awaitTermination()
    final = sorted((r.member_id, r.v) for r in read_current_version(spark, target).collect())
    assert final == [(1, "A"), (2, "B"), (3, "c"), (4, "d")]
    apply_versions(spark, landing, [2, 3], target, progress, ["member_id"], ["load_no"])
    assert sorted((r.member_id, r.v) for r in read_current_version(spark, target).collect()) == final
