"""Crashed writes, tables kept as folders, versions landing in parts, catalog tables."""

import os

import pytest
from pyspark.sql import functions as F

from tessera import workspace
from tessera.functions.filters import filter_spec
from tessera.operators import contracts
from tessera.plans import streams
from tessera.schemas import ERROR_RECORD
from tessera.sinks import errors, kv, tables
from tessera.streaming.member_changes import start_member_capture


def test_unfinished_versions_do_not_count(spark):
    root = workspace.new_area(spark, "versions")
    tables.write_next_version(spark.range(5), root)
    os.makedirs(f"{root}/version=2")
    assert tables.table_versions(spark, root) == [1]
    assert tables.read_current_version(spark, root).count() == 5
    assert tables.write_next_version(spark.range(3), root) == 3
    assert tables.read_current_version(spark, root).count() == 3


def test_streams_read_a_table_that_is_a_folder(spark, data_dir):
    area = workspace.new_area(spark, "folder-table")
    log = spark.read.parquet(f"{data_dir}/sf0.001/run_log.parquet")
    log.repartition(3).write.parquet(f"{area}/run_log.parquet")
    assert streams.redacted_log_stream(spark, area).count() == log.count()


def test_a_version_in_two_batches_is_applied_once_committed(spark):
    area = workspace.new_area(spark, "parts")
    rows = lambda data: spark.createDataFrame(
        [(m, s, 1, v) for m, s, v in data], "member_id bigint, status string, load_no int, version bigint"
    )
    commits = lambda *v: spark.createDataFrame([("members", x) for x in v], "table_name string, version bigint")

    def capture():
        schema = "member_id bigint, status string, load_no int, version bigint"
        start_member_capture(
            spark, f"{area}/history", f"{area}/history", f"{area}/target", f"{area}/progress", f"{area}/checkpoint",
            schema, commits_path=f"{area}/commits",
        ).awaitTermination()
        return sorted(map(tuple, tables.read_current_version(spark, f"{area}/target").select("member_id", "status").collect()))

    rows([(1, "a", 1), (2, "a", 1)]).write.parquet(f"{area}/history")
    commits(1).write.parquet(f"{area}/commits")
    assert capture() == [(1, "a"), (2, "a")]
    rows([(1, "b", 2)]).write.mode("append").parquet(f"{area}/history")
    assert capture() == [(1, "a"), (2, "a")]
    rows([(2, "b", 2)]).write.mode("append").parquet(f"{area}/history")
    commits(2).write.mode("append").parquet(f"{area}/commits")
    assert capture() == [(1, "b"), (2, "b")]
    rows([(1, "c", 3), (3, "c", 3)]).write.mode("append").parquet(f"{area}/history")
    assert capture() == [(1, "b"), (2, "b")]
    commits(3).write.mode("append").parquet(f"{area}/commits")  # no file follows this commit
    assert capture() == [(1, "c"), (2, "b"), (3, "c")]


def test_catalog_tables_are_written(spark):
    name = "kept_parts"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    tables.overwrite_partitions(rows, name, ["part"])
    tables.overwrite_partitions(spark.createDataFrame([(3, "b")], rows.schema), name, ["part"])
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, "a"), (3, "b")]
    tables.overwrite_table(rows, "whole")
    tables.append_table(rows, "whole")
    assert spark.table("whole").count() == 4
    spark.sql(f"DROP TABLE {name}")
    spark.sql("DROP TABLE whole")


def test_error_log_keeps_empty_text_and_odd_characters(spark):
    texts = ["", None, "it's 'quoted'", "tab\tand\rreturn", " spaces ", "\\N?", "a,b"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        F.col("i").cast("string").alias("source"), F.lit("s").alias("step"), F.lit("{}").alias("row"),
        F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("dt"), F.col("t").alias("error"),
    )
    path = workspace.new_area(spark, "error-log")
    errors.write_error_log(rows, path)
    back = errors.read_error_log(spark, path)
    assert back.columns == ERROR_RECORD.fieldNames()
    assert {int(r.source): r.error for r in back.collect()} == dict(enumerate(texts))


class _Throttling:
    """Refuses every delete."""

    def delete_keys(self, keys):
        raise kv.Throttled("no")


def test_deletes_that_stay_throttled_count_as_failed(spark):
    keys = spark.createDataFrame([(str(i), "x") for i in range(30)], "pk string, sk string")
    assert kv.delete_keys(keys, _Throttling, sleep=lambda s: None) == kv.LoadCounts(0, 30)
    waits = []
    with pytest.raises(kv.Throttled):
        kv._send_with_retry(lambda: _Throttling().delete_keys([]), waits.append, kv.MAX_ATTEMPTS)
    assert waits == [5 * 2**i for i in range(6)]


def test_two_foreign_keys_of_one_kind(spark):
    child = spark.createDataFrame([("a", "b"), ("a", "z"), ("y", None)], "buyer string, payer string")
    parents = spark.createDataFrame([("a", "c"), ("b", "c"), ("z", "other")], "ref_id string, ref_kind string")
    keys = [{"field": f, "parent_kind": "c"} for f in ("buyer", "payer")]
    assert {tuple(r) for r in contracts.foreign_key_orphans(child, parents, keys).collect()} == {("buyer", 1, 1), ("payer", 1, 1)}


def test_comparisons_reach_the_scan(spark):
    path = workspace.new_area(spark, "pushdown")
    spark.range(10).selectExpr("id", "id * 2 price").write.parquet(path)
    plan = spark.read.parquet(path).where(filter_spec({"gte": {"price": 4}}))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(price,4)" in plan


def test_distinct_counts_in_one_pass(spark):
    rows = spark.range(60_000).selectExpr("id", "id % 900 few", "cast(null as string) none")
    got = {r.column_name: r.approx_distinct for r in contracts.approx_distinct_counts(rows).collect()}
    assert got["few"] == 900 and got["none"] == 0 and got["id"] == pytest.approx(60_000, rel=0.03)
