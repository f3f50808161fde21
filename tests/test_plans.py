"""Physical-plan checks: filters reach the scan, columns are pruned, shuffles are few, and
Python runs only where Spark has no built-in."""

import os

from tessera.plans import kv_items, members, monthly_report


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_date_bound_reaches_the_scan(spark, data_dir):
    plan = _plan(members.consumer_read_by_date(spark, _sf(data_dir)))
    assert "GreaterThanOrEqual(updated_at" in plan
    assert "EqualTo(version,5)" in plan


def test_kept_versions_prune_the_scan(spark, data_dir):
    history = members.member_history(spark, _sf(data_dir))
    plan = _plan(history.filter(history.version.isin([2, 4, 5])))
    assert "PushedFilters: [In(version" in plan
    pruned = members.pruned_member_history(spark, _sf(data_dir))
    assert sorted(r.version for r in pruned.select("version").distinct().collect()) == [2, 4, 5]


def test_silver_load_prunes_columns_and_stays_in_the_jvm(spark, data_dir):
    plan = _plan(monthly_report.silver(spark, _sf(data_dir)))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "fetched_at" not in scan and "run_id" not in scan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan


def test_changelog_is_one_shuffle(spark, data_dir):
    plan = _plan(members.member_changelog(spark, _sf(data_dir)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_python_only_for_gzip(spark, data_dir):
    plan = _plan(kv_items.compressed_payloads(spark, _sf(data_dir)))
    assert "ArrowEvalPython" in plan
