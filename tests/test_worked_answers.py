"""Jobs on a few rows made up for the test, with answers worked out by hand."""

import datetime as dt

from tessera.operators import contracts as ct
from tessera.operators import upkeep
from tessera.plans import fund_reports, member_periods, members, monthly_report, report_steps, table_upkeep

DAY = dt.datetime(2025, 1, 1)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _feed(spark, reports):
    schema = "rec_id bigint, yr string, mo string, entity string, members string"
    return spark.createDataFrame([(i, *r) for i, r in enumerate(reports)], schema)


def test_missing_months_span_years_and_reach_the_last_due(spark):
    feed = _feed(spark, [
        ("2024", "11", "f 01", "1"), ("2024", "11", "F 01", "2"), ("2025", "2", "F01", "3"),
        ("2025", "13", "F01", "4"), (None, "1", "F01", "5"), ("2025", "4", " ", "6"), ("2025", "4", "F02", "7"),
        ("2026", "1", "F03", "8"),
    ])
    assert _rows(fund_reports.missing_months(feed, (2025, 4))) == [("F01", 2024, 12, 2025, 1, 2), ("F01", 2025, 3, 2025, 4, 2)]


def test_trend_compares_calendar_months_only(spark):
    feed = _feed(spark, [
        ("2023", "12", "A", "10"), ("2024", "1", "A", "15"), ("2024", "1", "A", "99"), ("2024", "3", "A", "20"),
        ("2024", "12", "A", "x"), ("2025", "1", "A", "7"),
    ])
    assert _rows(fund_reports.members_trend(feed)) == [
        ("A", 2023, 12, 10, None, None), ("A", 2024, 1, 15, 5, None), ("A", 2024, 3, 20, None, None),
        ("A", 2024, 12, None, None, None), ("A", 2025, 1, 7, None, -8),
    ]


def test_a_state_that_returns_gives_two_periods(spark):
    history = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (1, "b", 3), (1, "a", 7), (2, None, 3), (2, None, 7)],
                                    "id int, state string, version bigint")
    commits = spark.createDataFrame([("t", 1, DAY), ("t", 7, None), ("other", 3, DAY)],
                                    "table_name string, version bigint, committed_at timestamp_ntz")
    got = member_periods.unchanged_periods(history, commits, "t", ["id", "state"])
    assert set(map(tuple, got.collect())) == {
        (1, "a", 1, 3, DAY, None, False), (1, "b", 3, 7, None, None, False),
        (1, "a", 7, None, None, None, True), (2, None, 3, None, None, None, True),
    }


FILES = "file_path string, version bigint, table_name string, file_size_bytes bigint, record_count bigint"


def test_damaged_and_orphan_files(spark):
    files = spark.createDataFrame([("d/a", 1, "t", 5, 1), ("d/a", 2, "t", 5, 1), ("d/b", 2, "t", 6, 2), ("d/c", 2, "t", 7, 3)], FILES)
    storage = spark.createDataFrame([("d/b", 6, DAY), ("d/c", 8, DAY), ("d/old", 1, DAY), ("d/new", 1, DAY + dt.timedelta(days=9))],
                                    "object_path string, size_bytes bigint, modified_at timestamp_ntz")
    assert _rows(table_upkeep.damaged_files(files, storage)) == [
        ("d/a", 1, "t", "missing", 1), ("d/a", 2, "t", "missing", 1), ("d/c", 2, "t", "size", 3)]
    orphans = upkeep.orphan_files(storage, files, "t", "d/", DAY + dt.timedelta(days=9), dt.timedelta(days=1))
    assert [r.object_path for r in orphans.collect()] == ["d/old"]


def test_resent_reports_with_other_measures(spark, tmp_path):
    measures = ["employers", "members", "workers", "voluntary", "pensioners", "loyalty", "entitled", "dependants", "covered"]
    schema = "rec_id bigint, fetched_at timestamp_ntz, yr string, mo string, entity string, " + ", ".join(f"{m} string" for m in measures)
    same, other = ["1"] * 9, ["2"] * 9
    rows = [(1, DAY, "2024", "1", "a", *same), (2, DAY, "2024", "01", " A", *other), (3, DAY, "2024", "2", "a", *same), (4, DAY, "2024", "2", "a", *same)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/report_feed.parquet")
    got = report_steps.resend_conflicts(spark, str(tmp_path))
    assert _rows(got) == [(2024, 1, "A", 2, 2, 1, 2, DAY, DAY)]


def test_members_added_removed_and_updated_per_commit(spark, tmp_path):
    schema = ("member_id bigint, fund_code string, status string, category string, salary decimal(12,2), dependants int, "
              "updated_at timestamp_ntz, load_no bigint, version bigint")
    def row(member, status, version):
        return (member, "F", status, "A", None, 0, DAY, 1, version)
    rows = [row(1, "on", 1), row(2, "on", 1), row(3, "on", 1), row(1, "off", 2), row(2, "on", 2), row(4, "on", 2)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/member_history.parquet")
    spark.createDataFrame([("members", 1, DAY), ("members", 2, DAY)], "table_name string, version bigint, committed_at timestamp_ntz") \
        .write.parquet(f"{tmp_path}/table_commits.parquet")
    assert _rows(members.change_summary(spark, str(tmp_path))) == [(2, 2, 2, 1, 1, 1)]


def test_custom_checks_as_count_queries(spark):
    rows = spark.createDataFrame([(1,), (0,), (None,)], "price int")
    checks = [{"name": "free", "threshold": 0, "query": "SELECT COUNT(*) FROM {dataset} WHERE price <= 0"},
              {"name": "all", "threshold": 3, "query": "SELECT COUNT(*) FROM {dataset}"}]
    assert _rows(ct.custom_query_counts(rows, checks)) == [("all", 3, 3, True), ("free", 1, 0, False)]


def test_gold_counts_funds_once_and_skips_unknown_flags(spark):
    silver = spark.createDataFrame(
        [
            (202501, "A", 10, 12, True, True, True, True), (202501, "A", 5, None, True, False, None, True),
            (202501, "B", None, 3, True, True, False, True), (None, None, 1, 1, False, None, True, False),
        ],
        "year_month int, entity string, members int, covered int, dq_valid_month boolean, dq_non_negative boolean, "
        "dq_total_consistent boolean, dq_key_not_null boolean",
    )
    found = {r[0]: tuple(r)[1:] for r in monthly_report.gold_by_period(silver).collect()}
    assert found == {202501: (3, 2, 15, 15, 0, 1, 1, 0), None: (1, 0, 1, 1, 1, 0, 0, 1)}


def test_compaction_plan_counts_each_file_once(spark):
    files = spark.createDataFrame(
        [("t", 2, "p", "a", 60, 6), ("t", 2, "p", "a", 60, 6), ("t", 2, "p", "b", 50, 5), ("t", 2, "q", "c", 1, 1),
         ("t", 1, "p", "d", 900, 9), ("other", 2, "p", "e", 900, 9)],
        "table_name string, version long, partition_value string, file_path string, file_size_bytes long, record_count long",
    )
    assert _rows(upkeep.compaction_plan(files, "t", 2, target_bytes=100)) == [("p", 2, 110, 11, 2), ("q", 1, 1, 1, 1)]
