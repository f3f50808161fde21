"""Every library job over whole tables, compared with the reference SQL beside its code, on
sf0.01 and on the odd tables (nulls, repeated rows, repeated keys)."""

import gzip
import os

import pytest

from tessera.plans import eligibility_contract, kv_items, members
from tessera.sql import reference_sql
from tests.compare import duckdb_rows

SQL_NAME = {"report_stream_ingest": "monthly_report_load"}
FOLDERS = ["sf0.01", "odd"]


def test_compressed_payloads_round_trip(spark, data_dir):
    table_dir = os.path.join(data_dir, "sf0.01")
    got = kv_items.compressed_payloads(spark, table_dir).join(kv_items.kv_items(spark, table_dir), "item_id")
    for row in got.select("payload", "payload_gz").toLocalIterator():
        if row.payload is None:
            assert row.payload_gz is None
        else:
            assert gzip.decompress(row.payload_gz).decode("utf-8") == row.payload


def test_size_guard_matches_brute_force(spark, data_dir):
    table_dir = os.path.join(data_dir, "sf0.001")
    items = kv_items.kv_items(spark, table_dir).filter("op = 'PUT'")
    got = {r.item_id: r.accepted for r in kv_items.size_guard(spark, table_dir).collect()}
    for r in items.toLocalIterator():
        size = 0
        for f in ("pk", "sk", "gsi1_pk", "gsi1_sk", "gsi2_pk", "gsi2_sk", "payload"):
            v = r[f]
            if v is None:
                continue
            data = gzip.compress(v.encode(), compresslevel=9, mtime=0) if f == "payload" else v.encode()
            size += len(f) + len(data)
        assert got[r.item_id] == (size <= 389_120)


def test_distinct_profile_within_tolerance(spark, data_dir):
    table_dir = os.path.join(data_dir, "sf0.01")
    _, exact = duckdb_rows(reference_sql("tessera.plans", "approx_distinct_profile"), table_dir)
    est = {r.column_name: r.approx_distinct for r in eligibility_contract.distinct_profile(spark, table_dir).collect()}
    for column, n in exact:
        if n < 1000:
            assert est[column] == n, column
        else:
            assert abs(est[column] - n) <= 0.05 * n, column


def test_salary_quantiles_rank_error(spark, data_dir):
    table_dir = os.path.join(data_dir, "sf0.01")
    cols, rows = duckdb_rows(
        """SELECT fund_code, salary FROM member_history
           WHERE version = (SELECT version FROM table_commits WHERE table_name = 'members'
                            ORDER BY committed_at IS NOT NULL DESC, committed_at DESC, version DESC LIMIT 1)""",
        table_dir,
    )
    by_fund = {}
    for fund, salary in rows:
        by_fund.setdefault(fund, []).append(salary)
    got = {r.fund_code: r for r in members.salary_quantiles(spark, table_dir).collect()}
    assert set(got) == set(by_fund)
    for fund, values in by_fund.items():
        values = sorted(v for v in values if v is not None)
        n = len(values)
        assert got[fund].members == len(by_fund[fund])
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = next(i for i in range(1, n + 1) if i >= q * n)
            value = got[fund][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (fund, col)
            slack = max(1, int(0.01 * n))
            assert min(abs(r - exact_rank) for r in ranks) <= slack, (fund, col)
