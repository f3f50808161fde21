"""Streaming jobs over the dataset folder, each run until the landed files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import workspace
from tessera.functions.stamps import run_id
from tessera.plans.monthly_report import DEFAULT_CLOCK, FLOW_NAME
from tessera.schemas import MEMBER, schema
from tessera.sinks.tables import read_current_version
from tessera.sources.tables import table_glob, table_path
from tessera.streaming.kv_sync import read_change_counts, start_change_counts
from tessera.streaming.log_redact import start_log_redaction
from tessera.streaming.member_changes import start_member_capture
from tessera.streaming.report_ingest import start_report_ingest

MEMBER_HISTORY = schema(
    "member_id BIGINT, fund_code STRING, status STRING, category STRING, salary DECIMAL(12,2), "
    "dependants INT, updated_at TIMESTAMP_NTZ, load_no INT, version BIGINT"
)
KV_ITEMS = schema(
    "item_id BIGINT, pk STRING, sk STRING, gsi1_pk STRING, gsi1_sk STRING, gsi2_pk STRING, "
    "gsi2_sk STRING, op STRING, payload STRING, changed_at TIMESTAMP_NTZ"
)


def report_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The silver table after streaming every landed report record."""
    area = workspace.new_area(spark, "report_stream_ingest")
    query = start_report_ingest(
        spark, table_glob(sf_dir, "report_feed"), f"{area}/silver", f"{area}/checkpoint", DEFAULT_CLOCK, run_id(FLOW_NAME, DEFAULT_CLOCK),
    )
    query.awaitTermination()
    return spark.read.parquet(f"{area}/silver")


def redacted_log_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The safe log table after streaming every landed log line."""
    area = workspace.new_area(spark, "run_log_stream_redact")
    query = start_log_redaction(spark, table_glob(sf_dir, "run_log"), f"{area}/safe_log", f"{area}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{area}/safe_log")


def member_change_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The members target after capturing every landed version."""
    area = workspace.new_area(spark, "member_changes_stream")
    query = start_member_capture(
        spark, table_glob(sf_dir, "member_history"), table_path(sf_dir, "member_history"), f"{area}/target",
        f"{area}/progress", f"{area}/checkpoint", MEMBER_HISTORY, commits_path=table_path(sf_dir, "table_commits"),
        commits_folder=table_glob(sf_dir, "table_commits"),
    )
    query.awaitTermination()
    return read_current_version(spark, f"{area}/target", MEMBER)


def item_change_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items written, deleted and rejected by every micro-batch of the item-change stream."""
    area = workspace.new_area(spark, "item_change_counts")
    query = start_change_counts(spark, table_glob(sf_dir, "kv_items"), KV_ITEMS, f"{area}/checkpoint", f"{area}/counts")
    query.awaitTermination()
    return read_change_counts(spark, f"{area}/counts")
