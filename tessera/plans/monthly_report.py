"""Monthly fund report: landed records to a clean, typed, flagged and deduplicated silver
table, plus the gold summaries built on it.

The transform is one projection (normalise, cast, period key, audit columns, four quality
flags) followed by one keyed deduplication, so the whole load is a single scan and a single
shuffle. Rows failing a flag are kept and flagged, never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.functions.casts import to_int32
from tessera.functions.quality import (
    dq_key_not_null,
    dq_non_negative,
    dq_range,
    dq_sum_identity,
)
from tessera.functions.stamps import audit_columns, period_key, run_id
from tessera.functions.text import normalize_text
from tessera.operators.dedup import dedup_by_key
from tessera.sinks.tables import overwrite_table
from tessera.sources.records import latest_successful_pages, parse_records
from tessera.sources.tables import REPORT_FEED_SCHEMA, read_dataset_table

FLOW_NAME = "monthly_report"
REPORT_TZ = "America/Bogota"
MEASURES = (
    "employers",
    "members",
    "workers",
    "voluntary",
    "pensioners",
    "loyalty",
    "entitled",
    "dependants",
    "covered",
)
NATURAL_KEY = ("yr", "mo", "entity")
FLAGS = ("dq_valid_month", "dq_non_negative", "dq_total_consistent", "dq_key_not_null")
SILVER_COLUMNS = (
    *NATURAL_KEY,
    *MEASURES,
    "year_month",
    "ingestion_ts",
    "job_run_id",
    *FLAGS,
)
# Logical run time used when the caller supplies none, so that reruns of the registered
# jobs are reproducible. Schedulers pass the real run clock.
DEFAULT_CLOCK = datetime(2026, 1, 2, 11, 0, tzinfo=timezone.utc)


def clean_report(records: DataFrame, clock: datetime, job_run_id: str) -> DataFrame:
    """Type, stamp and flag raw report records; every input row and column is kept.

    ``entity`` is normalised, year, month and the nine measures become INT (NULL when the
    text is not an integer), ``year_month`` is added, the audit columns are stamped and the
    four quality flags computed. One projection, fused by Catalyst into one codegen stage.
    """
    typed = records.withColumns(
        {
            "entity": normalize_text("entity"),
            **{c: to_int32(c) for c in ("yr", "mo", *MEASURES)},
        }
    )
    return typed.withColumns(
        {
            "year_month": period_key("yr", "mo"),
            **audit_columns(clock, REPORT_TZ, job_run_id),
            "dq_valid_month": dq_range("mo", 1, 12),
            "dq_non_negative": dq_non_negative(MEASURES),
            "dq_total_consistent": dq_sum_identity("covered", ["members", "dependants"]),
            "dq_key_not_null": dq_key_not_null(NATURAL_KEY),
        }
    )


def build_silver(
    records: DataFrame,
    clock: datetime,
    job_run_id: str,
    order_by: Sequence[str] = ("rec_id",),
) -> DataFrame:
    """Cleaned records, one per cleaned ``(yr, mo, entity)`` (NULL matching NULL): the first
    by ``order_by``, which must be unique per record. Returns exactly the 19 silver columns."""
    cleaned = clean_report(records, clock, job_run_id)
    deduped = dedup_by_key(
        cleaned.select(*order_by, *SILVER_COLUMNS), NATURAL_KEY, order_by, unique_order=True
    )
    return deduped.select(*SILVER_COLUMNS)


@dataclass(frozen=True)
class LoadResult:
    """Outcome of a load: where the table went and what was counted on the way."""

    path: str
    rows_read: int
    rows_written: int

    @property
    def rows_dropped(self) -> int:
        return self.rows_read - self.rows_written


def load_silver(
    records: DataFrame,
    silver_path: str,
    clock: datetime,
    job_run_id: str,
    order_by: Sequence[str] = ("rec_id",),
    num_partitions: int | None = None,
) -> LoadResult:
    """Build the silver table and overwrite ``silver_path`` with it in one write.

    Rows read and rows written are counted by observations on that same write, with no
    second pass over the input. By default the files follow the deduplication's own
    partitioning (coalesced by AQE), so no extra shuffle runs and the write stays as
    parallel as the data is large; ``num_partitions`` fixes the file count instead.
    """
    read_obs, written_obs = Observation("rows_read"), Observation("rows_written")
    observed = records.observe(read_obs, F.count(F.lit(1)).alias("n"))
    silver = build_silver(observed, clock, job_run_id, order_by)
    silver = silver.observe(written_obs, F.count(F.lit(1)).alias("n"))
    overwrite_table(silver, silver_path, num_partitions=num_partitions)
    return LoadResult(silver_path, read_obs.get["n"], written_obs.get["n"])


def read_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed records, read with the declared all-text schema."""
    return read_dataset_table(spark, sf_dir, "report_feed", REPORT_FEED_SCHEMA)


def api_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records of the API pages a client keeps, with their arrival order ``_order``.

    Only the latest 200 response per page counts; records are ordered by their page's
    ``requested_at``, then by position in the page.
    """
    pages = latest_successful_pages(read_dataset_table(spark, sf_dir, "api_pages"))
    records = parse_records(pages.select("run_id", "page_no", "requested_at", "body"))
    return records.withColumn(
        "_order", F.struct("requested_at", "run_id", "page_no", "rec_pos")
    )


def _silver_area(spark: SparkSession, name: str) -> str:
    return workspace.new_area(spark, name) + "/silver"


def monthly_report_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full load of the landed report records into a fresh silver table; returns it read back."""
    clock = DEFAULT_CLOCK
    result = load_silver(
        read_feed(spark, sf_dir),
        _silver_area(spark, "monthly_report_load"),
        clock,
        run_id(FLOW_NAME, clock),
    )
    return spark.read.parquet(result.path)


def monthly_report_from_api(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same load, starting from the raw API responses; returns the silver table read back."""
    clock = DEFAULT_CLOCK
    result = load_silver(
        api_records(spark, sf_dir),
        _silver_area(spark, "monthly_report_from_api"),
        clock,
        run_id(FLOW_NAME, clock),
        order_by=("_order",),
    )
    return spark.read.parquet(result.path)


def row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows read, rows written and duplicates dropped by the monthly report load."""
    clock = DEFAULT_CLOCK
    result = load_silver(
        read_feed(spark, sf_dir),
        _silver_area(spark, "row_counts"),
        clock,
        run_id(FLOW_NAME, clock),
    )
    return spark.createDataFrame(
        [(result.rows_read, result.rows_written, result.rows_dropped)],
        "rows_read BIGINT, rows_written BIGINT, rows_dropped BIGINT",
    )


def silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The silver rows of the default run, as a lazy DataFrame (no write)."""
    clock = DEFAULT_CLOCK
    return build_silver(read_feed(spark, sf_dir), clock, run_id(FLOW_NAME, clock))


def gold_by_period(silver_rows: DataFrame) -> DataFrame:
    """Per ``year_month`` (NULL is one group): rows, funds, member and covered totals, and
    the number of rows failing each flag (NULL flags are not counted)."""
    return silver_rows.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("entity").alias("funds"),
        F.sum(F.col("members").cast("bigint")).alias("members_total"),
        F.sum(F.col("covered").cast("bigint")).alias("covered_total"),
        F.count_if(~F.col("dq_valid_month")).alias("bad_month"),
        F.count_if(~F.col("dq_non_negative")).alias("negative"),
        F.count_if(~F.col("dq_total_consistent")).alias("inconsistent"),
        F.count_if(~F.col("dq_key_not_null")).alias("missing_key"),
    )


def monthly_report_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold summary per report period, written by full overwrite and read back."""
    gold = gold_by_period(silver(spark, sf_dir))
    path = workspace.new_area(spark, "monthly_report_gold") + "/gold"
    overwrite_table(gold, path, num_partitions=None)
    return spark.read.parquet(path)
