"""Jobs that run one step of the monthly report transform over every landed record.

Each step is a column expression from ``tessera.functions`` applied in one projection over
the landed records, keyed by ``rec_id``; they exist so a step can be run, inspected and
tested on its own at full scale.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.functions.casts import to_int32
from tessera.functions.filters import change_flag
from tessera.functions.quality import (
    dq_key_not_null,
    dq_non_negative,
    dq_range,
    dq_sum_identity,
)
from tessera.functions.stamps import audit_columns, period_key, run_id
from tessera.functions.text import normalize_text, strip_whitespace
from tessera.operators.dedup import dedup_by_key
from tessera.operators.joins import enrich_lookup
from tessera.sinks.errors import quarantine_rows
from tessera.plans.monthly_report import (
    DEFAULT_CLOCK,
    FLAGS,
    FLOW_NAME,
    MEASURES,
    NATURAL_KEY,
    REPORT_TZ,
    clean_report,
    read_feed,
    silver,
)
from tessera.sources.tables import read_dataset_table


def normalized_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``rec_id`` and the normalised entity of every landed record."""
    return read_feed(spark, sf_dir).select("rec_id", normalize_text("entity").alias("entity"))


def typed_report_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Year, month and the nine measures of every record as INT, NULL where not an integer."""
    cols = ("yr", "mo", *MEASURES)
    return read_feed(spark, sf_dir).select("rec_id", *[to_int32(c).alias(c) for c in cols])


def report_period_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``YYYY-MM`` period key of every record."""
    return read_feed(spark, sf_dir).select(
        "rec_id", period_key(to_int32("yr"), to_int32("mo")).alias("year_month")
    )


def report_audit_stamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The run's ingestion time (Bogota wall clock) and run id stamped on every record."""
    stamps = audit_columns(DEFAULT_CLOCK, REPORT_TZ, run_id(FLOW_NAME, DEFAULT_CLOCK))
    return read_feed(spark, sf_dir).select(
        "rec_id", stamps["ingestion_ts"].alias("ingestion_ts"), stamps["job_run_id"].alias("job_run_id")
    )


def month_range_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each record's month lies in 1..12."""
    return read_feed(spark, sf_dir).select(
        "rec_id", dq_range(to_int32("mo"), 1, 12).alias("dq_valid_month")
    )


def non_negative_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether all nine measures of each record are non-negative (three-valued)."""
    return read_feed(spark, sf_dir).select(
        "rec_id", dq_non_negative([to_int32(c) for c in MEASURES]).alias("dq_non_negative")
    )


def sum_identity_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether covered population equals members plus dependants, per record."""
    return read_feed(spark, sf_dir).select(
        "rec_id",
        dq_sum_identity(to_int32("covered"), [to_int32("members"), to_int32("dependants")]).alias(
            "dq_total_consistent"
        ),
    )


def key_presence_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the cleaned natural key of each record is complete."""
    return read_feed(spark, sf_dir).select(
        "rec_id",
        dq_key_not_null([to_int32("yr"), to_int32("mo"), normalize_text("entity")]).alias(
            "dq_key_not_null"
        ),
    )


def first_arrival_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per cleaned natural key with the smallest ``rec_id`` of its group."""
    keyed = read_feed(spark, sf_dir).select(
        to_int32("yr").alias("yr"),
        to_int32("mo").alias("mo"),
        normalize_text("entity").alias("entity"),
        "rec_id",
    )
    return dedup_by_key(keyed, NATURAL_KEY, ["rec_id"])


def entity_change_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether normalisation changed or removed each record's raw entity."""
    return read_feed(spark, sf_dir).select(
        "rec_id", change_flag(F.col("entity"), normalize_text("entity")).alias("changed")
    )


def whitespace_stripped_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every text column of the landed records with all whitespace removed, blanks as NULL."""
    return strip_whitespace(read_feed(spark, sf_dir))


def quarantined_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records failing any quality rule, with the names of the rules they fail.

    Failing records go to a CSV error log with their values as JSON; the passing ones are
    what the load goes on with.
    """
    flagged = clean_report(read_feed(spark, sf_dir), DEFAULT_CLOCK, run_id(FLOW_NAME, DEFAULT_CLOCK))
    log_path = workspace.new_area(spark, "quarantine_rows") + "/errors"
    _, failing = quarantine_rows(
        flagged, FLAGS, FLOW_NAME, "quality_flags", log_path, F.col("ingestion_ts")
    )
    return failing.select("rec_id", "failed")


FUND_ATTRIBUTES = {"fund_name": "fund_name", "region": "fund_region", "active": "fund_active"}


def enrich_with_funds(silver_rows: DataFrame, funds: DataFrame) -> DataFrame:
    """Silver rows with fund name, region and activity looked up by exact fund code."""
    return enrich_lookup(silver_rows, funds, "entity", "fund_code", FUND_ATTRIBUTES)


def enriched_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The silver report keyed by (yr, mo, entity) with fund attributes added."""
    funds = read_dataset_table(spark, sf_dir, "fund_ref")
    return enrich_with_funds(silver(spark, sf_dir), funds).select(
        *NATURAL_KEY, *FUND_ATTRIBUTES.values()
    )


def gold_by_region_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Business totals of the enriched silver report per fund region and year."""
    funds = read_dataset_table(spark, sf_dir, "fund_ref")
    rows = enrich_with_funds(silver(spark, sf_dir), funds)
    any_false = reduce(lambda a, b: a | b, [~F.coalesce(F.col(f), F.lit(True)) for f in FLAGS])
    return rows.groupBy("fund_region", "yr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("entity").alias("funds"),
        F.sum(F.col("members").cast("bigint")).alias("members_total"),
        F.sum(F.col("dependants").cast("bigint")).alias("dependants_total"),
        F.sum(F.col("covered").cast("bigint")).alias("covered_total"),
        F.count_if(any_false).alias("failing_rows"),
    )


def resend_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned report keys received more than once with different measures: how many
    records and distinct measure sets arrived, and the first and last arrival.

    The same key is often sent again much later with other values; the load keeps the first
    arrival, so this is the audit of what it set aside. One grouped aggregation with partial
    counts map-side, so a hot fund never moves to one task whole.
    """
    typed = read_feed(spark, sf_dir).select(
        to_int32("yr").alias("yr"),
        to_int32("mo").alias("mo"),
        normalize_text("entity").alias("entity"),
        F.struct(*[to_int32(c).alias(c) for c in MEASURES]).alias("_measures"),
        "rec_id",
        "fetched_at",
    )
    per_key = typed.groupBy(*NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("_measures").alias("measure_sets"),
        F.min("rec_id").alias("first_rec_id"),
        F.max("rec_id").alias("last_rec_id"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_key.filter(F.col("measure_sets") > 1)
