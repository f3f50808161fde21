"""Jobs over the run log: substring filters, redaction, and error capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.functions.filters import filter_contains_any
from tessera.functions.text import redact_text
from tessera.sinks.errors import (
    error_records,
    error_samples,
    read_error_log,
    row_json,
    write_error_log,
)
from tessera.sources.tables import read_dataset_table

# Substrings that mark a log line worth a security review.
SENSITIVE_MARKERS = ("password=", "token=", "card ")


def _log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset_table(spark, sf_dir, "run_log")


def lines_with_markers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log lines whose message contains any sensitive marker (case-sensitive)."""
    return _log(spark, sf_dir).filter(filter_contains_any("message", SENSITIVE_MARKERS)).select(
        "log_id", "message"
    )


def redacted_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every log message with secrets, e-mails and card numbers redacted, flattened and cut."""
    return _log(spark, sf_dir).select("log_id", redact_text("message").alias("message"))


def _error_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _log(spark, sf_dir).filter(F.col("level") == "ERROR")


def capture_error_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ERROR lines as redacted error-log records, appended to a CSV error log.

    Returns the records written, keyed by ``log_id``. No unredacted message is written.
    """
    errors = _error_lines(spark, sf_dir)
    records = error_records(
        errors,
        "source",
        "step",
        row_json(["log_id", "run_id", "step"]),
        "logged_at",
        redact_text("message"),
    )
    path = workspace.new_area(spark, "run_log_error_capture") + "/errors"
    write_error_log(records, path)
    return read_error_log(spark, path).select(
        F.get_json_object("row", "$.log_id").cast("bigint").alias("log_id"),
        "source",
        "step",
        "row",
        "dt",
        "error",
    )


def error_log_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ERROR lines appended to a fresh CSV error log, read back with the same options."""
    errors = _error_lines(spark, sf_dir)
    records = error_records(errors, "source", "step", row_json(["log_id"]), "logged_at", "message")
    path = workspace.new_area(spark, "error_log") + "/errors"
    write_error_log(records, path)
    return read_error_log(spark, path)


def error_samples_per_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per failing run, a JSON sample of its first ten ERROR lines with redacted messages."""
    errors = _error_lines(spark, sf_dir).filter(F.col("run_id").isNotNull())
    return error_samples(errors, "run_id", "log_id", ["log_id", "message"], redact_cols=["message"])


def run_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per job run: first and last line, lines, errors and warnings, the steps that failed
    and the first error, redacted. One aggregation; lines without a run form one group."""
    is_error = F.col("level") == "ERROR"
    first_error = F.min_by(F.when(is_error, F.col("message")), F.when(is_error, F.struct("logged_at", "log_id")))
    per_run = _log(spark, sf_dir).groupBy("run_id").agg(
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_error).alias("errors"),
        F.count_if(F.col("level") == "WARNING").alias("warnings"),
        F.sort_array(F.collect_set(F.when(is_error, F.col("step")))).alias("failed_steps"),
        first_error.alias("first_error"),
    )
    return per_run.withColumn("first_error", redact_text("first_error"))
