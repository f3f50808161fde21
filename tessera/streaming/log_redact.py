"""Streaming redaction of job logs into a safe log table.

A stateless projection over a file stream, written by Spark's file sink: the sink's commit
log makes every micro-batch land exactly once, including after a stop and restart from the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import redact_text
from tessera.schemas import schema
from tessera.streaming.sources import stream_folder

RUN_LOG = schema(
    "log_id BIGINT, run_id STRING, logged_at TIMESTAMP_NTZ, level STRING, step STRING, source STRING, message STRING"
)


def redact_log(lines: DataFrame) -> DataFrame:
    """Log lines reduced to id, time, level and the redacted message."""
    return lines.select("log_id", "logged_at", "level", redact_text("message").alias("message"))


def start_log_redaction(
    spark: SparkSession,
    landing: str,
    safe_path: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the redaction stream appending to the Parquet table at ``safe_path``."""
    stream = stream_folder(spark, landing, RUN_LOG, glob, max_files_per_trigger)
    writer = redact_log(stream).writeStream.format("parquet").option("path", safe_path).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
