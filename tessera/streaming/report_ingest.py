"""Streaming ingest of landed report records into the silver table.

Each micro-batch is cleaned exactly as the batch load cleans it and reduced to the first
record per cleaned key; keys already present in the silver table are then dropped by a
null-safe anti join and the rest appended. Records arrive in ``rec_id`` order, so the first
batch holding a key holds its smallest ``rec_id``. A batch replayed after a crash finds its
keys already written and appends nothing, so a restart neither loses nor doubles rows. The
silver table is bounded by the number of distinct report keys, so the per-batch anti join
stays small however long the stream runs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.joins import null_safe_anti_join
from tessera.plans.monthly_report import NATURAL_KEY, build_silver
from tessera.schemas import REPORT_FEED
from tessera.sinks.tables import path_exists
from tessera.streaming.sources import stream_folder


def append_new_keys(batch: DataFrame, silver_path: str, clock: datetime, job_run_id: str) -> None:
    """Clean one batch, keep the first record per key, and append keys not yet in silver."""
    spark = batch.sparkSession
    rows = build_silver(batch, clock, job_run_id)
    if path_exists(spark, silver_path):
        seen = spark.read.parquet(silver_path).select(*NATURAL_KEY)
        rows = null_safe_anti_join(rows, seen, NATURAL_KEY)
    rows.write.mode("append").parquet(silver_path)


def start_report_ingest(
    spark: SparkSession,
    landing: str,
    silver_path: str,
    checkpoint: str,
    clock: datetime,
    job_run_id: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` processes what has landed, then stops."""
    stream = stream_folder(spark, landing, REPORT_FEED, glob, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(lambda df, _id: append_new_keys(df, silver_path, clock, job_run_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
