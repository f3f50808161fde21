"""Table upkeep as data jobs: compaction planning and rewrite, expiring files of pruned
versions, and orphan-file detection. Files are reported; deleting them is left to the
caller, who can check the report first."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET_FILE_BYTES = 256 * 1024 * 1024


def _ntz(value: datetime):
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def compaction_plan(
    data_files: DataFrame, table: str, version: int, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Per partition of one table version: distinct input files, their bytes and rows, and
    the number of output files near ``target_bytes`` (at least one)."""
    files = (
        data_files.filter((F.col("table_name") == table) & (F.col("version") == version))
        .select("partition_value", "file_path", "file_size_bytes", "record_count")
        .distinct()
    )
    per = files.groupBy("partition_value").agg(
        F.count(F.lit(1)).alias("input_files"),
        F.sum("file_size_bytes").cast("bigint").alias("input_bytes"),
        F.sum("record_count").cast("bigint").alias("input_rows"),
    )
    return per.withColumn(
        "output_files",
        F.greatest(F.ceil(F.col("input_bytes") / F.lit(target_bytes)), F.lit(1)).cast("bigint"),
    )


def compact_files(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    partition_by: Sequence[str] = (),
) -> int:
    """Rewrite a Parquet table into files near ``target_bytes``, rows unchanged.

    The input size comes from the file metadata of the scan (``_metadata.file_size`` per
    distinct file), never from the data; the rewrite goes to ``target_path`` so the source is
    never overwritten while it is read. For a partitioned table the rows are range
    partitioned on the partition values and a row hash, so every task gets about the same
    bytes: small partition values share a task, and a large one is split over several.
    Returns the number of output tasks used.
    """
    df = spark.read.parquet(source_path)
    sizes = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    total = sizes.agg(F.coalesce(F.sum("file_size"), F.lit(0))).first()[0]
    n = max(1, math.ceil(total / target_bytes))
    if partition_by:
        out = df.repartitionByRange(n, *[F.col(c) for c in partition_by], F.xxhash64(*[F.col(c) for c in df.columns]))
    else:
        out = df.repartition(n)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target_path)
    return n


def orphan_files(
    objects: DataFrame,
    data_files: DataFrame,
    table: str,
    prefix: str,
    as_of: datetime,
    min_age: timedelta = timedelta(days=1),
) -> DataFrame:
    """Objects under ``prefix`` that no version of ``table`` references and that were last
    modified before ``as_of - min_age``. Paths compare exactly."""
    referenced = data_files.filter(F.col("table_name") == table).select(F.col("file_path").alias("object_path")).distinct()
    candidates = objects.filter(
        F.col("object_path").startswith(prefix) & (F.col("modified_at") < _ntz(as_of - min_age))
    )
    return candidates.join(referenced, "object_path", "left_anti").select("object_path", "size_bytes", "modified_at")


def expiring_files(data_files: DataFrame, table: str, kept_versions: Sequence[int]) -> DataFrame:
    """Data files referenced only by versions outside ``kept_versions``: they go with the
    pruned versions."""
    kept = [int(v) for v in kept_versions]
    per_file = data_files.filter(F.col("table_name") == table).groupBy("file_path").agg(
        F.max(F.col("version").isin(kept)).alias("_still_used")
    )
    return per_file.filter(~F.col("_still_used")).select(F.col("file_path").alias("path"))
