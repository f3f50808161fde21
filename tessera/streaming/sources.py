"""Streaming reads of landed file folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A file stream over ``folder`` (optionally only files matching ``glob``), files taken
    oldest first, at most ``max_files_per_trigger`` per micro-batch."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
