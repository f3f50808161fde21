"""Compaction that merges small files and leaves files near the target size alone."""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.upkeep import TARGET_FILE_BYTES

SMALL_SHARE = 0.75


def pack(sizes: list[int], target: int) -> list[int]:
    """Number of the new file, from 1, for each size; no two new files would fit into one.

    Large sizes go first, each into the fullest file with room. A new file is begun only when
    a size fits into none, so any two hold more than ``target`` together.
    """
    out, room, begun = [0] * len(sizes), [], 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[i], 0))
        if at < len(room):
            left, number = room.pop(at)
        else:
            begun += 1
            left, number = target, begun
        out[i] = number
        insort(room, (left - sizes[i], number))
    return out


def small_file_plan(
    data_files: DataFrame, table: str, version: int, target_bytes: int = TARGET_FILE_BYTES, small_share: float = SMALL_SHARE
) -> DataFrame:
    """Which new file takes the rows of each small file: ``file_path``, ``partition_value``,
    ``file_size_bytes`` and ``new_file``, numbered by partition.

    A file is small below ``small_share`` of the target; others are left out. A task plans one
    partition from two columns per file, some 100 bytes each: a million files are 100 MB.
    """
    small = (
        data_files.where((F.col("table_name") == table) & (F.col("version") == version))
        .where(F.col("file_size_bytes") < small_share * target_bytes)
        .select("file_path", "partition_value", "file_size_bytes").distinct()
    )

    def plan(files: pd.DataFrame) -> pd.DataFrame:
        files = files.sort_values("file_path")
        return files.assign(new_file=pack(files["file_size_bytes"].tolist(), target_bytes))

    schema = "file_path string, partition_value string, file_size_bytes bigint, new_file bigint"
    return small.groupBy("partition_value").applyInPandas(plan, schema)


def _place(path: str | Column) -> Column:
    """A file's path without its scheme, which readers and listings write differently."""
    return F.regexp_replace(path, "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?/+", "/")


def merge_small_files(spark: SparkSession, data_files: DataFrame, plan: DataFrame, table: str, version: int, out_path: str) -> DataFrame:
    """Write the new files of ``plan`` under ``out_path`` and return the files of the next version.

    The files of a version are listed in ``data_files``. Those outside the plan, and those alone
    in their new file, stay in the list as they are; the others give way to the new files.
    Nothing is deleted, so older versions stay readable. Publish the result by adding it to the
    list: until then no reader sees the new files. Rows stay the same, repeated ones included.
    """
    group = F.struct("partition_value", "new_file")
    shared = plan.groupBy(group.alias("into")).count().where("count > 1")
    moved = plan.withColumn("into", group).join(shared, "into").select("file_path", "into.*")
    listed = data_files.where((F.col("table_name") == table) & (F.col("version") == version))
    staying = listed.join(moved, "file_path", "left_anti").withColumn("version", F.lit(version + 1).cast("bigint"))
    paths = [r.file_path for r in moved.select("file_path").toLocalIterator()]
    if not paths:
        return staying
    rows = spark.read.parquet(*paths)
    columns = rows.columns
    tagged = rows.select("*", _place(F.col("_metadata.file_path")).alias("_from")).join(
        moved.select(_place("file_path").alias("_from"), F.col("partition_value").alias("_part"), F.col("new_file").alias("_new")), "_from"
    )
    # Rows of one new file meet in one task, which writes them as one file.
    tagged.select(*columns, "_part", "_new").repartition("_part", "_new").write.partitionBy("_part", "_new").parquet(out_path)
    written = spark.read.schema("_part string, _new bigint").parquet(out_path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size_bytes"), F.col("_part").alias("partition_value")
    )
    new = written.groupBy("file_path", "partition_value", "file_size_bytes").agg(F.count("*").alias("record_count")).select(
        "file_path", F.lit(table).alias("table_name"), F.lit(version + 1).cast("bigint").alias("version"),
        "partition_value", "file_size_bytes", "record_count", F.localtimestamp().alias("added_at"),
    )
    return staying.unionByName(new.select(*staying.columns))
