"""Upkeep jobs for the members table: compaction plan, orphan files and daily upkeep."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators import upkeep, versions
from tessera.operators.compaction import small_file_plan
from tessera.plans.members import prune_history
from tessera.sources.tables import read_dataset_table

TABLE = "members"
DATA_PREFIX = "lake/warehouse/members/data/"
# Logical evaluation time of the registered upkeep jobs when the scheduler supplies none.
DEFAULT_AS_OF = datetime(2026, 1, 1, 0, 0)


def _t(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_dataset_table(spark, sf_dir, name)


def members_compaction_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the current members image into files near the target size, rows unchanged, and
    return the plan: per partition files, bytes, rows and output files."""
    c = versions.current_version(_t(spark, sf_dir, "table_commits"), TABLE)
    image = versions.image(_t(spark, sf_dir, "member_history"), c)
    area = workspace.new_area(spark, "compact_files")
    image.write.parquet(f"{area}/current")
    upkeep.compact_files(spark, f"{area}/current", f"{area}/compacted")
    return upkeep.compaction_plan(_t(spark, sf_dir, "data_files"), TABLE, c)


def members_orphan_files(
    spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF, min_age: timedelta = timedelta(days=1)
) -> DataFrame:
    """Members data files in storage that no version references, older than the cutoff."""
    return upkeep.orphan_files(
        _t(spark, sf_dir, "storage_objects"), _t(spark, sf_dir, "data_files"), TABLE, DATA_PREFIX, as_of, min_age
    )


def members_daily_upkeep(
    spark: SparkSession,
    sf_dir: str,
    keep_newest: int = 2,
    as_of: datetime = DEFAULT_AS_OF,
    min_age: timedelta = timedelta(days=1),
) -> DataFrame:
    """Prune the members history and list the files to remove: ``expire`` for files only pruned versions use,
    ``orphan`` for unreferenced files old enough. A path gets one action at most."""
    kept = versions.kept_versions(_t(spark, sf_dir, "table_commits"), TABLE, keep_newest, _t(spark, sf_dir, "read_tags"))
    prune_history(_t(spark, sf_dir, "member_history"), kept, workspace.new_area(spark, "member_upkeep") + "/member_history")
    expire = upkeep.expiring_files(_t(spark, sf_dir, "data_files"), TABLE, kept).select(
        "path", F.lit("expire").alias("action")
    )
    orphan = members_orphan_files(spark, sf_dir, as_of, min_age).select(
        F.col("object_path").alias("path"), F.lit("orphan").alias("action")
    )
    return expire.unionByName(orphan)


def damaged_files(data_files: DataFrame, storage: DataFrame) -> DataFrame:
    """Files that a table version needs but storage has lost (``missing``) or holds with
    another size (``size``), one row per version that uses the file."""
    stored = storage.select(F.col("object_path").alias("file_path"), F.col("size_bytes").alias("_stored"))
    problem = F.when(F.col("_stored").isNull(), "missing").when(F.col("_stored") != F.col("file_size_bytes"), "size")
    checked = data_files.join(stored, "file_path", "left").withColumn("problem", problem)
    return checked.filter(F.col("problem").isNotNull()).select(
        "file_path", "version", "table_name", "problem", "record_count"
    )


def table_file_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Damaged files of every version of every table, to be mended before a restore."""
    return damaged_files(_t(spark, sf_dir, "data_files"), _t(spark, sf_dir, "storage_objects"))


def small_file_plan_of_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which small files of the current members version the weekly upkeep merges, and into what."""
    c = versions.current_version(_t(spark, sf_dir, "table_commits"), TABLE)
    return small_file_plan(_t(spark, sf_dir, "data_files"), TABLE, c)
