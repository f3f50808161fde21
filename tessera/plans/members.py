"""Jobs over the versioned members table: change capture, bookmarks, time travel, pruning
and profiling.

The table is kept as full images per version (``member_history``) with a commits table and
a bookmarks table. Parameters (version range, consumer, times) are keyword arguments whose
defaults are the values the scheduled jobs use.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators import bookmarks as bm
from tessera.operators import cdc, versions
from tessera.operators.dedup import dedup_rows
from tessera.operators.joins import join_null_safe
from tessera.schemas import MEMBER_COLUMNS
from tessera.sinks.tables import read_current_version, write_next_version
from tessera.sources.tables import read_dataset_table

TABLE = "members"
EXCLUDED = ("load_no",)
MERGE_KEY = ("member_id",)
# Logical time stamped on bookmarks written by the registered jobs.
DEFAULT_TAG_TIME = datetime(2026, 1, 2, 11, 0)


def member_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset_table(spark, sf_dir, "member_history")


def table_commits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset_table(spark, sf_dir, "table_commits")


def read_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset_table(spark, sf_dir, "read_tags")


def distinct_member_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole-row distinct member history, NULL equal to NULL."""
    return dedup_rows(member_history(spark, sf_dir))


def current_table_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current version and its commit time for every versioned table."""
    return versions.current_versions(table_commits(spark, sf_dir))


def member_commit_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every commit's time as timestamp, text and change-reader millisecond bound."""
    return versions.commit_times(table_commits(spark, sf_dir))


def member_changelog(
    spark: SparkSession, sf_dir: str, from_version: int = 2, to_version: int = 5
) -> DataFrame:
    """INSERT/DELETE changelog of members for each commit in ``(from, to]``."""
    return cdc.changelog_between(member_history(spark, sf_dir), from_version, to_version)


def member_net_changes(
    spark: SparkSession, sf_dir: str, from_version: int = 2, to_version: int = 5
) -> DataFrame:
    """Net changes of members between two versions."""
    return cdc.net_changes_between(member_history(spark, sf_dir), from_version, to_version)


def member_upserts(
    spark: SparkSession, sf_dir: str, from_version: int = 2, to_version: int = 5
) -> DataFrame:
    """Member rows to upsert between two versions, ignoring changes only in ``load_no``."""
    changes = member_net_changes(spark, sf_dir, from_version, to_version)
    return cdc.effective_upserts(changes, EXCLUDED)


def member_deleted_keys(
    spark: SparkSession, sf_dir: str, from_version: int = 2, to_version: int = 5
) -> DataFrame:
    """Member ids deleted between two versions and not re-inserted: present in the first
    image and absent from the second."""
    return cdc.deleted_keys_between(member_history(spark, sf_dir), from_version, to_version, MERGE_KEY)


def members_deleted_and_reinserted(
    spark: SparkSession, sf_dir: str, from_version: int = 2, to_version: int = 5
) -> DataFrame:
    """Distinct member rows (ignoring ``load_no``) both deleted and re-inserted between two
    versions, matched with NULL equal to NULL."""
    changes = member_net_changes(spark, sf_dir, from_version, to_version)
    compare = [c for c in MEMBER_COLUMNS if c not in EXCLUDED]
    deletes = changes.filter(F.col(cdc.CHANGE_TYPE) == cdc.DELETE)
    inserts = changes.filter(F.col(cdc.CHANGE_TYPE) == cdc.INSERT)
    return join_null_safe(deletes, inserts, compare)


def consumer_incremental_read(
    spark: SparkSession, sf_dir: str, consumer: str = "silver_merge"
) -> DataFrame:
    """A consumer's incremental read of members since its bookmark."""
    read = bm.incremental_changelog(
        member_history(spark, sf_dir),
        table_commits(spark, sf_dir),
        read_tags(spark, sf_dir),
        TABLE,
        consumer,
        EXCLUDED,
    )
    return read.rows


def consumer_read_by_date(
    spark: SparkSession,
    sf_dir: str,
    consumer: str = "silver_merge",
    date_col: str = "updated_at",
    safety_interval: str = "2 hours",
) -> DataFrame:
    """A consumer's incremental read of members by update time since its bookmark."""
    read = bm.incremental_by_date(
        member_history(spark, sf_dir),
        table_commits(spark, sf_dir),
        read_tags(spark, sf_dir),
        TABLE,
        consumer,
        date_col,
        safety_interval,
    )
    return read.rows


def bookmark_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bookmarked and current version of every consumer bookmark, and whether it is behind."""
    return bm.pending_changes(read_tags(spark, sf_dir), table_commits(spark, sf_dir))


def _write_bookmarks(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    root = workspace.new_area(spark, name) + "/bookmarks"
    write_next_version(rows, root, spark)
    return read_current_version(spark, root)


def bookmarks_after_advance(
    spark: SparkSession,
    sf_dir: str,
    consumer: str = "silver_merge",
    tagged_at: datetime = DEFAULT_TAG_TIME,
) -> DataFrame:
    """The bookmark table after moving a consumer's members bookmark to the current version."""
    commits = table_commits(spark, sf_dir)
    upper = versions.current_version(commits, TABLE)
    rows = bm.advance_bookmark(read_tags(spark, sf_dir), TABLE, consumer, upper, tagged_at)
    return _write_bookmarks(spark, rows, "advance_bookmark")


def bookmarks_after_drop(spark: SparkSession, sf_dir: str, consumer: str = "kv_sync") -> DataFrame:
    """The bookmark table after removing a consumer's members bookmark."""
    rows = bm.drop_bookmark(read_tags(spark, sf_dir), TABLE, consumer)
    return _write_bookmarks(spark, rows, "drop_bookmark")


def members_as_of(
    spark: SparkSession, sf_dir: str, at: datetime = datetime(2025, 8, 1)
) -> DataFrame:
    """The members table as it was at a given time."""
    return versions.read_as_of(member_history(spark, sf_dir), table_commits(spark, sf_dir), TABLE, at=at)


def members_rebuilt_from_changelogs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current members image rebuilt by replaying every commit's changelog onto the first
    image; raises if the rebuilt rows differ from the current image."""
    history = member_history(spark, sf_dir)
    commits = table_commits(spark, sf_dir)
    c = versions.current_version(commits, TABLE)
    first = min(int(r["version"]) for r in history.select("version").distinct().collect())
    changelog = cdc.changelog_between(history, first, c)
    rebuilt = cdc.replay_changelog(versions.image(history, first), changelog)
    rebuilt = rebuilt.checkpoint()
    differing = cdc.multiset_difference_count(rebuilt, versions.image(history, c))
    if differing:
        raise ValueError(f"replayed changelogs differ from version {c} by {differing} rows")
    return rebuilt


def prune_history(history: DataFrame, kept: list[int], path: str) -> None:
    """Write the kept versions of a history as a new table partitioned by version; versions
    outside ``kept`` are not carried over and can no longer be read from it. The kept list
    is a literal filter, so only the kept versions are scanned."""
    history.filter(F.col("version").isin(kept)).write.partitionBy("version").parquet(path)


def pruned_member_history(spark: SparkSession, sf_dir: str, keep_newest: int = 2) -> DataFrame:
    """The members history after pruning to the newest versions plus every bookmarked one."""
    kept = versions.kept_versions(table_commits(spark, sf_dir), TABLE, keep_newest, read_tags(spark, sf_dir))
    history = member_history(spark, sf_dir)
    path = workspace.new_area(spark, "prune_history") + "/member_history"
    prune_history(history, kept, path)
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


def salary_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per fund in the current members image: member rows, and approximate median and 90th
    percentile salary (rank error at most 1/accuracy of the group).

    ``percentile_approx`` merges fixed-size sketches map-side, so a fund holding a large
    share of members never moves to one task whole.
    """
    c = versions.current_version(table_commits(spark, sf_dir), TABLE)
    current = versions.image(member_history(spark, sf_dir), c)
    q = F.percentile_approx("salary", [0.5, 0.9], accuracy)
    return (
        current.groupBy("fund_code")
        .agg(F.count(F.lit(1)).alias("members"), q.alias("_q"))
        .select(
            "fund_code",
            "members",
            F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(12,2)").alias("p90"),
        )
    )


def change_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per commit of the members table after the first: rows inserted and deleted, and
    members added, removed and updated (a member with both an inserted and a deleted row in
    the same commit). One changelog aggregation, then one grouped count per commit."""
    history = member_history(spark, sf_dir)
    commits = table_commits(spark, sf_dir)
    c = versions.current_version(commits, TABLE)
    first = min(int(r["version"]) for r in history.select("version").distinct().collect())
    log = cdc.changelog_between(history, first, c)
    per_member = log.groupBy(cdc.COMMIT_VERSION, "member_id").agg(
        F.count_if(F.col(cdc.CHANGE_TYPE) == cdc.INSERT).alias("_ins"),
        F.count_if(F.col(cdc.CHANGE_TYPE) == cdc.DELETE).alias("_del"),
    )
    before = history.select(F.col("version").alias("_v"), "member_id").distinct()
    flagged = (
        per_member.join(
            before.select((F.col("_v") + 1).alias(cdc.COMMIT_VERSION), "member_id", F.lit(True).alias("_was")),
            [cdc.COMMIT_VERSION, "member_id"],
            "left",
        )
        .join(
            before.select(F.col("_v").alias(cdc.COMMIT_VERSION), "member_id", F.lit(True).alias("_is")),
            [cdc.COMMIT_VERSION, "member_id"],
            "left",
        )
    )
    was, is_ = F.coalesce("_was", F.lit(False)), F.coalesce("_is", F.lit(False))
    return flagged.groupBy(F.col(cdc.COMMIT_VERSION).alias("version")).agg(
        F.sum("_ins").cast("bigint").alias("rows_inserted"),
        F.sum("_del").cast("bigint").alias("rows_deleted"),
        F.count_if(~was & is_).alias("members_added"),
        F.count_if(was & ~is_).alias("members_removed"),
        F.count_if(was & is_ & (F.col("_ins") > 0) & (F.col("_del") > 0)).alias("members_updated"),
    )
