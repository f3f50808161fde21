"""Incremental member pipelines driven by consumer bookmarks.

Each flow reads what changed since its consumer's bookmark, writes its target, and only then
moves the bookmark to exactly the version it read. Because every write here is idempotent
(a merge by key, a put or delete by key), a crash between the target write and the bookmark
write only repeats work on the next run. One writer per target and consumer is assumed.

The bookmark table and the targets are versioned folders (``tessera.sinks.tables``): every
write is a new version, so nothing is overwritten while it is being read.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators import bookmarks as bm
from tessera.operators import cdc, versions
from tessera.schemas import BOOKMARKS
from tessera.sinks import kv
from tessera.sinks.keyed_tables import create_keyed_table, merge_keys, read_keyed_table
from tessera.sinks.tables import merge_rows, read_current_version, reset_table, write_next_version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FlowOutcome:
    mode: str  # "full", "unchanged" or "incremental"
    version_read: int | None
    target_version: int | None


def read_bookmarks(spark: SparkSession, bookmarks_root: str) -> DataFrame:
    """The current bookmark table, or an empty one."""
    current = read_current_version(spark, bookmarks_root, BOOKMARKS)
    return current if current is not None else bm.empty_bookmarks(spark)


def assert_unique_keys(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise when any key appears on more than one row."""
    dup = rows.groupBy(*keys).count().filter(F.col("count") > 1).limit(1)
    if not dup.isEmpty():
        raise ValueError(f"rows to merge hold a {list(keys)} key more than once")


def incremental_merge(
    spark: SparkSession,
    history: DataFrame,
    commits: DataFrame,
    bookmarks_root: str,
    target_root: str,
    table: str,
    consumer: str,
    keys: Sequence[str],
    exclude_cols: Sequence[str],
    tagged_at: datetime,
    strategy: str = "changelog",
    date_col: str | None = None,
    safety_interval: str | None = None,
    buckets: int | None = None,
) -> FlowOutcome:
    """Merge the changes since the consumer's bookmark into the target by ``keys``.

    A missing or empty target, or no bookmark, is a first run: the whole current image
    overwrites the target. Nothing changed: no write. Otherwise the changes replace the
    target rows of their keys (which must be unique among the changes); nothing is deleted.
    ``strategy`` picks the change reader: ``"changelog"`` (effective upserts between the
    versions) or ``"date"`` (rows updated since the bookmarked commit minus a safety
    interval). The bookmark then moves to the version read.

    With ``buckets`` the target is a keyed table (``tessera.sinks.keyed_tables``), made with as
    many if missing, of which only partitions with changed keys are replaced. Otherwise it is a versioned folder, and every
    merge writes a whole new version.
    """
    bookmarks = read_bookmarks(spark, bookmarks_root)
    target = read_keyed_table(spark, target_root) if buckets else read_current_version(spark, target_root)
    if target is not None and target.isEmpty():
        target = None
    if target is None:
        bookmarks = bm.drop_bookmark(bookmarks, table, consumer)
    if strategy == "changelog":
        read = bm.incremental_changelog(history, commits, bookmarks, table, consumer, exclude_cols)
    elif strategy == "date":
        if not date_col or not safety_interval:
            raise ValueError("the date strategy needs date_col and safety_interval")
        read = bm.incremental_by_date(history, commits, bookmarks, table, consumer, date_col, safety_interval)
    else:
        raise ValueError(f"unknown change strategy {strategy!r}")
    if read.mode == "unchanged":
        return FlowOutcome(read.mode, read.upper_version, None)
    written = None
    if buckets and (read.mode == "full" or target is None):
        create_keyed_table(read.rows, target_root, keys, buckets)
    elif buckets:
        changes = workspace.written(read.rows, "changes")
        assert_unique_keys(changes, keys)
        merge_keys(changes, target_root, keys)
    elif read.mode == "full" or target is None:
        written = write_next_version(read.rows, target_root, spark)
    else:
        assert_unique_keys(read.rows, keys)
        written = write_next_version(merge_rows(target, read.rows, keys), target_root, spark)
    advanced = bm.advance_bookmark(bookmarks, table, consumer, read.upper_version, tagged_at)
    write_next_version(advanced, bookmarks_root, spark)
    return FlowOutcome(read.mode, read.upper_version, written)


def restart_consumer(
    spark: SparkSession,
    history: DataFrame,
    commits: DataFrame,
    bookmarks_root: str,
    target_root: str,
    table: str,
    consumer: str,
    keys: Sequence[str],
    exclude_cols: Sequence[str],
    tagged_at: datetime,
) -> FlowOutcome:
    """Clear the target and the consumer's bookmark (skipping what is missing), then load
    the current image in full and bookmark it."""
    reset_table(spark, target_root)
    bookmarks = read_bookmarks(spark, bookmarks_root)
    write_next_version(bm.drop_bookmark(bookmarks, table, consumer), bookmarks_root, spark)
    return incremental_merge(
        spark, history, commits, bookmarks_root, target_root, table, consumer, keys, exclude_cols, tagged_at
    )


def member_items(rows: DataFrame) -> DataFrame:
    """Member rows as key-value items: ``MEMBER#<id>`` / ``PROFILE`` with the row as JSON."""
    return rows.select(
        F.concat(F.lit("MEMBER#"), F.col("member_id").cast("string")).alias("pk"),
        F.lit("PROFILE").alias("sk"),
        F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("payload"),
        F.col("updated_at").alias("changed_at"),
        F.col("member_id").alias("item_id"),
    )


@dataclass(frozen=True)
class SyncOutcome:
    actions: DataFrame
    version_read: int | None
    put: kv.LoadCounts
    deleted: kv.LoadCounts
    rejected: DataFrame | None = None


def kv_sync(
    spark: SparkSession,
    history: DataFrame,
    commits: DataFrame,
    bookmarks_root: str,
    table: str,
    consumer: str,
    exclude_cols: Sequence[str],
    client_factory: Callable[[], Any],
    tagged_at: datetime,
    sleep: Callable[[float], None] | None = None,
) -> SyncOutcome:
    """Push member changes since the consumer's bookmark to a key-value store: put upserted
    members, then delete removed ones, then move the bookmark.

    With any item rejected or not deleted the bookmark stays, so the next run sends the
    changes again; ``rejected`` lists the items that are too large, for the error log."""
    extra = {} if sleep is None else {"sleep": sleep}
    bookmarks = read_bookmarks(spark, bookmarks_root)
    c = versions.current_version(commits, table)
    if c is None:
        raise ValueError(f"table {table!r} has no version")
    b = bm.bookmarked_version(bookmarks, table, consumer)
    empty = spark.createDataFrame([], "member_id bigint, action string")
    if b == c:
        return SyncOutcome(empty, c, kv.LoadCounts(0, 0), kv.LoadCounts(0, 0))
    if b is None:
        upserts = versions.image(history, c)
        removed = empty.select("member_id")
    else:
        changes = cdc.net_changes_between(history, b, c)
        upserts = cdc.effective_upserts(changes, exclude_cols)
        removed = cdc.deleted_keys_between(history, b, c, ["member_id"])
    upserts = upserts.checkpoint()
    put = kv.load_items(member_items(upserts), client_factory, **extra)
    removed = removed.checkpoint()
    delete_counts = kv.delete_keys(member_items_keys(removed), client_factory, **extra)
    if put.counts.failed or delete_counts.failed:
        log.warning("%d puts and %d deletes failed; the bookmark of %s stays", put.counts.failed, delete_counts.failed, consumer)
    else:
        write_next_version(bm.advance_bookmark(bookmarks, table, consumer, c, tagged_at), bookmarks_root, spark)
    actions = upserts.select("member_id", F.lit("put").alias("action")).distinct().unionByName(
        removed.select("member_id", F.lit("delete").alias("action"))
    )
    return SyncOutcome(actions, c, put.counts, delete_counts, put.rejected)


def member_items_keys(member_ids: DataFrame) -> DataFrame:
    """Store keys of members given by ``member_id``."""
    return member_ids.select(
        F.concat(F.lit("MEMBER#"), F.col("member_id").cast("string")).alias("pk"), F.lit("PROFILE").alias("sk")
    )
