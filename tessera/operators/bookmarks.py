"""Consumer bookmarks and incremental reads.

A bookmark row ``(table_name, consumer, version, tagged_at)`` names the last version of a
table a consumer has read. An incremental read compares it with the table's current version
and returns only what changed; the read also returns the version it read up to, and that
exact version is what the consumer bookmarks after its write succeeds, so versions landing
during a run are never skipped.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cdc import effective_upserts, net_changes_between
from tessera.operators.versions import commit_time, current_version, current_versions, image
from tessera.schemas import BOOKMARKS


class IncrementalRead(NamedTuple):
    """Rows to process and the version they bring the consumer up to (None: no version)."""

    rows: DataFrame
    upper_version: int | None
    mode: str  # "full", "unchanged" or "incremental"


def _is(table: str, consumer: str):
    return (F.col("table_name") == table) & (F.col("consumer") == consumer)


def bookmarked_version(bookmarks: DataFrame, table: str, consumer: str) -> int | None:
    """The consumer's bookmarked version of ``table``, or None without a bookmark."""
    row = bookmarks.filter(_is(table, consumer)).select(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def pending_changes(bookmarks: DataFrame, commits: DataFrame) -> DataFrame:
    """Per bookmark: bookmarked version, current version (NULL for a table without commits)
    and whether there is anything new (FALSE when either is missing)."""
    current = current_versions(commits).select("table_name", F.col("version").alias("current"))
    joined = bookmarks.join(current, "table_name", "left")
    return joined.select(
        "table_name",
        "consumer",
        F.col("version").alias("bookmarked"),
        "current",
        F.coalesce(F.col("version") != F.col("current"), F.lit(False)).alias("changed"),
    )


def advance_bookmark(
    bookmarks: DataFrame, table: str, consumer: str, version: int | None, tagged_at: datetime
) -> DataFrame:
    """The bookmark table with ``(table, consumer)`` set to ``version`` at ``tagged_at``,
    creating the row if missing. Idempotent; a missing version raises and changes nothing."""
    if version is None:
        raise ValueError(f"table {table!r} has no version to bookmark")
    spark = bookmarks.sparkSession
    row = spark.createDataFrame([(table, consumer, int(version), tagged_at.replace(tzinfo=None))], BOOKMARKS)
    return bookmarks.filter(~_is(table, consumer)).unionByName(row)


def drop_bookmark(bookmarks: DataFrame, table: str, consumer: str) -> DataFrame:
    """The bookmark table without ``(table, consumer)``; unchanged when there is none."""
    return bookmarks.filter(~_is(table, consumer))


def drop_table_bookmarks(bookmarks: DataFrame, table: str) -> DataFrame:
    """The bookmark table without any bookmark on ``table``."""
    return bookmarks.filter(F.col("table_name") != table)


def incremental_changelog(
    history: DataFrame,
    commits: DataFrame,
    bookmarks: DataFrame,
    table: str,
    consumer: str,
    exclude_cols=(),
) -> IncrementalRead:
    """A consumer's incremental read: the whole current image on a first read, no rows when
    nothing changed, otherwise the effective upserts since the bookmark."""
    c = current_version(commits, table)
    if c is None:
        raise ValueError(f"table {table!r} has no version")
    b = bookmarked_version(bookmarks, table, consumer)
    if b is None:
        return IncrementalRead(image(history, c), c, "full")
    if b == c:
        return IncrementalRead(image(history, c).limit(0), c, "unchanged")
    changes = net_changes_between(history, b, c)
    return IncrementalRead(effective_upserts(changes, exclude_cols), c, "incremental")


_INTERVAL = re.compile(r"(\d+) (second|minute|hour|day)s?")


def parse_interval(text: str) -> timedelta:
    """``'<digits> <unit>'`` with unit second, minute, hour or day (singular or plural).

    Anything else (``'1day'``, ``'1.5 days'``, ``''``) raises.
    """
    m = _INTERVAL.fullmatch(text or "")
    if not m:
        raise ValueError(f"bad interval {text!r}; expected '<digits> <second|minute|hour|day>[s]'")
    return timedelta(**{m.group(2) + "s": int(m.group(1))})


def incremental_by_date(
    history: DataFrame,
    commits: DataFrame,
    bookmarks: DataFrame,
    table: str,
    consumer: str,
    date_col: str,
    safety_interval: str,
) -> IncrementalRead:
    """Rows of the current image updated since the bookmarked commit time (cut to whole
    seconds) minus a safety interval. First read, or a bookmark without commit time: the
    whole image; unchanged: no rows. NULL dates drop; deletes are not seen.

    The bound is a literal, so the filter is pushed into the Parquet scan.
    """
    margin = parse_interval(safety_interval)
    c = current_version(commits, table)
    if c is None:
        raise ValueError(f"table {table!r} has no version")
    b = bookmarked_version(bookmarks, table, consumer)
    current = image(history, c)
    if b is None:
        return IncrementalRead(current, c, "full")
    if b == c:
        return IncrementalRead(current.limit(0), c, "unchanged")
    since = commit_time(commits, table, b)
    if since is None:
        return IncrementalRead(current, c, "full")
    bound = since.replace(microsecond=0) - margin
    rows = current.filter(F.col(date_col) >= F.lit(bound.isoformat(sep=" ")).cast("timestamp_ntz"))
    return IncrementalRead(rows, c, "incremental")


def empty_bookmarks(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], BOOKMARKS)
