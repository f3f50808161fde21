"""Table versions: current version, commit times and time-travel resolution.

A versioned table is kept as a history DataFrame (data columns plus ``version``, one full
image per version) and a commits DataFrame ``(table_name, version, committed_at)``. Version
resolution runs over the small commits table; only single control values reach the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def _commit_order() -> Column:
    """Commit order: latest ``committed_at`` first, NULL times oldest, ties to the higher
    version. Compared to the microsecond."""
    return F.struct(
        F.col("committed_at").isNotNull().alias("_has_time"),
        F.col("committed_at"),
        F.col("version"),
    )


def current_versions(commits: DataFrame) -> DataFrame:
    """One row per table: the version with the latest commit time, and that time.

    A NULL time loses to any time; equal times go to the higher version; if every time is
    NULL the highest version wins.
    """
    best = F.max_by(F.struct("version", "committed_at"), _commit_order())
    return (
        commits.groupBy("table_name")
        .agg(best.alias("_c"))
        .select("table_name", F.col("_c.version").alias("version"), F.col("_c.committed_at").alias("committed_at"))
    )


def current_version(commits: DataFrame, table: str) -> int | None:
    """The current version of ``table``, or None when it has no commits."""
    row = current_versions(commits.filter(F.col("table_name") == table)).first()
    return None if row is None else int(row["version"])


def commit_time(commits: DataFrame, table: str, version: int) -> datetime | None:
    """Commit time of one version (None when unknown or NULL)."""
    row = (
        commits.filter((F.col("table_name") == table) & (F.col("version") == version))
        .select("committed_at")
        .first()
    )
    return None if row is None else row["committed_at"]


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a wall-clock (zone-less) timestamp read as UTC."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), col.cast("timestamp_ntz"))


def commit_times(commits: DataFrame) -> DataFrame:
    """Each commit's time as stored, as ``yyyy-MM-dd HH:mm:ss`` text, and as the millisecond
    bound ``(epoch seconds + 1) * 1000`` a time-bounded change reader uses."""
    return commits.select(
        "table_name",
        "version",
        "committed_at",
        F.date_format("committed_at", "yyyy-MM-dd HH:mm:ss").alias("committed_text"),
        ((epoch_seconds("committed_at") + 1) * 1000).cast("bigint").alias("bound_ms"),
    )


def version_as_of(commits: DataFrame, table: str, at: datetime) -> int:
    """The version of ``table`` current at time ``at``: greatest commit time not after
    ``at``, ties to the higher version. Raises when there is none."""
    eligible = commits.filter(
        (F.col("table_name") == table)
        & F.col("committed_at").isNotNull()
        & (F.col("committed_at") <= F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz"))
    )
    row = current_versions(eligible).first()
    if row is None:
        raise ValueError(f"table {table!r} has no version committed at or before {at}")
    return int(row["version"])


def image(history: DataFrame, version: int) -> DataFrame:
    """The full image of one version, without the ``version`` column. The filter on the
    version column prunes partitions (or row groups) at the scan."""
    return history.filter(F.col("version") == version).drop("version")


def read_as_of(
    history: DataFrame,
    commits: DataFrame,
    table: str,
    at: datetime | None = None,
    version: int | None = None,
    bookmarks: DataFrame | None = None,
    consumer: str | None = None,
) -> DataFrame:
    """The table as it was at a time, a version, or a consumer's bookmark."""
    if version is None and bookmarks is not None and consumer is not None:
        from tessera.operators.bookmarks import bookmarked_version

        version = bookmarked_version(bookmarks, table, consumer)
        if version is None:
            raise ValueError(f"consumer {consumer!r} has no bookmark on {table!r}")
    if version is None:
        if at is None:
            raise ValueError("give a time, a version or a bookmark")
        version = version_as_of(commits, table, at)
    return image(history, version)


def kept_versions(
    commits: DataFrame, table: str, keep_newest: int, bookmarks: DataFrame | None = None
) -> list[int]:
    """The ``keep_newest`` newest versions by commit order plus every bookmarked version.

    The result is a short list of control values (bounded by the retention setting plus the
    number of bookmarks), used as a literal filter so version pruning reaches the scan.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("table_name").orderBy(
        F.col("committed_at").isNotNull().desc(), F.col("committed_at").desc(), F.col("version").desc()
    )
    newest = (
        commits.filter(F.col("table_name") == table)
        .select("table_name", "version", "committed_at")
        .distinct()
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= keep_newest)
        .select("version")
    )
    kept = {int(r["version"]) for r in newest.collect()}
    if bookmarks is not None:
        kept |= {
            int(r["version"])
            for r in bookmarks.filter(F.col("table_name") == table).select("version").distinct().collect()
        }
    return sorted(kept)
