"""Member totals per fund, kept up to date by what changed between two table versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators import bookmarks as bm
from tessera.operators import versions
from tessera.plans.member_flows import FlowOutcome, read_bookmarks
from tessera.sinks.keyed_tables import create_keyed_table, read_keyed_table, replace_partitions, rows_near
from tessera.sinks.tables import write_next_version

KEY = ["fund_code"]
TOTALS = {"members": "bigint", "dependants_total": "bigint", "salary_total": "decimal(22,2)"}


def total_changes(history: DataFrame, since: int | None, upto: int) -> DataFrame:
    """By how much the totals of each fund differ between two images; funds without a changed
    row are left out. Without ``since`` these are the totals of image ``upto`` themselves.

    Rows of an image that are equal in all columns count once. A member counts once per fund,
    so it is lost only when its last row there is gone. Rows are added up by member first,
    which also spreads a fund that holds a large part of all members.
    """
    rows = history.where(F.col("version").isin([v for v in (since, upto) if v is not None]))
    had = lambda v: F.max(F.col("version").eqNullSafe(F.lit(v))).cast("int")
    columns = [c for c in history.columns if c != "version"]
    distinct = rows.groupBy(*columns).agg(had(since).alias("before"), had(upto).alias("after"))
    step = F.col("after") - F.col("before")
    members = distinct.groupBy("fund_code", "member_id").agg(
        (F.max("after") - F.max("before")).alias("members"),
        F.sum(step * F.coalesce("dependants", F.lit(0))).alias("dependants_total"),
        F.sum(step * F.coalesce("salary", F.lit(0))).alias("salary_total"),
        F.max(step != 0).alias("changed"),
    )
    return (
        members.groupBy("fund_code").agg(*(F.sum(c).cast(t).alias(c) for c, t in TOTALS.items()), F.max("changed").alias("changed"))
        .where("changed").drop("changed")
    )


def apply_changes(totals: DataFrame, changes: DataFrame, upto: int) -> DataFrame:
    """``totals`` after ``changes``; a fund without members leaves.

    ``version`` tells up to which version a fund's changes are in. Those already at ``upto``
    stay, so changes that are applied again after a crash do not count twice.
    """
    old, new = totals.alias("old"), changes.alias("new")
    both = old.join(new, F.col("old.fund_code").eqNullSafe(F.col("new.fund_code")), "full")
    done = F.col("new.members").isNull() | F.coalesce(F.col("old.version") >= upto, F.lit(False))
    value = lambda c: F.when(done, F.col(f"old.{c}")).otherwise(
        F.coalesce(F.col(f"old.{c}"), F.lit(0)) + F.coalesce(F.col(f"new.{c}"), F.lit(0))
    )
    return both.select(
        F.coalesce("old.fund_code", "new.fund_code").alias("fund_code"),
        *(value(c).cast(t).alias(c) for c, t in TOTALS.items()),
        F.when(done, F.col("old.version")).otherwise(F.lit(upto)).cast("bigint").alias("version"),
    ).where("members > 0")


def refresh_fund_totals(
    spark: SparkSession,
    history: DataFrame,
    commits: DataFrame,
    bookmarks_root: str,
    target: str,
    table: str,
    consumer: str,
    tagged_at: datetime,
    restart: bool = False,
    buckets: int = 16,
) -> FlowOutcome:
    """Bring the totals at ``target`` up to the current version of ``table``.

    The target is a keyed table, made with ``buckets`` partitions.

    Without a target or a bookmark, or with ``restart``, the target is built in full. If
    nothing changed, nothing is written. Otherwise only partitions of funds with changes are
    replaced. The bookmark moves after the target is written.
    """
    bookmarks = read_bookmarks(spark, bookmarks_root)
    current = versions.current_version(commits, table)
    if current is None:
        raise ValueError(f"table {table!r} has no version")
    since = bm.bookmarked_version(bookmarks, table, consumer)
    if restart or since is None or read_keyed_table(spark, target) is None:
        mode = "full"
        built = total_changes(history, None, current).withColumn("version", F.lit(current).cast("bigint"))
        create_keyed_table(built, target, KEY, buckets)
    elif since == current:
        return FlowOutcome("unchanged", current, None)
    else:
        mode = "incremental"
        changes = workspace.written(total_changes(history, since, current), "fund-changes")
        near, touched = rows_near(spark, target, KEY, changes)
        replace_partitions(apply_changes(near, changes, current), target, KEY, touched)
    write_next_version(bm.advance_bookmark(bookmarks, table, consumer, current, tagged_at), bookmarks_root, spark)
    return FlowOutcome(mode, current, current)


def read_fund_totals(spark: SparkSession, target: str) -> DataFrame:
    """The totals, one row per fund with members."""
    return read_keyed_table(spark, target).select(*KEY, *TOTALS)
