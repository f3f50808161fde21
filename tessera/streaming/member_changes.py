"""Continuous change capture of the members table.

The member history is streamed as versions land. For each micro-batch the new versions are
applied in commit order: the upserts of each commit (inserts not cancelled by an equal
delete, excluded columns ignored) replace the target rows of their members, nothing is
deleted. All versions of a batch go into one merge, since after several commits a member's
rows are those of the last commit that upserted it. The last applied version is recorded
after the target write, and versions at or below it are skipped, so a replayed batch or a
restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import cdc
from tessera.operators.joins import null_safe_anti_join
from tessera.sinks.tables import read_current_version, replace_by_key, write_next_version
from tessera.streaming.sources import stream_folder


def latest_upserts(history: DataFrame, versions: Sequence[int], exclude_cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """For consecutive versions ``versions[0] .. versions[-1]`` (all known to exist, even
    with an empty image): per key, the effective upserts of the last commit in the range
    that upserted that key."""
    changelog = cdc.changelog_between(history, versions[0], versions[-1], known_versions=versions)
    data_cols = [c for c in changelog.columns if c not in cdc.CHANGE_COLUMNS]
    compare = [c for c in data_cols if c not in set(exclude_cols)] + [cdc.COMMIT_VERSION]
    inserts = changelog.filter(F.col(cdc.CHANGE_TYPE) == cdc.INSERT)
    deletes = changelog.filter(F.col(cdc.CHANGE_TYPE) == cdc.DELETE)
    upserts = null_safe_anti_join(inserts, deletes, compare)
    w = Window.partitionBy(*keys)
    return (
        upserts.withColumn("_last", F.max(cdc.COMMIT_VERSION).over(w))
        .filter(F.col(cdc.COMMIT_VERSION) == F.col("_last"))
        .select(*data_cols)
    )


def last_applied(spark: SparkSession, progress_root: str) -> int | None:
    """The last version applied to the target, None before the first."""
    progress = read_current_version(spark, progress_root)
    return None if progress is None else progress.first()["version"]


def committed_versions(
    spark: SparkSession, history_path: str, commits_path: str, table: str, after: int | None
) -> list[int]:
    """Landed versions of ``table`` that are committed and later than ``after``.

    The filter on ``version`` reaches the scan, so applied versions are not read again.
    """
    later = F.lit(True) if after is None else F.col("version") > after
    commits = spark.read.parquet(commits_path).where((F.col("table_name") == table) & later).select("version").distinct()
    landed = spark.read.parquet(history_path).where(later).select("version").distinct()
    return [int(r["version"]) for r in landed.join(commits, "version", "left_semi").collect()]


def apply_versions(
    spark: SparkSession,
    history_path: str,
    new_versions: Sequence[int],
    target_root: str,
    progress_root: str,
    keys: Sequence[str],
    exclude_cols: Sequence[str],
) -> None:
    """Apply newly landed versions (ascending) to the target, then record progress."""
    done = last_applied(spark, progress_root)
    todo = sorted(v for v in new_versions if done is None or v > done)
    if not todo:
        return
    history = spark.read.parquet(history_path)
    target = read_current_version(spark, target_root)
    if target is None:
        first = todo.pop(0)
        write_next_version(history.filter(F.col("version") == first).drop("version"), target_root, spark)
        done = first
        if todo:
            target = read_current_version(spark, target_root)
    if todo:
        upserts = latest_upserts(history, [done, *todo], exclude_cols, keys)
        write_next_version(replace_by_key(target, upserts, keys), target_root, spark)
        done = todo[-1]
    write_next_version(spark.createDataFrame([(int(done),)], "version bigint"), progress_root, spark)


def start_member_capture(
    spark: SparkSession,
    history_folder: str,
    history_path: str,
    target_root: str,
    progress_root: str,
    checkpoint: str,
    schema,
    keys: Sequence[str] = ("member_id",),
    exclude_cols: Sequence[str] = ("load_no",),
    glob: str | None = None,
    available_now: bool = True,
    commits_path: str | None = None,
    table: str = "members",
    commits_folder: str | None = None,
) -> StreamingQuery:
    """Start the capture stream over the landed history files.

    With ``commits_path``, the table of commits, a version counts once its commit is there,
    which a writer adds after the version's last file. Files of a version may then land in
    several batches: it is applied with the first batch that finds it committed. The commits
    are streamed beside the history, so a commit starts a batch even if no file follows it;
    ``commits_folder`` is where to stream them from if ``commits_path`` is a single file.
    A checkpoint belongs to one of the two forms and cannot be continued by the other.
    """
    stream = stream_folder(spark, history_folder, schema, glob)
    if commits_path:
        commits = stream_folder(spark, commits_folder or commits_path, spark.read.parquet(commits_path).schema)
        stream = stream.select("version").unionByName(commits.select("version"))

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        if commits_path:
            landed = committed_versions(spark, history_path, commits_path, table, last_applied(spark, progress_root))
        else:
            landed = [int(r["version"]) for r in batch.select("version").distinct().collect()]
        if landed:
            apply_versions(spark, history_path, landed, target_root, progress_root, keys, exclude_cols)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
