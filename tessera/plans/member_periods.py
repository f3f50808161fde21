"""The member history dimension: periods in which a member's data stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.members import EXCLUDED, TABLE, member_history, table_commits
from tessera.schemas import MEMBER_COLUMNS


def unchanged_periods(history: DataFrame, commits: DataFrame, table: str, state: list[str]) -> DataFrame:
    """One row per distinct ``state`` and unbroken run of versions that hold it, with the
    first version of the run, the first version after it and their commit times.

    Versions are numbered in order; within a state, a run is where that number and the row
    number advance together. A state's window holds one row per version at most, and the
    run's aggregation reuses the window's partitioning.
    """
    times = commits.filter(F.col("table_name") == table).groupBy("version").agg(F.max("committed_at").alias("_at"))
    in_order = Window.orderBy("version")
    # One row per table version, so this window stays small whatever the table's size.
    numbered = (
        history.select("version").distinct().join(times, "version", "left")
        .select(
            "version", F.col("_at").alias("valid_from"), F.row_number().over(in_order).alias("_n"),
        )
    )
    held = history.select(*state, "version").distinct().join(numbered.select("version", "_n"), "version")
    run = F.col("_n") - F.row_number().over(Window.partitionBy(*state).orderBy("version"))
    runs = held.withColumn("_run", run).groupBy(*state, "_run").agg(
        F.min("version").alias("from_version"), (F.max("_n") + 1).alias("_n")
    )
    starts = numbered.select(F.col("version").alias("from_version"), "valid_from")
    ends = numbered.select("_n", F.col("version").alias("to_version"), F.col("valid_from").alias("valid_to"))
    return runs.join(starts, "from_version").join(ends, "_n", "left").select(
        *state, "from_version", "to_version", "valid_from", "valid_to",
        F.col("to_version").isNull().alias("is_current"),
    )


def member_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every member state with the versions and times between which it held."""
    state = [c for c in MEMBER_COLUMNS if c not in EXCLUDED]
    return unchanged_periods(member_history(spark, sf_dir), table_commits(spark, sf_dir), TABLE, state)
