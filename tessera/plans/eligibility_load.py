"""Loads of the eligibility dataset under its contract: the full load that publishes clean
rows by day, and the checks over only what changed since the last checked version."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators import bookmarks as bm
from tessera.operators import contracts as ct
from tessera.operators import versions
from tessera.plans.eligibility_contract import (
    DEFAULT_AS_OF,
    ELIGIBILITY_CONTRACT,
    eligibility,
    master_ref,
    row_level_failures,
)
from tessera.sinks.errors import error_records, row_json, write_error_log
from tessera.sinks.tables import cluster_for_partitioned_write, overwrite_table, write_next_version
from tessera.sources.tables import read_dataset_table

TABLE = "eligibility"
CHECK_CONSUMER = "contract_check"
PUBLISHED_TABLE = "published_eligibility"
# Columns that decide between equally new rows of one key, most important first.
TIE_ORDER = ("is_eligible", "eligibility_reason", "price", "currency", "discount_percentage", "tax_rate")


def with_failures(rows: DataFrame, parents: DataFrame, contract=ELIGIBILITY_CONTRACT) -> DataFrame:
    """``rows`` with ``_failed``: the names of all row-level checks that a row fails, foreign
    keys without a parent included (a NULL key has none to miss)."""
    out = rows.withColumn("_failed", row_level_failures(rows))
    for fk in contract["foreign_keys"]:
        field = fk["field"]
        known = parents.filter(F.col("ref_kind") == fk["parent_kind"]).select(
            F.col("ref_id").alias(field), F.lit(True).alias("_known")
        ).distinct()
        orphan = F.col(field).isNotNull() & F.col("_known").isNull()
        names = F.when(orphan, F.array(F.lit(f"foreign_key({field})"))).otherwise(F.array().cast("array<string>"))
        out = out.join(known, field, "left").withColumn("_failed", F.concat("_failed", names)).drop("_known")
    return out.select(*rows.columns, "_failed")


def newest_per_key(rows: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """The newest whole row per key; ties go to the greatest values in ``TIE_ORDER``. A
    maximum is combined map-side, so a key with many rows never moves whole."""
    rest = [time_col, *TIE_ORDER]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in rest]).select(*rows.columns)


def eligibility_load(spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Reject rows that break the contract to the error log, leave out expired ones, keep the
    newest per key and publish the rest as a catalog table partitioned by day.

    The published table is replaced in one write and holds one version.
    """
    area = workspace.new_area(spark, "eligibility_load")
    rows = eligibility(spark, sf_dir)
    checked = with_failures(rows, master_ref(spark, sf_dir))
    rejected = checked.filter(F.size("_failed") > 0)
    write_error_log(
        error_records(
            rejected, F.lit(TABLE), F.lit("eligibility_load"), row_json(rows.columns),
            F.lit(as_of.isoformat(sep=" ")), F.array_join("_failed", ", "),
        ),
        f"{area}/errors",
    )
    retention = ELIGIBILITY_CONTRACT["retention"]
    tier = ct.retention_tier(
        retention["field"], as_of, retention["archive_after_years"], retention["delete_after_years"]
    )
    valid = checked.filter((F.size("_failed") == 0) & (tier != "expired")).select(*rows.columns)
    newest = newest_per_key(valid, ELIGIBILITY_CONTRACT["primary_key"], "last_updated")
    dated = newest.withColumn("day", F.to_date("last_updated"))
    (
        cluster_for_partitioned_write(dated, ["day"])
        .write.mode("overwrite").partitionBy("day").option("path", f"{area}/table").saveAsTable(PUBLISHED_TABLE)
    )
    return spark.read.schema(dated.schema).parquet(f"{area}/table").select(*dated.columns)


def violation_counts(rows: DataFrame, parents: DataFrame, contract=ELIGIBILITY_CONTRACT) -> DataFrame:
    """Rows of ``rows`` failing each row-level check: declared field checks, custom checks
    (field ``*``) and foreign keys."""
    custom = ct.custom_counts(rows, contract["custom_checks"]).select(
        F.lit("*").alias("field"), "check_name", F.col("observed").alias("violations")
    )
    orphans = ct.foreign_key_orphans(rows, parents, contract["foreign_keys"]).select(
        "field", F.lit("foreign_key").alias("check_name"), F.col("orphan_rows").alias("violations")
    )
    return reduce(DataFrame.unionByName, [ct.field_check_violations(rows, contract), custom, orphans])


def changed_rows(history: DataFrame, since: int | None, upto: int | None) -> DataFrame:
    """Rows of image ``upto`` beyond those of image ``since``, repeats counted; every row when
    nothing was read before, none when there is nothing newer."""
    if upto is None or (since is not None and since >= upto):
        return history.drop("version").limit(0)
    current = versions.image(history, upto)
    return current if since is None else current.exceptAll(versions.image(history, since))


def incremental_checks(spark: SparkSession, sf_dir: str, tagged_at: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The contract's row-level checks over the rows changed since the last checked version.

    The changed rows are written once and read by every check. The bookmark moves to the
    version read only after the results are written.
    """
    area = workspace.new_area(spark, "eligibility_checks")
    history = read_dataset_table(spark, sf_dir, "eligibility_history")
    commits = read_dataset_table(spark, sf_dir, "table_commits").filter(F.col("table_name") == TABLE)
    tags = read_dataset_table(spark, sf_dir, "read_tags")
    newest = history.select("version").distinct().join(commits, "version", "left_semi").agg(F.max("version")).first()[0]
    since = bm.bookmarked_version(tags, TABLE, CHECK_CONSUMER)
    changed_rows(history, since, newest).write.parquet(f"{area}/changed")
    changed = spark.read.schema(history.drop("version").schema).parquet(f"{area}/changed")
    overwrite_table(violation_counts(changed, master_ref(spark, sf_dir)), f"{area}/results", num_partitions=1)
    if newest is not None and (since is None or since < newest):
        moved = bm.advance_bookmark(tags, TABLE, CHECK_CONSUMER, newest, tagged_at)
        write_next_version(moved, f"{area}/bookmarks", spark)
    return spark.read.parquet(f"{area}/results")
