"""Jobs preparing key-value items: payload compression, the size guard, and PUT items not
cancelled by a DELETE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators.joins import null_safe_anti_join
from tessera.sinks.errors import error_records, row_json, write_error_log
from tessera.sinks.kv import ITEM_SIZE_LIMIT, compress_payload, guard_size, rejected_items
from tessera.sources.tables import read_dataset_table


def kv_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset_table(spark, sf_dir, "kv_items")


def compressed_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every item's payload gzipped (level 9) to binary; NULL payloads stay NULL."""
    return compress_payload(kv_items(spark, sf_dir)).select("item_id", "payload_gz")


def write_rejects(items: DataFrame, path: str, limit: int = ITEM_SIZE_LIMIT) -> None:
    """Append items over the size limit to the error log (their keys and size as JSON)."""
    rejects = rejected_items(items, limit)
    write_error_log(
        error_records(
            rejects,
            F.lit("kv_items"),
            F.lit("kv_size_guard"),
            row_json(["item_id", "pk", "sk", "item_size"]),
            F.col("changed_at"),
            F.concat(F.lit("item over the size limit of "), F.lit(str(limit)), F.lit(" bytes")),
        ),
        path,
    )


def size_guard(spark: SparkSession, sf_dir: str, limit: int = ITEM_SIZE_LIMIT) -> DataFrame:
    """Whether each PUT item fits the store's item size limit after compression; rejected
    items go to the error log."""
    puts = kv_items(spark, sf_dir).filter(F.col("op") == "PUT")
    write_rejects(puts, workspace.new_area(spark, "kv_size_guard") + "/errors", limit)
    return guard_size(puts, limit).select("item_id", "accepted")


def puts_without_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """PUT items with no DELETE for the same pk, sk and gsi1_pk (NULL matching NULL)."""
    items = kv_items(spark, sf_dir)
    puts = items.filter(F.col("op") == "PUT")
    deletes = items.filter(F.col("op") == "DELETE")
    return null_safe_anti_join(puts, deletes, ["pk", "sk", "gsi1_pk"]).select("item_id")
