"""Reads through the session catalog: whole-table scans and the first-run test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import scan_table, table_is_empty, table_path


def register_dataset_tables(spark: SparkSession, sf_dir: str, names: list[str]) -> None:
    """Name dataset-folder tables in the session catalog (as views over their files)."""
    for name in names:
        spark.read.parquet(table_path(sf_dir, name)).createOrReplaceTempView(name)


def member_history_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """member_history read as a named catalog table, with the schema the catalog holds."""
    register_dataset_tables(spark, sf_dir, ["member_history"])
    return scan_table(spark, "member_history")


def first_run_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each of member_history, fund_ref and no_such_table is missing or empty."""
    register_dataset_tables(spark, sf_dir, ["member_history", "fund_ref"])
    names = ["member_history", "fund_ref", "no_such_table"]
    return spark.createDataFrame(
        [(n, table_is_empty(spark, n)) for n in names], "table_name string, is_empty boolean"
    )
