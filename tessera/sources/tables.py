"""Reading named tables and dataset folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.schemas import REPORT_FEED as REPORT_FEED_SCHEMA  # ids and times typed, report fields as text


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a dataset folder holding one ``<name>.parquet`` per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A pattern that matches only the table's own path, be it a file or a folder of files;
    file streams take a pattern where they refuse a single file."""
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_dataset_table(
    spark: SparkSession, root: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one table of a dataset folder, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Whole read of a catalog table with the schema the catalog holds.

    A missing table raises; an empty one gives no rows and its full schema.
    """
    if not spark.catalog.tableExists(name):
        raise ValueError(f"table {name!r} does not exist")
    return spark.table(name)


def table_is_empty(spark: SparkSession, name: str) -> bool:
    """True if no table ``name`` exists or it holds no rows (first run versus incremental)."""
    if not spark.catalog.tableExists(name):
        return True
    return spark.table(name).isEmpty()
