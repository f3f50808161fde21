"""Reading and writing file folders with declared schemas (never inferred)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MICROS_NTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Options that make a CSV folder round-trip its text exactly: header line, every field
# quoted, leading and trailing whitespace kept, embedded line breaks allowed, microsecond
# timestamps.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "nullValue": "\\N",
    "timestampNTZFormat": MICROS_NTZ,
}
JSON_OPTIONS = {"timestampNTZFormat": MICROS_NTZ}


def _options(fmt: str, extra: Mapping[str, str] | None) -> dict[str, str]:
    base = {"csv": CSV_OPTIONS, "json": JSON_OPTIONS}.get(fmt, {})
    return {**base, **(extra or {})}


def scan_files(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a folder of Parquet, CSV or JSON-lines files with a declared schema.

    Column pruning and filters still reach the reader; for Parquet they reach the file
    footers and row groups.
    """
    if schema is None:
        raise ValueError("a declared schema is required; schemas are never inferred")
    return spark.read.schema(schema).format(fmt).options(**_options(fmt, options)).load(path)


def write_folder(df: DataFrame, path: str, fmt: str, options: Mapping[str, str] | None = None) -> None:
    """Overwrite a folder with ``df`` in ``fmt``, using the same options ``scan_files`` reads
    with, so the folder reads back identical."""
    df.write.mode("overwrite").format(fmt).options(**_options(fmt, options)).save(path)
