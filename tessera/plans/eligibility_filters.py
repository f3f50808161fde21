"""Declared filters over the eligibility dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.filters import filter_in, filter_not_in, filter_spec
from tessera.sources.tables import read_dataset_table

MAIN_CURRENCIES = ("USD", "EUR")

# A filter specification as a pipeline would declare it: every term must hold.
PRICED_IN_AMERICAS = {
    "isin": {"currency": ["USD", "COP", "MXN"], "material_code": []},
    "notin": {"vendor_id": ["VEND-000", "VEND-001"]},
    "gte": {"price": 100},
    "lt": {"tax_rate": 30},
    "isnotnull": {"last_updated": None},
}


def _eligibility(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset_table(spark, sf_dir, "eligibility")


def in_main_currencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eligibility rows priced exactly in USD or EUR."""
    return _eligibility(spark, sf_dir).filter(filter_in("currency", MAIN_CURRENCIES))


def outside_main_currencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eligibility rows with a currency that is present and neither USD nor EUR."""
    return _eligibility(spark, sf_dir).filter(filter_not_in("currency", MAIN_CURRENCIES))


def priced_in_americas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eligibility rows meeting every term of the declared filter specification."""
    return _eligibility(spark, sf_dir).filter(filter_spec(PRICED_IN_AMERICAS))
