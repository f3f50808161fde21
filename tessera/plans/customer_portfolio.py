"""The eligibility dataset as served from a key-value store: one item per customer and material."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sinks import kv
from tessera.sinks.errors import error_records, row_json, write_error_log

log = logging.getLogger(__name__)

PORTFOLIO = "PORTFOLIO#"
OFFER = "vendor_id string, price decimal(10,2), currency string, discount_percentage decimal(5,2), tax_rate decimal(5,2)"
OFFERS = f"array<struct<{', '.join(f.replace(' ', ':', 1) for f in OFFER.split(', '))}>>"


def portfolio_items(offers: DataFrame) -> DataFrame:
    """Store items of the eligible rows: the offers of all vendors, by vendor, as JSON text.

    ``offers`` has one row per customer, material and vendor, as the eligibility load publishes.
    """
    fields = [f.split()[0] for f in OFFER.split(", ")]
    return (
        offers.where("is_eligible")
        .groupBy("customer_id", "material_code")
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("offers"))
        .select(
            F.concat(F.lit("CUST#"), F.regexp_extract("customer_id", "([0-9]+)$", 1)).alias("pk"),
            F.concat(F.lit(PORTFOLIO), "material_code").alias("sk"),
            F.to_json("offers").alias(kv.PAYLOAD),
        )
    )


def load_portfolio(
    offers: DataFrame,
    client_factory: Callable[[], Any],
    error_path: str,
    loaded_at: datetime,
    limit: int = kv.ITEM_SIZE_LIMIT,
    sleep: Callable[[float], None] | None = None,
) -> kv.StoreChanges:
    """Bring the portfolio items of the store to what ``offers`` say; other items stay.

    Items over the size limit go to the error log. A second run with the same offers changes
    nothing.
    """
    extra = {} if sleep is None else {"sleep": sleep}
    done = kv.bring_to_state(portfolio_items(offers), client_factory, F.col("sk").startswith(PORTFOLIO), limit, **extra)
    write_error_log(
        error_records(
            done.rejected, F.lit("eligibility"), F.lit("customer_portfolio_load"), row_json(["pk", "sk", "item_size"]),
            F.lit(loaded_at.isoformat(sep=" ")), F.lit(f"item over the size limit of {limit} bytes"),
        ),
        error_path,
    )
    log.info("portfolio: %d written, %d deleted, %d rejected", done.written, done.deleted, done.rejected.count())
    return done


def read_portfolio(spark: SparkSession, client_factory: Callable[[], Any], segments: int = 8) -> DataFrame:
    """The portfolio items that the store serves, with their offers decoded."""
    items = kv.scan_items(spark, client_factory, {kv.PAYLOAD: "binary"}, segments)
    return items.where(F.col("sk").startswith(PORTFOLIO)).select(
        "pk", "sk", F.from_json(kv.gunzip_text(kv.PAYLOAD), OFFERS).alias("offers")
    )
