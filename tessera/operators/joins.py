"""Null-safe joins and lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_safe_condition(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, Column]:
    """The right side with its ``cols`` renamed apart, and the null-safe equality of both."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols])
    return renamed, cond


def salt_left(df: DataFrame, buckets: int, column: str = "_salt") -> DataFrame:
    """Add a salt in ``[0, buckets)`` derived from each row's content, spreading the rows of
    one hot key over ``buckets`` join partitions."""
    return df.withColumn(column, F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets)).cast("int"))


def salt_right(df: DataFrame, buckets: int, column: str = "_salt") -> DataFrame:
    """Replicate each row once per salt value (a generator, not a cross join), so every
    salted left row still finds its match."""
    return df.withColumn(column, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, cols: Sequence[str], salt_buckets: int | None = None
) -> DataFrame:
    """Left rows with no right row equal on ``cols``, NULL matching NULL.

    ``<=>`` plans as an ordinary equi-join key, so this is a hash-partitioned (or, for a
    small right side, broadcast by AQE) anti join. The right side is reduced to its distinct
    keys first, which collapses hot keys before the shuffle. ``salt_buckets`` spreads a hot
    left key over that many partitions, for clusters without AQE's skew-join splitting.
    """
    if not cols:
        raise ValueError("a null-safe join needs at least one column")
    keys = right.select(*cols).distinct()
    if not salt_buckets:
        renamed, cond = _null_safe_condition(left, keys, cols)
        return left.join(renamed, cond, "left_anti")
    salted_left = salt_left(left, salt_buckets)
    renamed, cond = _null_safe_condition(salted_left, salt_right(keys, salt_buckets), [*cols, "_salt"])
    return salted_left.join(renamed, cond, "left_anti").drop("_salt")


def null_safe_semi_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left rows with at least one right row equal on ``cols``, NULL matching NULL."""
    if not cols:
        raise ValueError("a null-safe join needs at least one column")
    renamed, cond = _null_safe_condition(left, right.select(*cols).distinct(), cols)
    return left.join(renamed, cond, "left_semi")


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct ``cols`` tuples present on both sides, NULL matching NULL."""
    return null_safe_semi_join(left.select(*cols).distinct(), right, cols)


def enrich_lookup(
    df: DataFrame,
    ref: DataFrame,
    left_on: str,
    right_on: str,
    attributes: Mapping[str, str],
    salt_buckets: int | None = None,
) -> DataFrame:
    """Left lookup: every left row once, with ``attributes`` (ref column → new name) added.

    Matching is exact equality; a NULL key never matches. The reference side must be unique
    on ``right_on`` (it is reduced to one row per key here, so a repeated key cannot multiply
    left rows). Spark picks the join strategy from runtime sizes: AQE broadcasts the lookup
    when it turns out small, and splits a skewed left key otherwise; ``salt_buckets``
    spreads a hot key explicitly instead.
    """
    picked = ref.select(F.col(right_on).alias("_ref_key"), *[F.col(c).alias(n) for c, n in attributes.items()])
    picked = picked.dropDuplicates(["_ref_key"])
    if not salt_buckets:
        return df.join(picked, df[left_on] == picked["_ref_key"], "left").drop("_ref_key")
    left = salt_left(df, salt_buckets)
    right = salt_right(picked, salt_buckets).withColumnRenamed("_salt", "_ref_salt")
    cond = (left[left_on] == right["_ref_key"]) & (left["_salt"] == right["_ref_salt"])
    return left.join(right, cond, "left").drop("_ref_key", "_salt", "_ref_salt")
