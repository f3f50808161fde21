"""Data-contract checks.

A contract is plain data (see ``tessera.plans.eligibility_contract``): declared fields with
types and checks, a primary key, completeness and validity thresholds, foreign keys, custom
count checks, freshness, volume and retention. Each function here turns one part of it into
Spark aggregates. Row-level checks of one kind run in a single ``agg`` over one scan; keyed
checks pre-aggregate per key map-side before any join, so a hot key never moves whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schemas import schema as parse_schema

Contract = Mapping[str, Any]


def _whole_match(pattern: str) -> str:
    """A pattern anchored to the whole value (``\\A``/``\\z``, so a trailing newline cannot
    satisfy ``$``)."""
    body = pattern[1:] if pattern.startswith("^") else pattern
    body = body[:-1] if body.endswith("$") else body
    return rf"\A(?:{body})\z"


def _check_failure(c: Column, check: str, arg: Any, dtype: T.DataType) -> Column:
    """Predicate that is TRUE when a non-NULL value fails ``check``."""
    if check == "pattern":
        return ~c.rlike(_whole_match(arg))
    if check == "min_length":
        return F.char_length(c) < arg
    if check == "max_length":
        return F.char_length(c) > arg
    if check == "length":
        return F.char_length(c) != arg
    if check == "min":
        return c < F.lit(arg)
    if check == "max":
        return c > F.lit(arg)
    if check == "enum":
        return ~c.isin(list(arg))
    if check == "format":
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            return F.lit(False)
        return F.try_to_timestamp(c).isNull()
    raise ValueError(f"unknown field check {check!r}")


def field_checks(contract: Contract) -> list[tuple[str, str, Any]]:
    """The declared ``(field, check, argument)`` triples in declaration order."""
    out = []
    for field in contract["fields"]:
        for check, arg in field.get("checks", {}).items():
            out.append((field["name"], check, arg))
    return out


def row_failures(df: DataFrame, contract: Contract) -> dict[tuple[str, str], Column]:
    """Per declared field check, a Column TRUE on a row that fails it. NULL fails only
    ``not_null``; every other check passes a NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for name, check, arg in field_checks(contract):
        c = F.col(name)
        if check == "not_null":
            out[(name, check)] = c.isNull()
        else:
            out[(name, check)] = c.isNotNull() & F.coalesce(_check_failure(c, check, arg, types[name]), F.lit(False))
    return out


def _unpivot(row: DataFrame, labels: Sequence[tuple], value_cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate into one row per label (a stack over a single row)."""
    pieces = []
    for label, col in zip(labels, value_cols):
        pieces.append(F.struct(*[F.lit(v).alias(n) for v, n in zip(label, names)], F.col(col).alias("_v")))
    return row.select(F.inline(F.array(*pieces)))


def field_check_violations(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per declared ``(field, check)`` with the number of rows failing it; all
    checks in one aggregate over one scan."""
    failures = row_failures(df, contract)
    aggs = [F.count_if(cond).alias(f"_c{i}") for i, cond in enumerate(failures.values())]
    row = df.agg(*aggs)
    labels = list(failures.keys())
    return _unpivot(row, labels, [f"_c{i}" for i in range(len(labels))], ["field", "check_name"]).select(
        "field", "check_name", F.col("_v").alias("violations")
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def _passed_at_least(observed: Column, threshold: Column) -> Column:
    return F.coalesce(observed >= threshold, F.lit(False))


def completeness(df: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Per field: share of non-NULL values against a threshold ('' counts as present; the
    share is NULL over an empty table and then does not pass)."""
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(f"_c{i}") for i, c in enumerate(thresholds)])
    pieces = [
        F.struct(
            F.lit(field).alias("field"),
            _ratio(F.col(f"_c{i}"), F.col("_n")).alias("observed"),
            F.lit(float(t)).alias("threshold"),
        )
        for i, (field, t) in enumerate(thresholds.items())
    ]
    out = row.select(F.inline(F.array(*pieces)))
    return out.withColumn("passed", _passed_at_least(F.col("observed"), F.col("threshold")))


def validity(df: DataFrame, rules: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    """Per field: share of non-NULL values exactly inside the allowed set (NULLs left out;
    NULL share when there are none)."""
    aggs = []
    for i, (field, rule) in enumerate(rules.items()):
        aggs += [
            F.count(field).alias(f"_d{i}"),
            F.count_if(F.col(field).isin(list(rule["allowed"]))).alias(f"_a{i}"),
        ]
    row = df.agg(*aggs)
    pieces = [
        F.struct(
            F.lit(field).alias("field"),
            _ratio(F.col(f"_a{i}"), F.col(f"_d{i}")).alias("observed"),
            F.lit(float(rule["threshold"])).alias("threshold"),
        )
        for i, (field, rule) in enumerate(rules.items())
    ]
    out = row.select(F.inline(F.array(*pieces)))
    return out.withColumn("passed", _passed_at_least(F.col("observed"), F.col("threshold")))


def uniqueness(df: DataFrame, key_sets: Sequence[Sequence[str]], threshold: float = 1.0) -> DataFrame:
    """Per key set: rows with no NULL key part, their distinct key tuples, and the ratio.

    Each key set is one grouped count (partial counts map-side, so a hot key collapses
    before the shuffle), then summed.
    """
    results = None
    for keys in key_sets:
        complete = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        per_key = complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        summary = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
        ).select(F.lit(",".join(keys)).alias("fields"), "rows", "distinct_keys")
        results = summary if results is None else results.unionByName(summary)
    observed = _ratio(F.col("distinct_keys"), F.col("rows"))
    return results.withColumn("observed", observed).withColumn(
        "passed", _passed_at_least(F.col("observed"), F.lit(threshold))
    )


def foreign_key_orphans(
    df: DataFrame,
    parents: DataFrame,
    foreign_keys: Sequence[Mapping[str, str]],
    parent_key: str = "ref_id",
    parent_kind: str = "ref_kind",
) -> DataFrame:
    """Per foreign key: child rows whose non-NULL value has no parent, and distinct such
    values. NULL values are not orphans.

    All keys go through one plan: child values are stacked as ``(field, value)`` and counted
    per value map-side, so only distinct values meet the parent table in the join.
    """
    stacked = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(fk["field"]).alias("field"), F.col(fk["field"]).cast("string").alias("value")) for fk in foreign_keys])
        )
    ).filter(F.col("value").isNotNull())
    counts = stacked.groupBy("field", "value").agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.array(
        *[F.struct(F.lit(fk["parent_kind"]).alias("kind"), F.lit(fk["field"]).alias("field")) for fk in foreign_keys]
    )
    of_kind = F.filter(pairs, lambda pair: pair["kind"] == F.col(parent_kind))
    parent_values = parents.select(F.explode(of_kind["field"]).alias("field"), F.col(parent_key).alias("value")).distinct()
    orphans = counts.join(parent_values, ["field", "value"], "left_anti")
    per_field = orphans.groupBy("field").agg(
        F.sum("_n").cast("bigint").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values")
    )
    fields = df.sparkSession.createDataFrame([(fk["field"],) for fk in foreign_keys], "field string")
    return fields.join(per_field, "field", "left").select(
        "field",
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_values", F.lit(0)).cast("bigint").alias("orphan_values"),
    )


def custom_counts(df: DataFrame, checks: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Per custom check: rows matching its SQL condition (a condition that is NULL on a row
    does not count), against a maximum."""
    row = df.agg(*[F.count_if(F.coalesce(F.expr(c["condition"]), F.lit(False))).alias(f"_c{i}") for i, c in enumerate(checks)])
    pieces = [
        F.struct(
            F.lit(c["name"]).alias("check_name"),
            F.col(f"_c{i}").alias("observed"),
            F.lit(int(c["threshold"])).cast("bigint").alias("threshold"),
        )
        for i, c in enumerate(checks)
    ]
    out = row.select(F.inline(F.array(*pieces)))
    return out.withColumn("passed", F.coalesce(F.col("observed") <= F.col("threshold"), F.lit(False)))


def custom_query_counts(df: DataFrame, checks: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Per custom check stated as a whole count query over ``{dataset}``, such as
    ``SELECT COUNT(*) FROM {dataset} WHERE price <= 0``: its count against a maximum. Each
    query is a scan of its own; state row conditions through ``custom_counts`` to share one."""
    counts = [
        df.sparkSession.sql(c["query"], dataset=df).toDF("observed").select(
            F.lit(c["name"]).alias("check_name"),
            F.col("observed").cast("bigint").alias("observed"),
            F.lit(int(c["threshold"])).cast("bigint").alias("threshold"),
        )
        for c in checks
    ]
    return reduce(DataFrame.unionByName, counts).withColumn(
        "passed", F.coalesce(F.col("observed") <= F.col("threshold"), F.lit(False))
    )


def _ntz(value: datetime) -> Column:
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def freshness(df: DataFrame, ts_col: str, as_of: datetime, max_age_hours: float) -> DataFrame:
    """Newest non-NULL timestamp, its age in hours at ``as_of`` (negative when later), and
    whether it is within the limit (FALSE when there is no value)."""
    newest = df.agg(F.max(ts_col).alias("newest"))
    age = F.timestamp_diff("MICROSECOND", F.col("newest"), _ntz(as_of)).cast("double") / 3.6e9
    return newest.select(
        "newest",
        age.alias("age_hours"),
        F.coalesce(age <= F.lit(float(max_age_hours)), F.lit(False)).alias("passed"),
    )


def volume_by_day(df: DataFrame, ts_col: str, min_rows: int, max_rows: int) -> DataFrame:
    """Rows per calendar day of ``ts_col`` from the first to the last day, empty days as 0,
    each against inclusive bounds. NULL timestamps are not counted."""
    per_day = df.filter(F.col(ts_col).isNotNull()).groupBy(F.to_date(ts_col).alias("day")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    rows = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return days.join(per_day, "day", "left").select(
        "day", rows.alias("rows"), rows.between(min_rows, max_rows).alias("passed")
    )


def years_before(at: datetime, years: int) -> datetime:
    """``at`` minus whole calendar years (29 February falls back to the 28th)."""
    try:
        return at.replace(year=at.year - years)
    except ValueError:
        return at.replace(year=at.year - years, day=28)


def retention_tier(ts_col: str, as_of: datetime, archive_after_years: int, delete_after_years: int) -> Column:
    """``live``, ``archive``, ``expired`` by age at ``as_of`` (calendar years); NULL time is
    ``unknown``; times after ``as_of`` are live."""
    live_from = _ntz(years_before(as_of, archive_after_years))
    archive_from = _ntz(years_before(as_of, delete_after_years))
    ts = F.col(ts_col)
    return (
        F.when(ts.isNull(), F.lit("unknown"))
        .when(ts >= live_from, F.lit("live"))
        .when(ts >= archive_from, F.lit("archive"))
        .otherwise(F.lit("expired"))
    )


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """Project ``df`` onto the declared fields, in declared order and types.

    Extra columns are dropped; an absent optional field becomes a typed NULL; an absent
    required field raises. Values that do not convert become NULL (``try_cast``).
    """
    present = {c.lower(): c for c in df.columns}
    declared = contract_schema(contract)
    cols = []
    for field, spec in zip(declared.fields, contract["fields"]):
        src = present.get(field.name.lower())
        if src is None:
            if spec.get("required", False):
                raise ValueError(f"required field {field.name!r} is missing")
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(src).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def contract_schema(contract: Contract) -> T.StructType:
    """The declared fields as a Spark schema."""
    return parse_schema(", ".join(f"{f['name']} {f['type']}" for f in contract["fields"]))


def schema_drift(incoming: T.StructType, contract: Contract) -> list[tuple[str, str, bool]]:
    """``(column_name, change, breaking)`` per column that differs from the contract.

    Changes: ``added``, ``removed``, ``type_changed``. Only additive change is allowed: an
    added column, or a removed optional field, is not breaking. Names compare
    case-insensitively. Schemas are metadata, so this runs on the driver.
    """
    declared = contract_schema(contract)
    required = {f["name"].lower(): f.get("required", False) for f in contract["fields"]}
    have = {f.name.lower(): f for f in incoming.fields}
    want = {f.name.lower(): f for f in declared.fields}
    out = []
    for name, field in want.items():
        if name not in have:
            out.append((field.name, "removed", bool(required[name])))
        elif have[name].dataType != field.dataType:
            out.append((field.name, "type_changed", True))
    for name, field in have.items():
        if name not in want:
            out.append((field.name, "added", False))
    return out


def approx_distinct_counts(df: DataFrame, lg_nominal: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values per column, for profiling at scale.

    One scan builds a mergeable theta sketch per column, exact up to ``2^lg_nominal`` values
    and within about 1 % beyond. Values are compared as their text with a marker prefix, so
    ``''`` counts as a value and distinct values stay distinct.
    """

    def estimate(c: str) -> Column:
        keyed = F.concat(F.lit("#"), F.col(c).cast("string"))
        return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(keyed, lg_nominal)), F.lit(0)).cast("double")

    row = df.agg(*[estimate(c).alias(f"_e{i}") for i, c in enumerate(df.columns)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_e{i}").alias("approx_distinct")) for i, c in enumerate(df.columns)]
    return row.select(F.inline(F.array(*pairs)))
