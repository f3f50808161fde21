"""Error capture: a five-column CSV error log, JSON samples of failing rows, and per-row
quarantine of records that fail quality rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import redact_text
from tessera.schemas import ERROR_RECORD

UNKNOWN = "UNKNOWN"
SAMPLE_ROWS = 10
EMPTY_SAMPLE = "{}"

# CSV layout of the error log: header line, single quote as both quote and escape, every
# field quoted, whitespace kept, microsecond timestamps. Records hold no line feed, so files
# can be split. NULL is written as \N; a text of backslashes and an N gets one more backslash.
ERROR_LOG_OPTIONS = {
    "header": "true",
    "quote": "'",
    "escape": "'",
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
    "emptyValue": "",
    "nullValue": "\\N",
}


def error_records(
    df: DataFrame,
    source: Column | str,
    step: Column | str,
    row: Column,
    dt: Column | str,
    error: Column | str,
) -> DataFrame:
    """Project rows to the error-log layout ``(source, step, row, dt, error)``.

    A NULL source or step becomes ``UNKNOWN``; every LF in a text becomes the two characters
    backslash and n, so one record is one CSV line.
    """

    def c(x):
        return F.col(x) if isinstance(x, str) else x

    def line(x):
        return F.replace(c(x), F.lit("\n"), F.lit("\\n"))

    return df.select(
        F.coalesce(line(source), F.lit(UNKNOWN)).alias("source"),
        F.coalesce(line(step), F.lit(UNKNOWN)).alias("step"),
        line(row).alias("row"),
        c(dt).cast("timestamp_ntz").alias("dt"),
        line(error).alias("error"),
    )


def _texts(records: DataFrame, pattern: str, to: str) -> DataFrame:
    return records.withColumns({
        f.name: F.regexp_replace(f.name, pattern, to) for f in ERROR_RECORD.fields if f.dataType.typeName() == "string"
    })


def write_error_log(records: DataFrame, path: str, num_files: int | None = None) -> None:
    """Append error records to the CSV error log at ``path``.

    By default the input's partitioning is kept, so a run with many failing rows still
    writes them in parallel; pass ``num_files`` to merge a known-small batch into that many
    files (a ``coalesce``, which also narrows the work before it).
    """
    out = _texts(records.select(*ERROR_RECORD.fieldNames()), r"^(\\+N)\z", r"\\$1")
    if num_files:
        out = out.coalesce(num_files)
    out.write.mode("append").options(**ERROR_LOG_OPTIONS).csv(path)


def read_error_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV error log back with the options it was written with."""
    return _texts(spark.read.schema(ERROR_RECORD).options(**ERROR_LOG_OPTIONS).csv(path), r"^\\(\\+N)\z", "$1")


def row_json(cols: Sequence[str], keep_nulls: bool = True) -> Column:
    """The listed columns as one compact JSON object; NULL values written as ``null``."""
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*[F.col(c) for c in cols]), options)


def error_samples(
    rows: DataFrame,
    group_col: str,
    order_col: str,
    value_cols: Sequence[str],
    redact_cols: Sequence[str] = (),
    limit: int = SAMPLE_ROWS,
) -> DataFrame:
    """Per group, a JSON array of at most ``limit`` rows with the smallest ``order_col``.

    The ``row_number() <= limit`` window gets a partial per-group limit before the shuffle,
    so no group ever moves whole, however large it is. Listed columns are redacted.
    """
    w = Window.partitionBy(group_col).orderBy(order_col)
    picked = (
        rows.withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") <= limit)
        .select(
            group_col,
            F.struct(
                *[redact_text(c).alias(c) if c in redact_cols else F.col(c) for c in value_cols]
            ).alias("_item"),
        )
    )
    return picked.groupBy(group_col).agg(
        F.to_json(F.array_sort(F.collect_list("_item"))).alias("sample")
    )


def error_sample(
    source: DataFrame | None,
    order_col: str,
    value_cols: Sequence[str],
    redact_cols: Sequence[str] = (),
    limit: int = SAMPLE_ROWS,
) -> str:
    """A JSON array of at most ``limit`` source rows for one error record, or ``'{}'`` when
    the source is missing, unreadable or empty. Only ``limit`` rows reach the driver."""
    if source is None:
        return EMPTY_SAMPLE
    try:
        sample = (
            source.orderBy(order_col)
            .limit(limit)
            .select(
                F.struct(
                    *[redact_text(c).alias(c) if c in redact_cols else F.col(c) for c in value_cols]
                ).alias("_item")
            )
            .agg(F.to_json(F.array_sort(F.collect_list("_item"))).alias("s"))
            .first()
        )
    except Exception:
        return EMPTY_SAMPLE
    if sample is None or sample["s"] in (None, "[]"):
        return EMPTY_SAMPLE
    return sample["s"]


def failed_rule_names(rules: Sequence[str]) -> Column:
    """Names of the rule columns that are FALSE or NULL, in the given order."""
    return F.filter(
        F.array(*[F.when(~F.coalesce(F.col(r), F.lit(False)), F.lit(r)) for r in rules]),
        lambda x: x.isNotNull(),
    )


def quarantine_rows(
    df: DataFrame,
    rules: Sequence[str],
    source: str,
    step: str,
    error_log_path: str,
    dt: Column,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` on its boolean rule columns (FALSE or NULL fails).

    Failing rows are appended to the error log, each with its values as JSON and the failed
    rule names as the error. Returns ``(passing, failing)``; ``failing`` carries a
    ``failed`` array column and is checkpointed once into the shared checkpoint folder, so
    the log write and the caller read it without computing the rules again.
    """
    passing_cond = reduce(lambda a, b: a & b, [F.coalesce(F.col(r), F.lit(False)) for r in rules])
    failing = df.filter(~passing_cond).withColumn("failed", failed_rule_names(rules)).checkpoint()
    records = error_records(
        failing,
        F.lit(source),
        F.lit(step),
        row_json([c for c in df.columns]),
        dt,
        F.concat(F.lit("failed rules: "), F.array_join("failed", ", ")),
    )
    write_error_log(records, error_log_path)
    return df.filter(passing_cond), failing
