"""Tables partitioned by a hash of their key, so that a merge rewrites only what it touches.

The rows of a key lie in one partition, ``bucket_<n>=<i>`` of ``n``. The number of buckets is
part of the column's name, so every writer finds it in the table itself. Changes replace whole
partitions through Spark's dynamic partition overwrite: new files are written apart and moved
in when all are complete, and files of other partitions stay as they are.

Partitions are moved in one after the other. After a crash in between, merging the same rows
again completes the change. One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators.joins import null_safe_anti_join
from tessera.sinks.tables import cluster_for_partitioned_write, one_row_per_key, path_exists

BUCKETS = 64
_PREFIX = "bucket_"


def _bucket(column: str, keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(int(column.removeprefix(_PREFIX)))).cast("int").alias(column)


def _stored(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    table = spark.read.parquet(path)
    return table, next(c for c in reversed(table.columns) if c.startswith(_PREFIX))


def _write(rows: DataFrame, path: str, column: str, touched: Sequence[int] | None = None) -> None:
    """Replace the ``touched`` partitions, or all, by ``rows``. One that gets no rows becomes empty."""
    seen = Observation()
    (
        cluster_for_partitioned_write(rows.observe(seen, F.collect_set(column).alias("buckets")), [column])
        .write.mode("overwrite").option("partitionOverwriteMode", "static" if touched is None else "dynamic")
        .partitionBy(column).parquet(path)
    )
    none, found = rows.drop(column).limit(0), set(seen.get["buckets"] or ())
    for bucket in set(touched or ()) - found if found or touched else [0]:
        none.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={bucket}")


def create_keyed_table(df: DataFrame, path: str, keys: Sequence[str], buckets: int = BUCKETS) -> None:
    """Write ``df`` as a new keyed table, or in place of all rows of the one at ``path``.

    Choose ``buckets`` so that one holds some hundred MB. The number of a table never changes.
    """
    spark, column = df.sparkSession, f"{_PREFIX}{buckets}"
    if path_exists(spark, path):
        _, column = _stored(spark, path)
    _write(df.select("*", _bucket(column, keys)), path, column)


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of the table, without the bucket column; None if there is no table."""
    if not path_exists(spark, path):
        return None
    table, column = _stored(spark, path)
    return table.drop(column)


def rows_near(spark: SparkSession, path: str, keys: Sequence[str], changes: DataFrame) -> tuple[DataFrame, list[int]]:
    """The table's rows in the partitions that hold keys of ``changes``, and those partitions.

    Only these partitions are read. Their numbers reach the driver, at most one per bucket.
    """
    table, column = _stored(spark, path)
    touched = sorted(r[0] for r in changes.select(_bucket(column, keys)).distinct().collect())
    return table.where(F.col(column).isin(touched)).drop(column), touched


def replace_partitions(rows: DataFrame, path: str, keys: Sequence[str], touched: Sequence[int]) -> None:
    """Put ``rows`` in place of all rows of the ``touched`` partitions, which must hold them all."""
    _, column = _stored(rows.sparkSession, path)
    if touched:
        _write(rows.select("*", _bucket(column, keys)), path, column, touched)


def merge_keys(changes: DataFrame, path: str, keys: Sequence[str], gone: DataFrame | None = None) -> int:
    """Put ``changes`` in place of all rows of their keys, and take the keys of ``gone`` out.

    NULL keys match NULL. All rows of ``changes`` enter, repeated keys included; a key in both
    tables ends with its changes. Give ``changes`` that are cheap to compute again, such as a
    written table. Returns how many partitions were replaced; merging twice changes nothing more.
    """
    spark = changes.sparkSession
    named = changes.select(*keys)
    if gone is not None:
        named = named.unionByName(gone.select(*keys))
    old, touched = rows_near(spark, path, keys, named)
    kept = null_safe_anti_join(old, named, keys)
    replace_partitions(kept.unionByName(changes.select(*old.columns)), path, keys, touched)
    return len(touched)


def upsert_keys(source: DataFrame, path: str, keys: Sequence[str], order_by: Sequence[str] | None = None) -> int:
    """Upsert one row per key into the keyed table at ``path``, creating it if missing.

    Matched rows are replaced whole, new keys inserted, nothing is deleted. See
    ``one_row_per_key`` for keys that ``source`` holds more than once. The source is computed
    once, and only partitions of its keys are read and replaced. Returns how many.
    """
    rows = workspace.written(one_row_per_key(source, keys, order_by), "changes")
    if not path_exists(source.sparkSession, path):
        create_keyed_table(rows, path, keys)
        return BUCKETS
    return merge_keys(rows, path, keys)
