"""Table writers: overwrite, partition overwrite, append, day-partitioned files, merge and
reset.

Targets are Parquet folders. A merge never overwrites the folder it reads; it writes the
merged rows as the next ``version=<n>`` sub-folder of the target, so a reader always sees a
complete version and older versions can be pruned by a separate upkeep job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tessera.operators.dedup import dedup_by_key
from tessera.operators.joins import null_safe_anti_join


def _is_path(target: str) -> bool:
    return "/" in target


def overwrite_table(df: DataFrame, path: str, num_partitions: int | None = 10) -> None:
    """Replace the whole table in one write. ``path`` is a folder, or without a slash the
    name of a catalog table.

    ``num_partitions`` spreads the rows round-robin over that many output files (10 by
    default); ``None`` keeps the input's partitioning and avoids the extra shuffle, which is
    what large tables want.
    """
    out = df.repartition(num_partitions) if num_partitions else df
    writer = out.write.mode("overwrite")
    writer.parquet(path) if _is_path(path) else writer.saveAsTable(path)


MAX_RECORDS_PER_FILE = 5_000_000


def cluster_for_partitioned_write(df: DataFrame, partition_by: Sequence[str], rebalance: bool = True) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    Without it every task writes one file per partition value it holds, which on a large
    input means tasks x values small files. The ``REBALANCE`` hint shuffles by the partition
    columns and lets AQE size the result: small partitions are coalesced toward the
    advisory size, and a skewed (hot) value is split over several tasks, so it is still
    written in parallel. ``rebalance=False`` keeps the input's partitioning.
    """
    return df.hint("rebalance", *partition_by) if rebalance else df


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    rebalance: bool = True,
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched.

    A missing table is created with ``df`` and its partition columns. Rows are clustered by
    partition value first (see ``cluster_for_partitioned_write``), in files of at most
    ``max_records_per_file`` rows. ``path`` is a folder, or without a slash the name of a
    catalog table.
    """
    spark = df.sparkSession
    clustered = cluster_for_partitioned_write(df, partition_by, rebalance)
    if not _is_path(path) and spark.catalog.tableExists(path):
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(mode)
        spark.conf.set(mode, "dynamic")
        try:
            clustered.select(spark.table(path).columns).write.insertInto(path, overwrite=True)
        finally:
            spark.conf.set(mode, before)
        return
    writer = (
        clustered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy(*partition_by)
    )
    writer.parquet(path) if _is_path(path) else writer.saveAsTable(path)


def append_table(df: DataFrame, path: str) -> None:
    """Add rows, replacing none; appending the same rows twice holds them twice. ``path`` is
    a folder, or without a slash the name of a catalog table."""
    writer = df.write.mode("append")
    writer.parquet(path) if _is_path(path) else writer.saveAsTable(path)


def write_files(
    df: DataFrame,
    path: str,
    ts_col: str,
    fmt: str = "parquet",
    day_col: str = "day",
    rebalance: bool = True,
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
) -> None:
    """Write ``df`` to ``path`` partitioned by the calendar date of ``ts_col``, replacing the
    folder. NULL timestamps go to one partition that reads back as NULL. Rows are clustered
    by day first, in files of at most ``max_records_per_file`` rows."""
    dated = df.withColumn(day_col, F.to_date(F.col(ts_col)))
    (
        cluster_for_partitioned_write(dated, [day_col], rebalance)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy(day_col)
        .format(fmt)
        .save(path)
    )


def read_files_by_day(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", day_col: str = "day"
) -> DataFrame:
    """Read back a folder written by ``write_files`` with a declared schema."""
    full = StructType([*schema.fields, StructField(day_col, DateType())])
    return spark.read.schema(full).format(fmt).load(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def _version_folders(spark: SparkSession, root: str) -> dict[int, bool]:
    """Every version folder under ``root``, and whether its write finished."""
    fs, hpath = _fs_and_path(spark, root)
    if not fs.exists(hpath):
        return {}
    success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return {
        int(status.getPath().getName().split("=", 1)[1]): bool(fs.exists(success(status.getPath(), "_SUCCESS")))
        for status in fs.listStatus(hpath)
        if status.isDirectory() and status.getPath().getName().startswith("version=")
    }


def table_versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under a versioned table folder, ascending. A folder that a crashed
    write left without its success marker is no version."""
    return sorted(v for v, complete in _version_folders(spark, root).items() if complete)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def write_next_version(df: DataFrame, root: str, spark: SparkSession | None = None) -> int:
    """Write ``df`` as the next version of the table at ``root``; returns that version."""
    spark = spark or df.sparkSession
    version = max(_version_folders(spark, root), default=0) + 1
    df.write.mode("errorifexists").parquet(version_path(root, version))
    return version


def read_current_version(
    spark: SparkSession, root: str, schema: StructType | None = None
) -> DataFrame | None:
    """The newest version of a versioned table, or ``None`` if it has none."""
    versions = table_versions(spark, root)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(root, versions[-1]))


def one_row_per_key(source: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """``source`` with identical rows once. A key held by two different rows is an error, unless
    ``order_by`` is given: then the first row by that order stays."""
    if order_by:
        return dedup_by_key(source.distinct(), keys, order_by)
    rows = source.distinct()
    clash = rows.groupBy(*keys).count().filter(F.col("count") > 1).limit(1)
    if not clash.isEmpty():
        raise ValueError(f"source holds a key of {list(keys)} twice with different rows")
    return rows


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` by ``keys``, NULL keys matching NULL.

    Matched target rows (all duplicates of the key) are replaced whole by the source row,
    new keys are inserted, nothing is deleted. Identical source rows count once. A key held
    by two different source rows is an error unless ``order_by`` is given, in which case the
    first row by that order wins. Idempotent: merging the same source again changes nothing.
    """
    src = one_row_per_key(source.select(*target.columns), keys, order_by)
    kept = null_safe_anti_join(target, src, keys)
    return kept.unionByName(src)


def replace_by_key(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key (NULL matching NULL) is not among ``rows``, plus ``rows`` as
    they are: every row of a replaced key is dropped and all given rows are kept, repeated
    keys included. Nothing is deleted beyond the replaced keys."""
    return null_safe_anti_join(target, rows, keys).unionByName(rows.select(*target.columns))


def merge_upsert(
    spark: SparkSession,
    source: DataFrame,
    target_root: str,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> int:
    """Merge ``source`` into the versioned table at ``target_root`` and write the result as a
    new version (never in place while reading it). A missing target is created from the
    source. Returns the version written."""
    current = read_current_version(spark, target_root)
    if current is None:
        merged = source.distinct() if not order_by else dedup_by_key(source.distinct(), keys, order_by)
    else:
        merged = merge_rows(current, source, keys, order_by)
    return write_next_version(merged, target_root, spark)


def reset_table(spark: SparkSession, target_root: str) -> bool:
    """Empty a versioned table, keeping its schema, by writing an empty new version.

    Returns False, changing nothing, when the target is missing.
    """
    current = read_current_version(spark, target_root)
    if current is None:
        return False
    empty = spark.createDataFrame([], current.schema)
    write_next_version(empty, target_root, spark)
    return True


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    num_partitions: int | None = None,
    batch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> None:
    """Write ``df`` to a database table, one connection per task, in insert batches.

    ``num_partitions`` caps the number of concurrent connections the database sees (a
    ``coalesce``, so no shuffle); ``None`` keeps the input's partitioning.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    props = {"batchsize": str(batch_size), **(properties or {})}
    out.write.jdbc(url, table, mode=mode, properties=props)
