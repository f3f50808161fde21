"""Session settings the jobs are designed around.

The jobs leave physical planning to Spark; these settings let it adapt at runtime: AQE
coalesces small shuffle partitions, splits skewed ones (one fund or customer can hold a
large share of rows) and turns a join into a broadcast only when a side is measured small.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def recommended_conf(
    input_bytes: int | None = None,
    partition_bytes: int = 128 * 1024 * 1024,
    input_bytes_per_shuffle_partition: int = 1024**3,
    min_partitions: int = 200,
) -> dict[str, str]:
    """Settings for batch and streaming jobs.

    With ``input_bytes`` (the size of the largest input), the shuffle partition count is one
    per ``input_bytes_per_shuffle_partition`` of input, at least ``min_partitions``: the jobs project and pre-aggregate before they shuffle, so shuffled
    bytes are a fraction of the input, and AQE then coalesces small partitions and splits
    skewed ones around ``partition_bytes``.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }
    if input_bytes:
        wanted = math.ceil(input_bytes / input_bytes_per_shuffle_partition)
        conf["spark.sql.shuffle.partitions"] = str(max(min_partitions, wanted))
    return conf


def build_session(
    app_name: str = "tessera",
    master: str | None = None,
    input_bytes: int | None = None,
    extra: Mapping[str, str] | None = None,
) -> SparkSession:
    """A session with ``recommended_conf`` plus ``extra``. ``spark.checkpoint.dir`` must
    come from the cluster (or ``extra``) and name a folder every executor can reach."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(input_bytes), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
