"""Streaming item changes into a key-value store, last change per key winning.

Changes are size-guarded (rejected PUTs change nothing). Streaming state keeps the latest
change per ``(pk, sk)``, its payload compressed. Each micro-batch passes on the keys for
which it has a later change, which is applied to the store: a PUT writes the item, a DELETE
removes it. An older change arriving late changes nothing, and replaying a batch re-applies
the same changes, which leaves the store unchanged. Use the RocksDB state store for large
key counts.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sinks import kv
from tessera.streaming.sources import stream_folder

COUNTS_SCHEMA = "batch_id long, written long, deleted long, rejected long"


REJECTED_METRIC = "kv_rejected"


def latest_changes(items: DataFrame, limit: int = kv.ITEM_SIZE_LIMIT) -> DataFrame:
    """Per key and micro-batch, the latest accepted change, unless a later one came before.

    Rejected PUTs are counted by an observation named ``kv_rejected`` before they are
    dropped; a stream reports it per micro-batch in its progress.
    """
    guarded = kv.guard_size(items, limit).observe(
        REJECTED_METRIC, F.count_if((F.col("op") == "PUT") & ~F.col("accepted")).alias("rejected")
    )
    fields = [c for c in (*kv.KEY_COLUMNS, *kv.INDEX_COLUMNS, "payload_gz", "item_id") if c in guarded.columns]
    # Within a micro-batch the current time is one value, which a replay repeats. Of equal
    # changes the first to arrive stays, so the time tells whether the batch brought a later one.
    arrived = -F.unix_micros(F.current_timestamp())
    applied = guarded.filter((F.col("op") == "DELETE") | ((F.col("op") == "PUT") & F.col("accepted"))).withColumn("_arrived", arrived)
    rank = [F.col(c) for c in ("changed_at", "item_id", "op")]
    rest = [c for c in fields if c not in (*kv.KEY_COLUMNS, "item_id")]
    last = F.max(F.struct(*rank, "_arrived", *rest)).alias("_last")
    latest = (
        applied.groupBy(*kv.KEY_COLUMNS).agg(last)
        .filter(F.col("_last._arrived") == arrived)
        .select("_last.op", *[c if c in kv.KEY_COLUMNS else f"_last.{c}" for c in fields])
    )
    return latest.withColumn("accepted", F.lit(True))


def apply_changes(
    batch: DataFrame,
    batch_id: int,
    client_factory: Callable[[], Any],
    counts_path: str,
    sleep: Callable[[float], None] = time.sleep,
) -> None:
    """Write the batch's latest PUTs, then its DELETEs, and record the counts."""
    batch = batch.checkpoint()
    puts = batch.filter(F.col("op") == "PUT")
    put_counts = kv.put_items(puts, client_factory, sleep, extra_fields=("item_id",))
    deletes = batch.filter(F.col("op") == "DELETE")
    del_counts = kv.delete_keys(deletes, client_factory, sleep)
    spark = batch.sparkSession
    spark.createDataFrame(
        [(batch_id, put_counts.written, del_counts.written, 0)], COUNTS_SCHEMA
    ).write.mode("append").parquet(f"{counts_path}/applied")


def start_kv_sync(
    spark: SparkSession,
    landing: str,
    schema,
    client_factory: Callable[[], Any],
    checkpoint: str,
    counts_path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the sync stream over landed item-change files."""
    changes = latest_changes(stream_folder(spark, landing, schema, glob, max_files_per_trigger))
    started: list[StreamingQuery] = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if started:  # the batches before have reported by now
            record_rejected(spark, started[0], counts_path)
        apply_changes(batch, batch_id, client_factory, counts_path, sleep)

    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    started.append(writer.start())
    return started[0]


def record_rejected(spark: SparkSession, query: StreamingQuery, counts_path: str) -> None:
    """Store the rejected-PUT counts of the micro-batches in the query's recent progress.

    A query keeps the progress of few batches, so the stream calls this with every batch;
    after it has ended, one more call adds the last. A batch stored twice counts once."""
    rows = []
    for progress in query.recentProgress:
        metrics = (progress.observedMetrics or {}).get(REJECTED_METRIC)
        if metrics is not None:
            rows.append((int(progress.batchId), 0, 0, int(metrics["rejected"])))
    if rows:
        spark.createDataFrame(rows, COUNTS_SCHEMA).write.mode("append").parquet(f"{counts_path}/rejected")


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Items written, deleted and rejected over all batches (a replayed batch counts once)."""
    applied = spark.read.schema(COUNTS_SCHEMA).parquet(f"{counts_path}/applied").dropDuplicates(["batch_id"])
    try:
        rejected = spark.read.schema(COUNTS_SCHEMA).parquet(f"{counts_path}/rejected").dropDuplicates(["batch_id"])
    except Exception:
        rejected = spark.createDataFrame([], COUNTS_SCHEMA)
    both = applied.select("written", "deleted", F.lit(0).cast("long").alias("rejected")).unionByName(
        rejected.select(F.lit(0).cast("long").alias("written"), F.lit(0).cast("long").alias("deleted"), "rejected")
    )
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("written", "deleted", "rejected")])


def start_change_counts(
    spark: SparkSession,
    landing: str,
    schema,
    checkpoint: str,
    counts_path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    limit: int = kv.ITEM_SIZE_LIMIT,
) -> StreamingQuery:
    """Count the accepted PUTs, DELETEs and rejected PUTs of every micro-batch of item changes.

    Every change counts once, whether or not another of its key overrules it. Only payloads
    that could break the size limit are compressed to find out. ``read_change_counts`` reads
    the table, which keeps every batch.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        doubtful = batch.withColumn(kv.PAYLOAD, F.when(kv.could_exceed(batch, limit), F.col(kv.PAYLOAD)))
        put = F.col("op") == "PUT"
        counts = kv.guard_size(doubtful, limit).agg(
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.count_if(put & F.col("accepted")).alias("written"),
            F.count_if(F.col("op") == "DELETE").alias("deleted"),
            F.count_if(put & ~F.col("accepted")).alias("rejected"),
        )
        counts.where("written + deleted + rejected > 0").write.mode("append").parquet(counts_path)

    changes = stream_folder(spark, landing, schema, glob, max_files_per_trigger)
    return changes.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_change_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """One row per micro-batch that held changes; a batch replayed after a restart has one."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(counts_path).dropDuplicates(["batch_id"])
