"""Loading items into a key-value store.

Items are rows with a partition key ``pk``, a sort key ``sk``, optional index keys and a
text payload. The loader is Spark-side: payloads are gzipped in an Arrow-batched pandas UDF,
oversized items are rejected by an exact size computed from the compressed payload, each key
is reduced to its latest accepted item *before* writing (so a key is written by exactly one
task, and a retried task re-puts the same item), and every partition writes through its own
client in batches. Only throttling is retried, with exponential waits; when retries run out
the task, and so the run, fails. Counts of written and failed items are summed from the
tasks, so a retried task is never double counted.

The store itself is reached through a client made on the executor by ``client_factory``, a
picklable zero-argument callable. A client offers::

    put_items(items: list[dict]) -> None          # raises Throttled when throttled
    delete_keys(keys: list[tuple[str, str]]) -> None
    scan_keys(segment: int, total_segments: int) -> Iterable[tuple[str, str]]
    scan_items(segment: int, total_segments: int, fields: list[str]) -> Iterable[dict]  # keys and fields
"""

from __future__ import annotations

import gzip
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StringType

from tessera import workspace

KEY_COLUMNS = ("pk", "sk")
INDEX_COLUMNS = ("gsi1_pk", "gsi1_sk", "gsi2_pk", "gsi2_sk")
PAYLOAD = "payload"
ITEM_SIZE_LIMIT = 389_120
BATCH_SIZE = 25
SCAN_PAGE = 10_000
MAX_ATTEMPTS = 7
COUNTS_SCHEMA = "written long, failed long"


class Throttled(Exception):
    """Raised by a client when the store throttles a request."""


@pandas_udf(BinaryType())
def gzip_text(texts: pd.Series) -> pd.Series:
    """Gzip (level 9) of each text's UTF-8 bytes; empty text is compressed too, NULL stays
    NULL. Spark has no gzip function, so this runs Arrow-batched in Python."""
    return texts.map(lambda t: None if t is None else gzip.compress(t.encode("utf-8"), compresslevel=9, mtime=0))


@pandas_udf(StringType())
def gunzip_text(data: pd.Series) -> pd.Series:
    """The text that ``gzip_text`` compressed; NULL stays NULL."""
    return data.map(lambda d: None if d is None else gzip.decompress(d).decode("utf-8"))


def compress_payload(df: DataFrame, col: str = PAYLOAD, out: str = "payload_gz") -> DataFrame:
    """Add the gzipped payload as binary column ``out``."""
    return df.withColumn(out, gzip_text(F.col(col)))


def item_size(fields: Sequence[str], compressed_payload: str = "payload_gz") -> Column:
    """Size of an item as stored: over its non-NULL fields, the UTF-8 length of the field
    name plus that of the value; the payload counts by its compressed length."""
    parts = []
    for f in fields:
        if f == PAYLOAD:
            value_len = F.octet_length(F.col(compressed_payload))
        else:
            value_len = F.octet_length(F.col(f).cast("string"))
        parts.append(F.when(F.col(f).isNotNull(), F.lit(len(f.encode("utf-8"))) + value_len).otherwise(F.lit(0)))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("bigint")


def sent_fields(df: DataFrame) -> list[str]:
    """The fields an item carries to the store: keys, index keys and payload when present."""
    return [c for c in (*KEY_COLUMNS, *INDEX_COLUMNS, PAYLOAD) if c in df.columns]


def guard_size(df: DataFrame, limit: int = ITEM_SIZE_LIMIT) -> DataFrame:
    """Add ``payload_gz``, ``item_size`` and ``accepted`` (size at most ``limit``)."""
    compressed = compress_payload(df) if PAYLOAD in df.columns else df
    sized = compressed.withColumn("item_size", item_size(sent_fields(df)))
    return sized.withColumn("accepted", F.col("item_size") <= F.lit(limit))


def latest_per_key(
    df: DataFrame, keys: Sequence[str] = KEY_COLUMNS, order: Sequence[str] = ("changed_at", "item_id")
) -> DataFrame:
    """One row per key: the latest by ``order`` (descending). The window's per-key limit is
    applied map-side before the shuffle, so a hot key is cut down locally first."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def _send_with_retry(send: Callable[[], None], sleep: Callable[[float], None], max_attempts: int) -> None:
    for attempt in range(max_attempts):
        try:
            send()
            return
        except Throttled:
            if attempt == max_attempts - 1:
                raise
            sleep(5 * 2**attempt)


def _item_dict(row: dict[str, Any], fields: Sequence[str]) -> dict[str, Any]:
    item = {}
    for f in fields:
        v = row.get(f)
        if v is None or (isinstance(v, float) and pd.isna(v)):
            continue
        item[f] = v
    return item


@dataclass(frozen=True)
class LoadCounts:
    written: int
    failed: int


def _sum_counts(counts: DataFrame) -> LoadCounts:
    row = counts.agg(F.coalesce(F.sum("written"), F.lit(0)), F.coalesce(F.sum("failed"), F.lit(0))).first()
    return LoadCounts(int(row[0]), int(row[1]))


def put_items(
    items: DataFrame,
    client_factory: Callable[[], Any],
    sleep: Callable[[float], None] = time.sleep,
    batch_size: int = BATCH_SIZE,
    max_attempts: int = MAX_ATTEMPTS,
    extra_fields: Sequence[str] = (),
) -> LoadCounts:
    """Write accepted items, one batch at a time per partition, and count the outcome.

    ``items`` needs the sent fields, with ``payload_gz`` holding the compressed payload, and
    an ``accepted`` flag; rejected items count as failures and are not sent. Each batch is
    buffered, so a throttled batch is replayed whole. Exhausted retries raise.
    """
    fields = [f for f in sent_fields(items) if f != PAYLOAD]
    fields += [f for f in extra_fields if f in items.columns and f not in fields]
    has_payload = "payload_gz" in items.columns
    cols = [*fields, *(["payload_gz"] if has_payload else []), "accepted"]

    def write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        written = failed = 0
        buffer: list[dict] = []

        def flush():
            nonlocal written, buffer
            if buffer:
                batch = list(buffer)
                _send_with_retry(lambda: client.put_items(batch), sleep, max_attempts)
                written += len(batch)
                buffer = []

        for pdf in batches:
            for row in pdf.to_dict("records"):
                if not row["accepted"]:
                    failed += 1
                    continue
                item = _item_dict(row, fields)
                if has_payload and row.get("payload_gz") is not None:
                    item[PAYLOAD] = bytes(row["payload_gz"])
                buffer.append(item)
                if len(buffer) >= batch_size:
                    flush()
        flush()
        yield pd.DataFrame({"written": [written], "failed": [failed]})

    return _sum_counts(items.select(*cols).mapInPandas(write_partition, COUNTS_SCHEMA))


def delete_keys(
    keys: DataFrame,
    client_factory: Callable[[], Any],
    sleep: Callable[[float], None] = time.sleep,
    batch_size: int = BATCH_SIZE,
    max_attempts: int = MAX_ATTEMPTS,
) -> LoadCounts:
    """Delete items by ``(pk, sk)`` (distinct keys only; nothing else is sent). Deleting an
    absent key is not an error. Keys of a batch that stays throttled after every retry count
    as failed."""

    def delete_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        done = failed = 0
        pairs = (pair for pdf in batches for pair in zip(pdf["pk"], pdf["sk"]))
        while batch := list(islice(pairs, batch_size)):
            try:
                _send_with_retry(lambda: client.delete_keys(batch), sleep, max_attempts)
                done += len(batch)
            except Throttled:
                failed += len(batch)
        yield pd.DataFrame({"written": [done], "failed": [failed]})

    distinct = keys.select(*KEY_COLUMNS).distinct()
    return _sum_counts(distinct.mapInPandas(delete_partition, COUNTS_SCHEMA))


def scan_keys(spark: SparkSession, client_factory: Callable[[], Any], segments: int = 8) -> DataFrame:
    """All ``(pk, sk)`` keys of the store, read in ``segments`` parallel slices, one task per
    slice (keys only, page by page inside the client)."""

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            for segment in pdf["id"]:
                keys = iter(client.scan_keys(int(segment), segments))
                while page := list(islice(keys, SCAN_PAGE)):
                    yield pd.DataFrame(page, columns=["pk", "sk"], dtype=object)

    return spark.range(0, segments, 1, segments).mapInPandas(scan_partition, "pk string, sk string")


def scan_items(
    spark: SparkSession, client_factory: Callable[[], Any], fields: dict[str, str], segments: int = 8
) -> DataFrame:
    """Keys and ``fields`` (Spark types by name; absent ones are NULL) of every item of the store,
    read in ``segments`` parallel slices, page by page."""
    names = [*KEY_COLUMNS, *fields]

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            for segment in pdf["id"]:
                items = iter(client.scan_items(int(segment), segments, list(fields)))
                while page := list(islice(items, BATCH_SIZE * 40)):
                    yield pd.DataFrame([[item.get(n) for n in names] for item in page], columns=names, dtype=object)

    schema = ", ".join(f"{n} {t}" for n, t in {**dict.fromkeys(KEY_COLUMNS, "string"), **fields}.items())
    return spark.range(0, segments, 1, segments).mapInPandas(scan_partition, schema)


def could_exceed(df: DataFrame, limit: int = ITEM_SIZE_LIMIT) -> Column:
    """TRUE unless the item is certainly within ``limit`` whatever gzip does: the bound uses
    the raw payload plus gzip's worst-case growth (18 header bytes, 5 per 16 KiB block)."""
    raw = F.coalesce(F.octet_length(F.col(PAYLOAD)), F.lit(0)) if PAYLOAD in df.columns else F.lit(0)
    worst = raw + F.lit(18) + F.ceil(raw / F.lit(16_383)) * 5
    others = item_size([f for f in sent_fields(df) if f != PAYLOAD]) if len(sent_fields(df)) > 1 else F.lit(0)
    return (others + F.lit(len(PAYLOAD)) + worst) > F.lit(limit)


def rejected_items(items: DataFrame, limit: int = ITEM_SIZE_LIMIT) -> DataFrame:
    """Items over the size limit after compression. Only items that could exceed it are
    compressed here, so listing rejects costs a fraction of the load."""
    return guard_size(items.filter(could_exceed(items, limit)), limit).filter(~F.col("accepted"))


@dataclass(frozen=True)
class PutResult:
    counts: LoadCounts
    rejected: DataFrame


def load_items(
    items: DataFrame,
    client_factory: Callable[[], Any],
    limit: int = ITEM_SIZE_LIMIT,
    sleep: Callable[[float], None] = time.sleep,
    tracking_fields: Sequence[str] = ("item_id",),
) -> PutResult:
    """The PUT load: size guard, latest accepted item per key, then parallel batched puts.

    Rejected items count as failures (observed during the same job) and are returned for
    the error log. ``tracking_fields`` are sent as attributes too, without counting toward
    the size guard. Beforehand only payloads that may be too large are compressed, then those
    of the items that are sent.
    """
    if PAYLOAD in items.columns:
        large = could_exceed(items, limit)
        tried = items.withColumn("payload_gz", gzip_text(F.when(large, F.col(PAYLOAD))))
        guarded = tried.withColumn("accepted", ~large | (item_size(sent_fields(items)) <= limit)).drop("payload_gz")
    else:
        guarded = guard_size(items, limit)
    obs = Observation("kv_rejected")
    guarded = guarded.observe(obs, F.count_if(~F.col("accepted")).alias("n"))
    accepted = latest_per_key(guarded.filter(F.col("accepted")))
    if PAYLOAD in items.columns:
        accepted = compress_payload(accepted)
    counts = put_items(accepted, client_factory, sleep, extra_fields=tracking_fields)
    n_rejected = int(obs.get["n"])
    return PutResult(LoadCounts(counts.written, counts.failed + n_rejected), rejected_items(items, limit))


def truncate_store(spark: SparkSession, client_factory: Callable[[], Any], segments: int = 8) -> DataFrame:
    """Delete every item of the store: scan keys in parallel slices, then delete them.
    Returns the keys deleted (materialised before the deletes run)."""
    keys = scan_keys(spark, client_factory, segments).checkpoint()
    delete_keys(keys, client_factory)
    return keys


@dataclass(frozen=True)
class SyncCounts:
    put: LoadCounts
    deleted: LoadCounts


def apply_item_changes(
    items: DataFrame,
    client_factory: Callable[[], Any],
    first_run: bool = False,
    limit: int = ITEM_SIZE_LIMIT,
    sleep: Callable[[float], None] = time.sleep,
) -> SyncCounts:
    """Load an item-change table: PUT items first (size guard, latest per key), then, once
    every put has finished, delete the keys of DELETE items, so a key in both ends deleted.
    A first run sends no deletes: the store starts empty, so there is nothing to delete."""
    put = load_items(items.filter(F.col("op") == "PUT"), client_factory, limit, sleep).counts
    if first_run:
        return SyncCounts(put, LoadCounts(0, 0))
    deleted = delete_keys(items.filter(F.col("op") == "DELETE"), client_factory, sleep)
    return SyncCounts(put, deleted)


DIGEST = "content_digest"


@dataclass(frozen=True)
class StoreChanges:
    written: int
    deleted: int
    failed: int
    rejected: DataFrame


def bring_to_state(
    wanted: DataFrame,
    client_factory: Callable[[], Any],
    scope: Column,
    limit: int = ITEM_SIZE_LIMIT,
    sleep: Callable[[float], None] = time.sleep,
    segments: int = 8,
) -> StoreChanges:
    """Make the store hold exactly the ``wanted`` items among those for which ``scope`` is true.

    ``wanted`` has one row per key. Every item carries a digest of its content, so only new and
    changed items are compressed and sent, and a second run sends nothing. Once all puts are
    done, keys in scope that are no longer wanted are deleted, as are those whose new content is
    over the size limit: an outdated item must not be served. ``rejected`` lists these items with
    their size. ``failed`` counts deletes that stayed throttled.
    """
    spark = wanted.sparkSession
    fields = sent_fields(wanted)
    digest = F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)
    items = wanted.select(*fields, digest.alias(DIGEST))
    stored = workspace.written(scan_items(spark, client_factory, {DIGEST: "string"}, segments).where(scope), "stored-items")
    changed = items.join(stored, [*KEY_COLUMNS, DIGEST], "left_anti")
    guarded = workspace.written(guard_size(changed, limit).drop(PAYLOAD), "changed-items")
    accepted = guarded.where("accepted").withColumn(PAYLOAD, F.lit(None).cast("string"))
    put = put_items(accepted, client_factory, sleep, extra_fields=(DIGEST,))
    rejected = guarded.where("not accepted").select(*KEY_COLUMNS, "item_size")
    served = items.select(*KEY_COLUMNS).join(rejected, list(KEY_COLUMNS), "left_anti")
    gone = delete_keys(stored.join(served, list(KEY_COLUMNS), "left_anti"), client_factory, sleep)
    return StoreChanges(put.written, gone.written, gone.failed, rejected)
