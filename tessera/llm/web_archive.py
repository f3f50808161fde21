"""Web archives (WARC) with an index that selected records are read back by.

Each task writes its pages to an archive file of its own, one gzip member per record, and
returns an index row per record. The index is written as a table, and only files and records
of tasks that Spark accepted are in it, so lost executors and repeated tasks do no harm.
Readers sort the index by place and join neighbouring records into one byte-range read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.llm.shared import keep
from tessera.sources.tables import read_dataset_table

_SEGMENT = 64 << 20  # bytes of an archive that one reading task handles
_INDEX = "page_id long, file string, offset long, length long, url string, payload_digest string, record_type string"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC 1.1 record in a gzip member of its own.

    A revisit has the HTTP header of its response but no payload, and names the record that
    has it. Characters that a header line can't hold are percent-encoded in the address.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_uri(page_id)}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        head[4:4] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_uri(refers_to)}"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict:
    """The fields of a record written by ``record_bytes``; its payload is None for a revisit."""
    head, _, block = zlib.decompress(member, 31)[:-4].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(m[1]) if (m := re.match(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and digest != _digest(payload):
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": number("WARC-Record-ID"), "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of every row to archives; returns their index.

    Of rows with equal payloads the one with the largest ``page_id`` is the response, the
    others revisit it. A null page is an empty payload. ``folder`` is a path or URI that every
    executor can reach. The index has ``page_id``, ``file``, ``offset``, ``length``, ``url``,
    ``payload_digest`` and ``record_type`` of each record. Other columns are dropped.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.unhex(F.sha1(html)).alias("digest"))
    repeated = keep(
        hashed.groupBy("digest").agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-payloads",
    )
    marked = hashed.join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest")).alias("refers_to")
    )
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, inside = fs.FileSystem.from_uri(folder)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None:
                out = files.open_output_stream(f"{inside}/{name}", compression=None)
            rows = []
            for page, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                payload, revisit = text.encode(), refers_to is not None
                member = record_bytes(page, url, payload, refers_to, revisit, date)
                out.write(member)
                kind = "revisit" if revisit else "response"
                rows.append((page, f"{folder}/{name}", offset, len(member), url, _digest(payload), kind))
                offset += len(member)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        if out is not None:
            out.close()

    names = [c.split()[0] for c in _INDEX.split(", ")]
    types = [pa.int64() if c.endswith("long") else pa.string() for c in _INDEX.split(", ")]
    return keep(marked.mapInArrow(run, _INDEX), "archive-index")


def read_records(index: DataFrame, payloads: bool = True, gap: int = 64 << 10, most: int = 8 << 20) -> DataFrame:
    """The records that rows of an index point to, read from their archives.

    Records of one file at most ``gap`` bytes apart are read together, up to ``most`` bytes at
    a time. Payloads are checked against their digests. ``payload`` is null for revisits, and
    for all records without ``payloads``.
    """

    def ranges(rows: Iterator[dict]) -> Iterator[list[dict]]:
        run: list[dict] = []
        for row in rows:
            if run and (row["file"] != run[0]["file"] or row["offset"] > run[-1]["offset"] + run[-1]["length"] + gap
                        or row["offset"] + row["length"] > run[0]["offset"] + most):
                yield run
                run = []
            run.append(row)
        if run:
            yield run

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for run in ranges(row for batch in batches for row in batch.to_pylist()):
            if run[0]["file"] != name:
                name = run[0]["file"]
                system, path = fs.FileSystem.from_uri(name)
                file = system.open_input_file(path)
            start = run[0]["offset"]
            data = file.read_at(max(r["offset"] + r["length"] for r in run) - start, start)
            found = []
            for row in run:
                record = parse_record(data[row["offset"] - start : row["offset"] - start + row["length"]])
                found.append(record | {"url": row["url"]} | ({} if payloads else {"payload": None}))
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in _RECORD.split(", ")])
    placed = index.select("file", "offset", "length", "url", (F.col("offset") / _SEGMENT).cast("long").alias("segment"))
    return placed.repartition("file", "segment").sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page of the dataset written to web archives and read back from them."""
    pages = read_dataset_table(spark, sf_dir, "pages")
    index = write_archives(pages, workspace.new_area(spark, "web-archives"))
    return read_records(index, payloads=False).drop("payload", "url")
