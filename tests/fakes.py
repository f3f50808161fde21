"""Test doubles shared by the tests: a file-backed key-value store.

The store keeps append-only JSON-lines logs in a folder every Spark worker can reach, so
executors in other processes see the same data. The latest log entry per key wins.
"""

from __future__ import annotations

import base64
import json
import os
import time
import uuid
import zlib

from tessera.sinks.kv import Throttled


class FileKVStore:
    """A key-value store behind a folder of append-only logs. It is its own client factory,
    so it can be passed wherever the loader wants ``client_factory``."""

    def __init__(self, root: str, throttle_first: int = 0):
        self.root = root
        self.throttle_first = throttle_first
        os.makedirs(root, exist_ok=True)

    def __call__(self) -> "FileKVStore":
        return self

    def _throttle(self) -> None:
        if self.throttle_first <= 0:
            return
        marker_dir = os.path.join(self.root, "_throttle")
        os.makedirs(marker_dir, exist_ok=True)
        if len(os.listdir(marker_dir)) < self.throttle_first:
            open(os.path.join(marker_dir, uuid.uuid4().hex), "w").close()
            raise Throttled("throttled by the test store")

    def _append(self, entries: list[dict]) -> None:
        path = os.path.join(self.root, f"{time.time_ns()}-{uuid.uuid4().hex}.jsonl")
        tmp = path + ".tmp"
        with open(tmp, "w", encoding="utf-8") as fh:
            for e in entries:
                fh.write(json.dumps(e) + "\n")
        os.replace(tmp, path)

    def put_items(self, items: list[dict]) -> None:
        self._throttle()
        seq = time.time_ns()
        entries = []
        for item in items:
            stored = {k: (base64.b64encode(v).decode() if isinstance(v, (bytes, bytearray)) else v) for k, v in item.items()}
            stored = {k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in stored.items()}
            entries.append({"seq": seq, "op": "put", "pk": item["pk"], "sk": item["sk"], "item": stored})
        self._append(entries)

    def delete_keys(self, keys: list[tuple[str, str]]) -> None:
        self._throttle()
        seq = time.time_ns()
        self._append([{"seq": seq, "op": "delete", "pk": pk, "sk": sk} for pk, sk in keys])

    def state(self) -> dict[tuple[str, str], dict]:
        latest: dict[tuple[str, str], tuple] = {}
        for name in sorted(os.listdir(self.root)):
            if not name.endswith(".jsonl"):
                continue
            with open(os.path.join(self.root, name), encoding="utf-8") as fh:
                for order, line in enumerate(fh):
                    e = json.loads(line)
                    key = (e["pk"], e["sk"])
                    rank = (e["seq"], name, order)
                    if key not in latest or rank > latest[key][0]:
                        latest[key] = (rank, e)
        return {k: v[1]["item"] for k, v in latest.items() if v[1]["op"] == "put"}

    def scan_keys(self, segment: int, total_segments: int):
        for pk, sk in sorted(self.state()):
            if zlib.crc32(f"{pk}\x00{sk}".encode()) % total_segments == segment:
                yield (pk, sk)

    def scan_items(self, segment: int, total_segments: int, fields: list[str]):
        for (pk, sk), item in sorted(self.state().items()):
            if zlib.crc32(f"{pk}\x00{sk}".encode()) % total_segments == segment:
                found = {f: item.get(f) for f in fields}
                if found.get("payload") is not None:
                    found["payload"] = base64.b64decode(found["payload"])
                yield {"pk": pk, "sk": sk, **found}

    def read(self, spark):
        """The store's live items as ``(pk, sk, item_id)``, resolved by Spark from the logs."""
        from pyspark.sql import functions as F

        logs = spark.read.schema(
            "seq long, op string, pk string, sk string, item map<string, string>"
        ).json(f"{self.root}/*.jsonl")
        latest = logs.groupBy("pk", "sk").agg(
            F.max_by(F.struct("op", F.col("item")["item_id"].alias("item_id")), F.struct("seq", F.col("_metadata.file_name"))).alias("_l")
        )
        return latest.filter(F.col("_l.op") == "put").select(
            "pk", "sk", F.col("_l.item_id").cast("bigint").alias("item_id")
        )
