"""A paged HTTP report API read on the executors.

The API reveals its end only by a short page, so the pages of one extraction run are read
in order; runs are independent and are spread over tasks, one task per run. Pages are asked
for in the order of a sort key, without which records could move between pages. Each request
is retried on timeouts, lost connections, 429 and 5xx responses, waiting ``Retry-After`` (seconds or an HTTP date) when
given, else ``min(1.5^attempt, 60)`` seconds; other 4xx responses and exhausted retries fail
the run. Records come out as compact JSON text with their run, page and position.

The network is reached through a transport made on the executor by ``transport_factory``,
a picklable zero-argument callable. A transport offers::

    fetch(run_id: str, page_no: int, page_size: int, headers: dict, timeout: float,
          params: dict) -> Response

``params`` holds ``sort`` and, when given, the ``query`` text. A request without an answer
raises ``OSError``, as timeouts and connection errors do.
"""

from __future__ import annotations

import itertools
import json
import os
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})
PAGE_SIZE = 1_000
MAX_ATTEMPTS = 5
TIMEOUT_SECONDS = 60.0
RECORD_SCHEMA = "run_id string, page_no int, rec_pos int, record string"


@dataclass
class Response:
    status: int
    body: str = ""
    headers: dict[str, str] = field(default_factory=dict)


class PagedApiError(RuntimeError):
    """A page could not be fetched: a fatal status or retries exhausted."""


def retry_wait(retry_after: str | None, attempt: int, now: datetime | None = None) -> float:
    """Seconds to wait before the next attempt: ``Retry-After`` in seconds or as an HTTP
    date, else ``min(1.5^attempt, 60)``."""
    if retry_after:
        text = retry_after.strip()
        if text.isdigit():
            return float(text)
        try:
            when = parsedate_to_datetime(text)
        except (TypeError, ValueError):
            when = None
        if when is not None:
            if when.tzinfo is None:
                when = when.replace(tzinfo=timezone.utc)
            current = now or datetime.now(timezone.utc)
            return max(0.0, (when - current).total_seconds())
    return min(1.5**attempt, 60.0)


def fetch_page(
    transport: Any,
    run_id: str,
    page_no: int,
    page_size: int,
    headers: dict[str, str],
    sleep: Callable[[float], None],
    max_attempts: int = MAX_ATTEMPTS,
    timeout: float = TIMEOUT_SECONDS,
    params: dict[str, str] | None = None,
) -> list[Any]:
    """The records of one page, retrying missing answers, throttling and server errors."""
    for attempt in range(max_attempts):
        try:
            resp = transport.fetch(run_id, page_no, page_size, headers, timeout, params or {})
        except OSError as error:
            if attempt < max_attempts - 1:
                sleep(retry_wait(None, attempt))
                continue
            raise PagedApiError(f"run {run_id} page {page_no}: no answer after {attempt + 1} attempts") from error
        if resp.status == 200:
            data = json.loads(resp.body or "{}").get("data") or []
            return list(data)
        if resp.status in RETRY_STATUSES and attempt < max_attempts - 1:
            sleep(retry_wait(resp.headers.get("Retry-After"), attempt))
            continue
        raise PagedApiError(f"run {run_id} page {page_no}: HTTP {resp.status} after {attempt + 1} attempts")
    raise PagedApiError(f"run {run_id} page {page_no}: no attempts made")


def fetch_run(
    transport: Any,
    run_id: str,
    page_size: int,
    headers: dict[str, str],
    sleep: Callable[[float], None],
    max_pages: int | None = None,
    params: dict[str, str] | None = None,
) -> Iterator[tuple[str, int, int, str]]:
    """Pages 1, 2, ... of one run until a page holds fewer than ``page_size`` records (or
    ``max_pages`` is reached); later pages are never requested."""
    page = 1
    while max_pages is None or page <= max_pages:
        records = fetch_page(transport, run_id, page, page_size, headers, sleep, params=params)
        for pos, rec in enumerate(records):
            yield run_id, page, pos, json.dumps(rec, separators=(",", ":"), ensure_ascii=False)
        if len(records) < page_size:
            return
        page += 1


def read_paged_api(
    spark: SparkSession,
    runs: Sequence[str],
    transport_factory: Callable[[], Any],
    sort_key: str,
    query: str | None = None,
    token: str | None = None,
    token_env: str = "REPORT_API_TOKEN",
    page_size: int = PAGE_SIZE,
    max_pages: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Every record of every run, fetched on the executors (one task per run, a page in memory
    at a time).

    ``sort_key`` names the field that orders records over pages; it must tell them apart.
    ``query`` is passed to the API as it is, to select records.
    The bearer token comes from ``token`` or the environment variable ``token_env`` and is
    required.
    """
    token = token or os.environ.get(token_env)
    if not token:
        raise PagedApiError(f"no API token: set {token_env}")
    headers = {"Authorization": f"Bearer {token}", "Content-Type": "application/json"}
    params = {"sort": sort_key} | ({"query": query} if query else {})
    run_list = sorted(set(runs))
    if not run_list:
        return spark.createDataFrame([], RECORD_SCHEMA)

    def read_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            for run_id in pdf["run_id"]:
                records = fetch_run(transport, run_id, page_size, headers, sleep, max_pages, params)
                for _, page in itertools.groupby(records, key=lambda record: record[1]):
                    yield pd.DataFrame(list(page), columns=["run_id", "page_no", "rec_pos", "record"]).astype(
                        {"page_no": "int32", "rec_pos": "int32"}
                    )

    names = F.array(*[F.lit(run_id) for run_id in run_list])
    run_df = spark.range(0, len(run_list), 1, len(run_list)).select(F.get(names, F.col("id").cast("int")).alias("run_id"))
    return run_df.mapInPandas(read_runs, RECORD_SCHEMA)
