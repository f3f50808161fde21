import datetime as dt
import json
from email.utils import format_datetime

import pytest

from tessera.sources.paged_api import PagedApiError, Response, fetch_run, read_paged_api, retry_wait


class ScriptedTransport:
    """Serves scripted responses per page in order (a stand-in for the HTTP API)."""

    def __init__(self, script):
        self.script = {k: list(v) for k, v in script.items()}
        self.requests = []

    def __call__(self):
        return ScriptedTransport(self.script)

    def fetch(self, run_id, page_no, page_size, headers, timeout, params):
        self.requests.append((run_id, page_no))
        self.params = params
        queue = self.script.get((run_id, page_no)) or [Response(200, '{"data":[]}')]
        answer = queue.pop(0) if len(queue) > 1 else queue[0]
        if isinstance(answer, Exception):
            raise answer
        return answer


def _page(n):
    return Response(200, json.dumps({"data": [{"yr": 2024, "mo": "01", "i": i} for i in range(n)]}))


def test_short_page_ends_the_run():
    t = ScriptedTransport({("r", 1): [_page(1)], ("r", 2): [_page(1)], ("r", 3): [_page(0)]})
    rows = list(fetch_run(t, "r", 1, {}, lambda s: None))
    assert [(r[1], r[2]) for r in rows] == [(1, 0), (2, 0)] and len(t.requests) == 3


def test_retry_after_seconds_then_success():
    waits = []
    t = ScriptedTransport({("r", 1): [Response(429, "", {"Retry-After": "2"}), _page(1)]})
    rows = list(fetch_run(t, "r", 5, {}, waits.append))
    assert waits == [2.0] and len(rows) == 1 and len(t.requests) == 2


def test_timeout_then_success():
    waits = []
    t = ScriptedTransport({("r", 1): [TimeoutError(), ConnectionResetError(), _page(1)]})
    rows = list(fetch_run(t, "r", 5, {}, waits.append, params={"sort": "rec_id", "query": "yr = 2024"}))
    assert waits == [1.0, 1.5] and len(rows) == 1
    assert t.params == {"sort": "rec_id", "query": "yr = 2024"}
    with pytest.raises(PagedApiError):
        list(fetch_run(ScriptedTransport({("r", 1): [TimeoutError()]}), "r", 5, {}, waits.append))


def test_retry_after_http_date_and_backoff():
    now = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
    later = format_datetime(now + dt.timedelta(seconds=30), usegmt=True)
    assert retry_wait(later, 0, now) == 30.0
    assert retry_wait(None, 0) == 1.0 and retry_wait(None, 2) == 2.25 and retry_wait(None, 20) == 60.0
    assert retry_wait("garbage", 1) == 1.5


def test_fatal_status_and_exhaustion():
    t = ScriptedTransport({("r", 1): [Response(404, "")]})
    with pytest.raises(PagedApiError):
        list(fetch_run(t, "r", 5, {}, lambda s: None))
    t = ScriptedTransport({("r", 1): [Response(503, "")] * 6})
    with pytest.raises(PagedApiError):
        list(fetch_run(t, "r", 5, {}, lambda s: None))


def test_token_required(spark, monkeypatch):
    monkeypatch.delenv("REPORT_API_TOKEN", raising=False)
    with pytest.raises(PagedApiError):
        read_paged_api(spark, ["r"], ScriptedTransport({}), "rec_id")


def test_read_on_executors(spark):
    script = {("a", 1): [_page(2)], ("a", 2): [_page(1)], ("b", 1): [Response(502, ""), _page(0)]}
    # A made-up token for the scripted transport.
    df = read_paged_api(spark, ["a", "b"], ScriptedTransport(script), "rec_id", token="test-token", page_size=2, sleep=lambda s: None)
    rows = sorted((r.run_id, r.page_no, r.rec_pos) for r in df.collect())
    assert rows == [("a", 1, 0), ("a", 1, 1), ("a", 2, 0)]
    assert json.loads(df.first().record)["yr"] == 2024
