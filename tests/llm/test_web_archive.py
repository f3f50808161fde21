"""Archives written and read back."""

import base64
import gzip
import hashlib
import random

from tessera import workspace
from tessera.llm import web_archive

ROWS = [(1, "http://a/\r\nX: y", "<p>é\U0001f600</p>"), (2, None, "same"), (5, "http://b/", "same"), (4, "http://c/", "same"),
        (6, "http://d/", None), (7, "http://e/", ""), (8, "http://f/", "x\r\n\r\ny\r\n\r\n"), (None, "http://g/", "no id")]


def _table(spark, rows):
    return spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, payload string")


def test_round_trip(spark):
    rng = random.Random(3)
    rows = ROWS + [(100 + i, f"http://h/{i}", str(rng.random()) * rng.randrange(3000)) for i in range(50)]
    index = web_archive.write_archives(_table(spark, rows), workspace.new_area(spark, "archives"))
    found = {r.page_id: r for r in web_archive.read_records(index, gap=100, most=20_000).collect()}
    newest = {}
    for page, _, html in rows:
        newest[html or ""] = max(newest.get(html or "", -1), -1 if page is None else page)
    assert len(found) == len(rows)
    for page, url, html in rows:
        raw, got = (html or "").encode(), found[page]
        first = newest[html or ""] in (page, -1)
        assert (got.record_type, got.refers_to) == (("response", None) if first else ("revisit", newest[html or ""]))
        assert (got.payload_bytes, got.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert got.url == url and (bytes(got.payload) == raw if first else got.payload is None)
    some = web_archive.read_records(index.where("page_id % 7 = 0")).collect()
    assert {r.page_id for r in some} == {p for p, _, _ in rows if p is not None and p % 7 == 0}
    for name, in index.select("file").distinct().collect():
        text = gzip.open(name.removeprefix("file:"), "rb").read()
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n") and b"\r\nX: y" not in text


def test_empty_table(spark):
    index = web_archive.write_archives(_table(spark, []), workspace.new_area(spark, "archives"))
    assert index.collect() == [] and web_archive.read_records(index).collect() == []
