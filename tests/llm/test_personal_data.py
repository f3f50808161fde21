"""Personal data against a plain version. All names, numbers and addresses are made up."""

import random
import re

from pyspark.sql import functions as F

from tessera.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _base(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                  "card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if ok:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


def test_base_spans_match_plain_search(spark):
    rng = random.Random(4)
    texts = [None, "", "a@b.c_x@d.e.f", "\U0001f600 é me@example.com, 10.0.0.256 1.2.3.4.5.6.7.8", "4539578763621486 4539 5787 6362 1486",
             "+49 (30) 1234567. +123456789012", "@@x@y", "x" * 50_000 + "@", "1" * 50_000, "1 " * 20_000, "+1" + "(" * 20_000, "001.02.3.0255 a@b.co-"]
    texts += ["".join(rng.choice("ab1123456789..@@+- (") for _ in range(rng.randrange(120))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = docs.select("doc_id", pd.describe(pd.base_spans(F.coalesce("text", F.lit("")))).alias("s")).collect()
    for row in got:
        assert row.s == _base(texts[row.doc_id]), texts[row.doc_id][:200]


def _contextual(spark):
    """Made-up chat lines: phone numbers follow "call me", some without a country code."""
    rng = random.Random(8)
    filler = lambda: " ".join(rng.choice(["one", "two", "red", "blue", "sun"]) for _ in range(6))
    rows = [(i, f"{filler()} call me +1 202 555 {1000 + i} {filler()}", "x") for i in range(40)]
    rows += [(100 + i, f"{filler()} call me 202-555-{2000 + i} {filler()}", "y") for i in range(3)]
    rows += [(200, f"{filler()} order number 202-555-9999 {filler()}", None), (None, None, "z"), (201, "", "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")


def test_contexts_of_seeds_find_unknown_identifiers(spark):
    rows = {r.doc_id: r for r in pd.find_personal_data(_contextual(spark)).collect()}
    assert len(rows) == 46
    for i in range(3):
        found = rows[100 + i]
        assert found.base == [] and [(s.kind, s.value) for s in found.spans] == [("phone", f"202-555-{2000 + i}")]
    assert rows[200].spans == [] and rows[None].spans == [] and rows[201].spans == []
    assert all(rows[i].spans == rows[i].base and len(rows[i].base) == 1 for i in range(40))


def test_context_of_several_kinds_finds_identifiers(spark):
    texts = [f"contact me user{i}@example.com" for i in range(20)] + [f"contact me +1 202 555 {1000 + i}" for i in range(20)]
    texts += [f"contact me 202-555-{2000 + i}" for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in pd.find_personal_data(docs).collect()}
    assert [[s.value for s in rows[40 + i].spans] for i in range(3)] == [[f"202-555-{2000 + i}"] for i in range(3)]


def test_whatever_follows_a_pattern_is_found(spark):
    values = ["jane_doe", "jane[at]host", "4711", "202 555 0143", "(202) 555-0144"]
    texts = [f"now call me +1 202 555 {1000 + i}" for i in range(60)] + [f"é  please\tcall me {v} today 7" for v in values]
    docs = spark.createDataFrame(list(enumerate([*texts, "today jane_doe has 4711 things", "call me"])), "doc_id long, text string")
    rows = {r.doc_id: r for r in pd.find_personal_data(docs).collect()}
    for i, value in enumerate(values):
        assert [(s.kind, s.start, s.end, s.value) for s in rows[60 + i].spans] == [("phone", 18, 18 + len(value), value)]
    assert rows[65].spans == [] and rows[66].spans == []


def test_context_and_number_groups_have_no_length_limit(spark):
    texts = [f"now call me +1 202 555 {1000 + i}" for i in range(60)]
    groups = " ".join(["202"] * 40)
    odd = ["call me" + " " * 300 + "jane_doe", f"call me {groups} now", f"{'x' * 500} call me {'y' * 400}", "1 " * 20_000]
    docs = spark.createDataFrame(list(enumerate([*texts, *odd])), "doc_id long, text string")
    rows = {r.doc_id: [s.value for s in r.spans] for r in pd.find_personal_data(docs).collect()}
    assert rows[60] == ["jane_doe"] and rows[61] == [groups] and rows[62] == ["y" * 400]


def test_long_texts_match_plain_search(spark):
    rng = random.Random(6)
    parts = ["me@example.com", "10.0.0.1", "4539 5787 6362 1486", "+1 202 555 1234", "\n", "\n7", " ", "  ", "é", "word", "word", "call", "12", "(3)"]
    texts = [" ".join(rng.choice(parts) for _ in range(n)) for n in (900, 3_000, 9_000)]
    texts += ["\n" * 9_000 + "a@b.co " * 2_000, "1.5 2.5 " * 3_000, "me@example.com，" * 1_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pd.find_personal_data(docs).select("doc_id", "text", pd.describe(F.col("base")).alias("base"), "spans").collect():
        assert row.base == _base(texts[row.doc_id])
        assert all(row.text[s.start:s.end] == s.value for s in row.spans)


def test_context_across_pieces_of_a_long_text(spark):
    texts = [f"now call me +1 202 555 {1000 + i}" for i in range(60)]
    for n in range(3_960, 4_010, 5):  # the value falls on either side of a border between pieces
        texts.append("x" * n + " please call me jane_doe and " + "more words " * 900)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: [(s.start, s.value) for s in r.spans] for r in pd.find_personal_data(docs).collect()}
    assert [rows[60 + i] for i in range(10)] == [[(3_960 + 5 * i + 16, "jane_doe")] for i in range(10)]
    clean = {r.doc_id: r.text for r in pd.redact_personal_data(docs).collect()}
    assert all(clean[60 + i] == texts[60 + i].replace("jane_doe", "<phone>") for i in range(10))


def test_redaction_keeps_the_rest(spark):
    docs = spark.createDataFrame(
        [(1, "é write to me@example.com or +123456789015 now", 5, "s"), (2, None, 0, None), (3, "clean", 5, "s")],
        "doc_id long, text string, n_chars long, base string",
    )
    out = pd.redact_personal_data(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: (r.text, r.n_chars) for r in out.collect()}
    assert got == {1: ("é write to <email> or <phone> now", 33), 2: (None, None), 3: ("clean", 5)}
    assert pd.redact_personal_data(docs.where("false")).collect() == []
