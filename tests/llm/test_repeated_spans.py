"""Removal of repeated spans against a count of all windows. All texts are made up."""

import random
from collections import Counter

import pytest

from tessera.llm import repeated_spans as spans


def _expected(rows, window):
    texts = [(t or "").encode().split() for _, t in rows]
    count = Counter(tuple(w[a : a + window]) for w in texts for a in range(len(w) - window + 1))
    out = []
    for (doc, _), w in zip(rows, texts):
        gone = {i for a in range(len(w) - window + 1) if count[tuple(w[a : a + window])] > 1 for i in range(a, a + window)}
        out.append((doc, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return sorted(out, key=str)


def _rows(seed):
    rng = random.Random(seed)
    prose = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(40)) for _ in range(n)]
    passages = [prose(n) for n in (34, 35, 36, 50, 90, 400)]
    texts = []
    for _ in range(60):
        words = prose(rng.randrange(80))
        for _ in range(rng.randrange(3)):
            piece = list(rng.choice(passages))
            if rng.random() < 0.5:  # a near copy
                piece[rng.randrange(len(piece))] = "changed"
            words += piece[rng.randrange(20) :] + prose(rng.randrange(10))
        texts.append(rng.choice([" ", "\n", "\t\x0b ", "  "]).join(words))
    texts += [None, "", " \n ", "ha " * 200, "la li " * 90, " ".join(["x"] * 35), " ".join(["y"] * 36), " é " * 40]
    rows = list(enumerate(texts))
    return rows + rows[:5] + [(None, texts[0]), (None, texts[7]), (3, "another text of the same id")]


@pytest.mark.parametrize("window", [35, 5])
def test_removal_equals_a_count_of_all_windows(spark, window):
    rows = _rows(window)
    docs = spark.createDataFrame([(d, t, d) for d, t in rows], "doc_id long, text string, tie long")
    out = spans.remove_repeated_spans(docs, window)
    assert out.columns == ["doc_id", "text", "tie", "n_words", "n_removed", "kept"]
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in out.collect()), key=str) == _expected(rows, window)


def test_long_copies_become_one_span(spark):
    text = " ".join(str(i) for i in range(3000))
    docs = spark.createDataFrame([("a", text), ("b", "before " + text), ("c", "other words")], "doc_id string, text string")
    got = sorted((r.doc_id, r.start, r["count"]) for r in spans.repeated_spans(docs).collect() if r["count"] > 100)
    assert [g[0] for g in got] == ["a", "b"] and all(g[2] > 2900 for g in got)


def test_empty_table(spark):
    assert spans.remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string")).collect() == []
