"""Text statistics against a plain version; learned rules on made-up texts."""

import random
import re
from collections import Counter

from tessera.llm import quality_rules as qr


def _statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_of_odd_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\x0b", "a", "a b", "a b c", "a b c a b c", "a a a a a", "x\n\nx\n x\nx", "é\U0001f600 #*$%&|<>  z",
             "<a>\r\nb\r\n<a>\r\n"]
    texts += [" ".join(rng.choice("abcd") for _ in range(rng.randrange(200))) for _ in range(40)]
    texts += [" ".join(rng.choice("abcdefghijklmnop") for _ in range(30_000))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: tuple(r)[1:] for r in qr.text_statistics(docs).collect()}
    assert got == {i: _statistics(t) for i, t in enumerate(texts)}


def _corpus(spark, n=600):
    """Made-up texts: poor ones carry a symbol on most words, or very long words."""
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(n):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 8))) for _ in range(80)]
        poor = i % 4 == 0
        if poor:
            words = [w[:2] + "###" for w in words] if i % 8 else [w * 4 for w in words]
        docs.append((i, " ".join(words), "extra"))
        if i % 3:
            labels.append((i, 0 if poor else 1, 0))
    return (spark.createDataFrame(docs, "doc_id long, text string, rule string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_learned_rules_hold_on_unlabelled_texts(spark):
    docs, labels = _corpus(spark)
    rows = qr.judge_quality(docs, labels).collect()
    assert len(rows) == 600
    assert {r.doc_id for r in rows if not r.kept} == {i for i in range(600) if i % 4 == 0}
    assert {r.rule for r in rows} == {None, 1, 2}
    good = qr.drop_poor_documents(docs, labels)
    assert good.columns == docs.columns and good.exceptAll(docs).isEmpty()
    assert good.count() == sum(r.kept for r in rows)


def test_without_usable_labels_only_base_rules_reject(spark):
    docs, labels = _corpus(spark, 40)
    docs = docs.unionByName(spark.createDataFrame([(None, None, None), (1000, "too short", "")], docs.schema))
    for none in (labels.where("false"), labels.selectExpr("doc_id", "cast(null as int) quality"), labels.where("quality = 1")):
        rows = qr.judge_quality(docs, none).collect()
        assert [r.doc_id for r in rows if not r.kept] == [r.doc_id for r in rows if r.base_failed]
        assert {r.doc_id for r in rows if r.base_failed} == {None, 1000}
    assert qr.judge_quality(docs.where("false"), labels).collect() == []


def test_learned_ratios_judge_texts_without_words(spark):
    docs, labels = _corpus(spark)
    odd = [(2000, None, None), (2001, "", None), (2002, " \n ", None)]
    rows = qr.judge_quality(docs.unionByName(spark.createDataFrame(odd, docs.schema)), labels).collect()
    assert {r.rule for r in rows} == {None, 1, 2}
    assert [(r.base_failed, r.kept) for r in rows if r.doc_id >= 2000] == [(True, False)] * 3
