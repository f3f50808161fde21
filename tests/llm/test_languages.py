"""Language labels on held-out and on mixed texts."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import languages


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


def test_held_out_accuracy(spark, data_dir, docs):
    rows = languages.document_languages(spark, f"{data_dir}/sf0.01")
    assert rows.count() == docs.count()
    right = rows.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right >= 0.97


def test_mixed_and_odd_texts(spark, docs):
    model = languages.learn(docs)
    english = docs.where("lang = 'en' and n_chars > 2000").first().text.split()[:60]
    french = docs.where("lang = 'fr' and n_chars > 2000").first().text.split()[:40]
    texts = [" ".join(english + french), None, "", "12 -- 34!", "世界", "x"]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, score int")
    rows = {r.doc_id: r for r in languages.label_languages(table, model).collect()}
    spans = [s.lang for s in rows[0].lang_spans if s.words > 5]
    assert spans == ["en", "fr"] and rows[0].lang_pred == "en" and 0.4 < rows[0].score < 0.8
    assert [(rows[i].lang_pred, rows[i].score, rows[i].lang_spans) for i in (1, 2, 3)] == [("und", 0.0, [])] * 3
    assert rows[4].lang_pred in model.names and rows[5].lang_pred in model.names
    none = languages.learn(docs.where("false"))
    assert {r.lang_pred for r in languages.label_languages(table, none).collect()} == {"und"}
    assert languages.label_languages(table.where("false"), model).collect() == []


def test_best_path_matches_search():
    rng = np.random.default_rng(0)
    model = languages.Languages(["a", "b", "c"], np.ones((3, languages.TRIPLES + len(languages.SCRIPTS) + 1)))
    sizes = [1, 6, 3, 6, 2]
    text = np.repeat(np.arange(5) * 2, sizes)
    score = rng.normal(size=(len(text), 3)) * 3
    cost = lambda own, path: sum(own[i, s] for i, s in enumerate(path)) - 2.5 * sum(a != b for a, b in zip(path, path[1:]))
    found = model.label(score, text, 2.5)
    for t in set(text):
        own = score[text == t]
        best = max(itertools.product(range(3), repeat=len(own)), key=lambda p: cost(own, p))
        assert tuple(found[text == t]) == best
