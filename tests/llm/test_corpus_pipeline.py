"""The whole pipeline over a small dataset."""

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import languages, piece_encoding


def test_pipeline_stages_follow_each_other(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    first, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.keep(stage(spark, docs, folder), "test-stage")
        assert docs.columns == first.columns
        seen[name] = docs.count()
    assert 0 < seen["near duplicates"] < seen["quality rules"] < first.count()
    assert seen["personal data"] == seen["near duplicates"]
    assert docs.where("text rlike '[a-z0-9]@[a-z0-9]+[.]'").isEmpty()
    out = corpus_pipeline.encode(spark, docs, folder)
    texts = out.select(piece_encoding.decode_ids(out["ids"], piece_encoding.read_model()).alias("text"))
    assert texts.exceptAll(docs.select("text")).isEmpty() and out.count() == docs.count()


def test_pipeline_of_an_empty_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.keep(stage(spark, docs, folder), "test-stage")
        assert docs.count() == 0


def test_stages_keep_columns_of_any_name(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    names = ["_id", "_hash", "_text_hash", "_size", "_row", "_copy", "_lower", "_words", "_taken", "_order", "base", "spans", "row", "order", "size"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("*", *(F.col("doc_id").alias(n) for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.keep(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns
    assert docs.where(" or ".join(f"{n} != doc_id" for n in names)).isEmpty() and not docs.isEmpty()
    labelled = languages.label_languages(docs, languages.learn(docs))
    assert labelled.columns == [*docs.columns, "lang_pred", "score", "lang_spans"] and labelled.count() == docs.count()
