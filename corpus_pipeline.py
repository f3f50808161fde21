"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the session, the documents its predecessor left and the dataset folder, and
returns a DataFrame. ``run`` writes what each stage returns as Parquet to the shared
checkpoint folder and gives it to the next, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import personal_data, piece_encoding, quality_rules, simhash, source_mix
from tessera.llm.shared import keep
from tessera.sources.tables import read_dataset_table


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from the dataset's labels."""
    return quality_rules.drop_poor_documents(docs, read_dataset_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out or repeated so that sources meet their target weights."""
    return source_mix.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``ids`` and ``borders`` of every document."""
    encoded = piece_encoding.encode_texts(docs.select("doc_id", "source", "text"), piece_encoding.read_model())
    return encoded.drop("text")


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_copies),
    ("personal data", redact),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the dataset's documents."""
    docs = read_dataset_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
