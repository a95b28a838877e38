"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept. ``run`` writes every stage's result as Parquet and hands it on.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrapulse.llm import minhash, packing, pii, quality, toxicity
from terrapulse.llm.common import documents, stored

NEAR_PERCENT = 80  # of their shingles that near-duplicates share at least


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    figures = stored(quality.text_statistics(docs), "text-statistics")
    return quality.drop_poor(docs, quality.train(figures, quality.training_labels(spark, tables_dir)))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, toxicity.training_labels(spark, tables_dir)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return minhash.drop_near_duplicates(docs, NEAR_PERCENT)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.mask_spans(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack; one row per piece with its sequence and place there."""
    return packing.packed_tokens(docs)


STAGES = [
    ("quality", drop_poor_documents),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
