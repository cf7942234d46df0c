"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept.  Its result is written as Parquet
and read again, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import jobs, mixing, near_duplicates, packing, quality_rules, toxicity
from tillroll.sources.tables import read_table, stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the current rule policy accepts."""
    return quality_rules.keep_good(docs)


def clean_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, by a lexicon learned from the labelled ones."""
    return toxicity.drop_toxic(docs, jobs.toxicity_lexicon(spark, sf_dir))


def unique(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source the words that its weight asks for."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token pieces of all documents in sequences of equal length."""
    return packing.pack(packing.token_pieces(docs, jobs.tokenizer_path()))


STAGES = [
    ("quality rules", quality),
    ("toxicity", clean_language),
    ("near duplicates", unique),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
