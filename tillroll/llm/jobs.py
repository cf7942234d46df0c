"""Runnable jobs: each takes (spark, folder of tables) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language_id, language_model, mixing, near_duplicates, packing, quality_rules, sharding, toxicity, url_filter, vector_search
from tillroll.sources.tables import read_table


def fold_of(parts: int, key: str = "doc_id") -> Column:
    """Stable fold of a row: the CRC of its key's text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and the current policy's verdict."""
    ledger = quality_rules.rule_ledger(read_table(spark, base_dir, "documents"))
    base = quality_rules.rejects("base")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"),
        (~base & ~quality_rules.rejects(quality_rules.CURRENT_POLICY)).alias("kept"),
        "failed_rules",
        F.lit(quality_rules.CURRENT_POLICY).alias("policy"),
    )


def toxicity_lexicon(spark: SparkSession, base_dir: str) -> toxicity.Lexicon:
    """Lexicon learned from the labelled documents outside the held-out fold."""
    labels = read_table(spark, base_dir, "labels").where(fold_of(5) != 0)
    return toxicity.learn(read_table(spark, base_dir, "documents"), labels)


def run_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the rows is held out from learning."""
    score = toxicity.toxicity(F.col("text"), toxicity_lexicon(spark, base_dir))
    scored = read_table(spark, base_dir, "documents").select("doc_id", (fold_of(5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_byte_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, in random order."""
    placed = sharding.shard_by_bytes(read_table(spark, base_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document, and the shards and slots they go to."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    words = F.aggregate("taken", F.lit(0).cast("long"), lambda total, use: total + use["words"])
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", words.alias("taken"), F.col("taken").alias("placed"))


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token pieces in as few sequences of 4096 tokens as best fit finds."""
    docs = read_table(spark, base_dir, "documents")
    return packing.pack(packing.token_pieces(docs, tokenizer_path()))


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicates.near_duplicate_classes(read_table(spark, base_dir, "documents"))


def run_vector_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("x"))
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def run_url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's rule and verdict."""
    return url_filter.filter_urls(read_table(spark, base_dir, "pages"))


def run_language_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log probability; a seventh of the rows is held out from learning."""
    held_out = fold_of(7) == 2
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return language_model.score_texts(docs, docs.where(~F.col("held_out")))


def run_language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language; a fifth of the rows is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(fold_of(5) == 0, F.lit(False))
    judged = language_id.language(F.col("text"), language_id.learn_profiles(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), judged.alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"))
