"""Jobs over a folder of tables: documents, labels and benchmark, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (archives, contamination, divergence, language, licenses, middles, near_copies, packing, quality,
                           repeats, sharding, toxicity)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from training."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text").withColumn("held_out", _fold(5) == 0)
    labels = table(spark, base_dir, "labels").where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    scored = toxicity.score_toxicity(docs, docs.where("not held_out").join(labels, "doc_id"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and signatures of every document."""
    return licenses.scan_licenses(table(spark, base_dir, "documents"))


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with four fifths of their five-word shingles in common."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return near_copies.link_near_copies(docs).select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token sequences of at most 1024 tokens."""
    return packing.pack_documents(table(spark, base_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards by their id."""
    return sharding.shard_documents(table(spark, base_dir, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold(4) == 2)
    found = language.identify_language(docs.drop("lang"), docs.where("not held_out"), vocabulary("byte_bpe_multi_50k.tiktoken"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality rules for every document, with a digest of the text that is left without boilerplate."""
    judged = quality.quality_rules(table(spark, base_dir, "documents"))
    return judged.withColumn("clean_sha256", F.sha2("clean_text", 256)).drop("clean_text")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 13 words and more taken out of all documents but the first that holds them."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def source_vocabularies(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language are from each other in their words, and by which words."""
    return divergence.source_divergence(table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written as web archives and read back, without their payloads."""
    written = archives.write_archives(table(spark, base_dir, "pages"))
    return archives.read_archives(written, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def middle_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents rearranged for filling in the middle, with digests of the new and the restored text."""
    found = middles.fill_in_middle(table(spark, base_dir, "documents").select("doc_id", "text"))
    restored = middles.restore(F.col("text"), F.col("form"))
    return found.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("text", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
