"""A training corpus from raw documents: from language to packed sequences.

Each stage takes (spark, docs, base_dir) and works on all that the stage before it kept; ``run`` writes
every stage's result as Parquet under the shared work folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import contamination, jobs, language, near_copies, packing, repeats
from tidewater.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without any letter, which have no language.

    Where no document has a ``lang`` to learn from, texts with letters stay, though their language is unknown.
    """
    found = language.identify_language(docs, docs, jobs.vocabulary("byte_bpe_multi_50k.tiktoken"))
    return found.where((F.col("lang_pred") != "und") | F.col("text").rlike(r"\p{L}")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    linked = near_copies.link_near_copies(docs)
    return linked.where("doc_id is null or doc_id = component_id").select(docs.columns).distinct()


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents that consist of them go."""
    cut = repeats.remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = contamination.find_contamination(docs, jobs.table(spark, base_dir, "benchmark"))
    return found.where("not contaminated").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into token sequences."""
    return packing.pack_documents(docs, jobs.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    path = new_work_dir(spark, "corpus")
    docs = jobs.table(spark, base_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
