"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, root) and returns the documents it keeps, with the columns of
`docs`; the last returns the packed pieces. Each stage is written as Parquet before the next
one reads it, so a lost executor repeats a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.decontamination import remove_contamination
from murmur.llm.near_duplicates import drop_near_duplicates
from murmur.llm.packing import pack_documents
from murmur.llm.quality_rules import apply_quality_rules
from murmur.llm.repeated_passages import remove_repeated_passages
from murmur.llm.storage import limit_batches, read, stage


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """`changed` with the columns of `docs`, its length column following the text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def apply_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failing lines from the others."""
    limit_batches(spark)
    judged = apply_quality_rules(docs.withColumn("__columns", F.struct(*docs.columns)).select("text", "__columns"))
    kept = judged.where("kept").select("__columns.*", F.col("clean_text").alias("__text"))
    return _with_text(docs, kept.withColumn("text", F.col("__text")))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    limit_batches(spark)
    return drop_near_duplicates(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages that an earlier document holds, and documents of which nothing remains."""
    limit_batches(spark)
    cleaned = remove_repeated_passages(docs.withColumn("__columns", F.struct(*docs.columns)).select("doc_id", "text", "__columns"))
    left = cleaned.where("removed_words = 0 or trim(text) != ''").select("__columns.*", F.col("text").alias("__text"))
    return _with_text(docs, left.withColumn("text", F.col("__text")))


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove the words that stand in benchmark windows."""
    return _with_text(docs, remove_contamination(docs, read(spark, root, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences."""
    limit_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_rules),
    ("near duplicates", drop_copies),
    ("repeated passages", drop_repeats),
    ("benchmark passages", drop_benchmark),
    ("packed sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root`."""
    docs = read(spark, root, "documents")
    for i, (_, step) in enumerate(STAGES):
        docs = stage(step(spark, docs, root), f"corpus-{i}")
    return docs
