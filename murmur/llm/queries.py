"""Corpus operators applied to the tables of a corpus folder.

Every function takes (spark, root), where `root` holds `<table>.parquet`, reads the whole
table and returns one row per document, page, piece or conversation.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.decontamination import mark_contamination, words
from murmur.llm.language_model import score_texts
from murmur.llm.near_duplicates import near_duplicates
from murmur.llm.packing import pack_documents
from murmur.llm.page_text import extract_text
from murmur.llm.quality_rules import apply_quality_rules
from murmur.llm.repeated_passages import remove_repeated_passages
from murmur.llm.site_quality import classify_quality
from murmur.llm.source_divergence import audit_sources
from murmur.llm.source_mixing import mix_sources
from murmur.llm.storage import read
from murmur.llm.training_order import write_training_order


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in a window of benchmark words, and of which items."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read(spark, root, "benchmark"))
    hit = F.aggregate("benchmark_runs", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return marked.select(
        "doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"), hit.alias("n_hit"),
        F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_items", ","), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document, cut and packed into training sequences of 1024 tokens."""
    return pack_documents(read(spark, root, "documents"), end_id=2)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return remove_repeated_passages(read(spark, root, "documents").select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document, at a similarity of 0.85."""
    return near_duplicates(read(spark, root, "documents"), percent=85)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and the verdict of line-first cleaning for every document."""
    judged = apply_quality_rules(read(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (F.col("kept") & ~F.col("base_failed")).alias("kept"), "n_lost_words")


def site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality and toxicity of every document, from its text and from its source and language."""
    return classify_quality(read(spark, root, "documents"), read(spark, root, "labels"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read(spark, root, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a model learnt from four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(read(spark, root, "documents"), held_out)


def training_order(spark: SparkSession, root: str) -> DataFrame:
    """The place of every token sequence in a shuffled training order, written as binary shards."""
    return write_training_order(read(spark, root, "documents"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each one apart."""
    return audit_sources(read(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix takes that is half as long again as all documents. Sources
    weigh 5, 2 and 1 in turn, by name."""
    return mix_sources(read(spark, root, "documents"), lambda sources: {name: (5, 2, 1)[i % 3] for i, name in enumerate(sources)}, Fraction(3, 2))
