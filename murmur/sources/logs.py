"""Append-only logs: entity-id assignment, prediction and drift logs, embedding store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.operators.ordering import global_positions
from murmur.session import scratch_path
from murmur.sources.tables import read_written

ENTITY_ID_BASE = 9641755

PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("abuse_free_complaints", T.StringType()),
    T.StructField("abuse_free_complaint_hindi", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("department", T.StringType()),
])

DRIFT_LOG_SCHEMA = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("abuse_free_complaint_hindi", T.StringType()),
    T.StructField("max_cosine_similarity", T.DoubleType()),
    T.StructField("product", T.StringType()),
    T.StructField("department", T.StringType()),
])

REGISTRY_SCHEMA = "target string, path string, promoted_at timestamp"


def next_entity_base(log: DataFrame, base: int = ENTITY_ID_BASE) -> int:
    """The largest entity id already in the log, or ``base`` for an empty log."""
    top = log.agg(F.max("entity_id")).first()[0]
    return int(top) if top is not None else base


def assign_entity_ids(batch: DataFrame, log: DataFrame, key: str = "request_id", base: int = ENTITY_ID_BASE) -> DataFrame:
    """Contiguous ids m+1, m+2, ... for the batch in ``key`` order (the key is unique),
    m being the log's largest id. Positions come from a bucketed running count, so no
    single task sees the whole batch."""
    m = next_entity_base(log, base)
    ranked = global_positions(batch, key, "_pos")
    return ranked.withColumn("entity_id", (F.lit(m) + F.col("_pos")).cast("bigint")).drop("_pos")


def prediction_rows(batch: DataFrame, text_col: str = "processed_text", language_col: str = "language") -> DataFrame:
    """Prediction-log rows: the text goes in its language's column, the other is NULL."""
    lang = F.col(language_col)
    return batch.select(
        F.col("entity_id").cast("bigint"),
        F.when(lang == "EN", F.col(text_col)).alias("abuse_free_complaints"),
        F.when(lang == "HI", F.col(text_col)).alias("abuse_free_complaint_hindi"),
        F.col("product"),
        F.col("department"),
    )


def write_step(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a fresh folder under the shared checkpoint folder and read it back, so
    that it is computed once and a lost executor repeats only the current step."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def promote_model(spark: SparkSession, registry: str, target: str, path: str, at) -> None:
    """Make the model saved under ``path`` the one that serves ``target``, by one new row in the registry."""
    spark.createDataFrame([(target, path, at)], REGISTRY_SCHEMA).coalesce(1).write.mode("append").parquet(registry)


def serving_model(spark: SparkSession, registry: str, target: str) -> str | None:
    """Where the model promoted last for ``target`` is saved."""
    rows = read_written(spark, registry, REGISTRY_SCHEMA).where(F.col("target") == target)
    return rows.agg(F.max(F.struct("promoted_at", "path"))["path"]).first()[0]


def write_embeddings(vectors: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store vectors partitioned by language (one folder per language)."""
    vectors.write.mode(mode).partitionBy("language").parquet(path)


def read_embeddings(spark: SparkSession, path: str, language: str | None = None) -> DataFrame:
    """Load all stored vectors, or one language's (partition pruning reads one folder)."""
    df = spark.read.parquet(path)
    if language is not None:
        df = df.where(F.col("language") == language)
    return df.select("ref_id", "language", "embedding")
