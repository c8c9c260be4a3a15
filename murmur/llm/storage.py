"""Intermediate tables in the session's shared checkpoint folder.

Writing a table and reading it back cuts the lineage: when an executor is lost, only the
current step is repeated, and steps that read a table twice don't compute it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.session import scratch_path
from murmur.sources.tables import table_path


TEXTS_PER_BATCH = 1000


def limit_batches(spark: SparkSession) -> None:
    """Let Python workers take at most `TEXTS_PER_BATCH` rows at a time from now on, since documents can be long."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
        spark.conf.set(setting, TEXTS_PER_BATCH)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder under the shared checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))
