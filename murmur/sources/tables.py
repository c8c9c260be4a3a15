"""Reading the input tables.

All tables are Parquet folders or files named ``<root>/<name>.parquet``. Reads are lazy;
column pruning and filter pushdown reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COMPLAINTS = "complaints_raw"
LEXICON = "lexicon_words"
AGENTS = "agents"
INTAKE_REQUESTS = "intake_requests"
INTAKE_EVENTS = "intake_events"
REQUEST_EMBEDDINGS = "request_embeddings"
REFERENCE_EMBEDDINGS = "reference_embeddings"
PREDICTION_LOG = "prediction_log"
DRIFT_LOG = "drift_log"
HOLDOUT_SCORES = "holdout_scores"
GLOSSARY = "glossary"
ROUTING_EVENTS = "routing_events"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Where a stream finds one input table, be it a file or a folder of files. It is a pattern, since
    Spark streams from folders and patterns, but not from the path of a single file."""
    return f"{root.rstrip('/')}/{name}[.]parquet"


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows written under ``path`` so far: none if the folder doesn't exist yet. Any other
    failure to read is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when a scan yields fewer splits than
    that (a table stored as one large row group is read by a single task). Large inputs
    already have enough splits and are returned untouched, so no shuffle is added."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Tables whose rows carry long texts and feed CPU-heavy text operators.
TEXT_TABLES = {COMPLAINTS, INTAKE_REQUESTS}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one input table; text tables are spread over the cores when stored in
    fewer splits than that."""
    df = spark.read.parquet(table_path(root, name))
    return spread(df) if name in TEXT_TABLES else df
