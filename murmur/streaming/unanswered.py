"""Requests without an answer in time, watched over the intake and the routing events as they arrive.

A request is received at its earliest delivery, and answered by its earliest event. Both are minima, so
neither the order of arrival nor repeated rows matter: the stream keeps them per request in its checkpointed
state and writes the requests that a micro-batch changed into a folder of that batch, which a replayed batch
replaces. Rows may come late without limit, so the state keeps every request; sessions built by
``murmur.session`` hold it in RocksDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.sources.tables import read_written

WAIT = dt.timedelta(minutes=10)
STANDING = "request_id long, received_at timestamp, answered_at timestamp"


def request_standing(requests: DataFrame, events: DataFrame) -> DataFrame:
    """(request_id, received_at, answered_at): earliest delivery and earliest event of each request, NULL where
    there is none. Works on tables and on streams."""
    no_time = F.lit(None).cast("timestamp")
    received = requests.select("request_id", F.col("received_at").cast("timestamp").alias("received_at"), no_time.alias("answered_at"))
    answered = events.select("request_id", no_time.alias("received_at"), F.col("event_time").cast("timestamp").alias("answered_at"))
    return _earliest(received.union(answered))


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("request_id").agg(F.min("received_at").alias("received_at"), F.min("answered_at").alias("answered_at"))


def unanswered(standing: DataFrame, wait: dt.timedelta = WAIT) -> DataFrame:
    """The received requests whose first answer is missing or came later than ``wait`` after receipt."""
    deadline = F.col("received_at") + F.lit(wait)
    return standing.where(F.col("received_at").isNotNull() & (F.col("answered_at").isNull() | (F.col("answered_at") > deadline)))


def watch_requests(spark: SparkSession, request_dir: str, event_dir: str, out_dir: str, checkpoint: str, request_glob: str | None = None,
                   event_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Run the watch over the files of both folders until all available data is processed."""

    def stream(path: str, schema: str, glob: str | None) -> DataFrame:
        options = {"pathGlobFilter": glob, "maxFilesPerTrigger": max_files_per_trigger}
        return spark.readStream.schema(schema).options(**{k: v for k, v in options.items() if v}).parquet(path)

    requests = stream(request_dir, "request_id long, received_at timestamp_ntz", request_glob)
    events = stream(event_dir, "request_id long, event_time timestamp_ntz", event_glob)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/standing/batch_id={batch_id}")

    query = (request_standing(requests, events).writeStream.outputMode("update").foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_unanswered(spark: SparkSession, out_dir: str, wait: dt.timedelta = WAIT) -> DataFrame:
    """The unanswered requests by all that the watch has seen so far."""
    return unanswered(_earliest(read_written(spark, f"{out_dir}/standing", STANDING)), wait)
