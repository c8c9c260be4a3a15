"""Hourly intake-outcome counts and the retraining signal, in batch and as streams.

Outcome events arrive in logged_at order. An event counts once per event_id, unless its
event_time is more than ``lateness`` earlier than the largest event_time among events
logged before it. The stream applies exactly this rule per micro-batch: a bucketed running
maximum inside the batch, started from the maximum of all earlier batches (kept in a small
per-batch state table), so the stream's final counts equal the batch definition. Each
micro-batch writes only its own output folder, so a batch replayed after a restart
replaces its earlier attempt and nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.operators.drift import RETRAIN_MIN_RECORDS
from murmur.operators.ordering import running_max_before
from murmur.sources.tables import read_written

LATENESS = dt.timedelta(hours=2)
WINDOW = "1 hour"

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("count", T.LongType()),
])


def counted_events(events: DataFrame, prior_max=None, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """Distinct events that are not too late, given the largest event_time seen before
    these events (``prior_max``, a Python datetime or None)."""
    distinct = events.dropDuplicates(["event_id"])
    marked = running_max_before(distinct, "logged_at", "event_time", "_seen")
    seen = F.col("_seen")
    if prior_max is not None:
        seen = F.greatest(seen, F.lit(prior_max).cast(distinct.schema["event_time"].dataType))
    limit = seen - F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")
    return marked.where(seen.isNull() | (F.col("event_time") >= limit)).drop("_seen")


def hourly_counts(counted: DataFrame) -> DataFrame:
    """(window_start, event_type, n): hourly windows [hh:00, hh+1:00) on event_time."""
    start = F.date_trunc("hour", F.col("event_time")).cast("timestamp")
    return counted.groupBy(start.alias("window_start"), "event_type").agg(F.sum("count").alias("n"))


def outcome_counts_batch(events: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """The batch definition over a whole event table."""
    return hourly_counts(counted_events(events, None, lateness))


def _batch_max(spark: SparkSession, state_dir: str, batch_id: int):
    """Largest event_time over all batches before ``batch_id`` (None when there are none)."""
    kind = EVENT_SCHEMA["event_time"].dataType.simpleString()
    state = read_written(spark, state_dir, f"max_event_time {kind}, batch_id long")
    row = state.where(F.col("batch_id") < batch_id).agg(F.max("max_event_time")).first()
    return row[0] if row else None


def outcome_counts_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          glob: str | None = None, max_files_per_trigger: int | None = None,
                          lateness: dt.timedelta = LATENESS) -> None:
    """Run the stream over the files of ``source_dir`` until all available data is
    processed. Partial counts land in ``out_dir``/counts/batch_id=N."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    deduped = (stream.withColumn("_logged", F.col("logged_at").cast("timestamp"))
               .withWatermark("_logged", "1 hour").dropDuplicatesWithinWatermark(["event_id"]))
    state_dir = f"{out_dir}/state"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        prior = _batch_max(spark, state_dir, batch_id)
        rows = batch.drop("_logged").persist()
        counted = counted_events(rows, prior, lateness)
        hourly_counts(counted).write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")
        top = rows.agg(F.max("event_time")).first()[0]
        latest = max([x for x in (prior, top) if x is not None], default=None)
        spark.createDataFrame([(latest,)], T.StructType([T.StructField("max_event_time", EVENT_SCHEMA["event_time"].dataType)])) \
            .write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}")
        rows.unpersist()

    query = deduped.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_outcome_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final counts: the sum of every batch's partial counts."""
    parts = spark.read.parquet(f"{out_dir}/counts")
    return parts.groupBy("window_start", "event_type").agg(F.sum("n").cast("bigint").alias("n"))


DRIFT_LOG_SCHEMA = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("abuse_free_complaint_hindi", T.StringType()),
    T.StructField("max_cosine_similarity", T.DoubleType()),
    T.StructField("product", T.StringType()),
    T.StructField("department", T.StringType()),
])


def retrain_signal_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          glob: str | None = None, max_files_per_trigger: int | None = None,
                          min_records: int = RETRAIN_MIN_RECORDS) -> None:
    """Keep the drift-record count in streaming state (checkpointed) and rewrite the
    one-row signal after every micro-batch."""
    reader = spark.readStream.schema(DRIFT_LOG_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = reader.parquet(source_dir).groupBy().agg(F.count("*").alias("n_drift_records"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("n_drift_records").cast("bigint"), (F.col("n_drift_records") >= min_records).alias("retrain")
        ).write.mode("overwrite").parquet(f"{out_dir}/signal")

    query = (counts.writeStream.outputMode("complete").foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_retrain_signal(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/signal")
