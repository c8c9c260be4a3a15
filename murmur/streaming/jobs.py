"""Streaming jobs over the input tables: each streams one table file of the data folder
to completion (available-now trigger) with a fresh checkpoint, and returns the final
result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from murmur.operators import masking as m
from murmur.plans.intake import log_trained_classifier
from murmur.session import scratch_path
from murmur.sources.tables import (
    DRIFT_LOG,
    INTAKE_EVENTS,
    LEXICON,
    PREDICTION_LOG,
    REFERENCE_EMBEDDINGS,
    REQUEST_EMBEDDINGS,
    INTAKE_REQUESTS,
    ROUTING_EVENTS,
    read_table,
    stream_path,
)
from murmur.streaming import outcomes, routing, unanswered


def outcome_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly outcome counts from the event log read as a stream."""
    out = out_dir or scratch_path(spark, "outcome-counts")
    outcomes.outcome_counts_stream(spark, stream_path(data_dir, INTAKE_EVENTS), out, f"{out}/_checkpoint")
    return outcomes.read_outcome_counts(spark, out)


def retrain_signal_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The retraining signal kept up to date from the drift log read as a stream."""
    out = out_dir or scratch_path(spark, "retrain-signal")
    outcomes.retrain_signal_stream(spark, stream_path(data_dir, DRIFT_LOG), out, f"{out}/_checkpoint")
    return outcomes.read_retrain_signal(spark, out)


def route_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests routed as they arrive; logs are appended per micro-batch."""
    out = out_dir or scratch_path(spark, "route-stream")
    routing.route_stream(
        spark, stream_path(data_dir, INTAKE_REQUESTS), out, f"{out}/_checkpoint",
        read_table(spark, data_dir, REQUEST_EMBEDDINGS),
        read_table(spark, data_dir, REFERENCE_EMBEDDINGS),
        m.load_lexicon(read_table(spark, data_dir, LEXICON)),
        read_table(spark, data_dir, PREDICTION_LOG),
        read_table(spark, data_dir, DRIFT_LOG),
        classify=log_trained_classifier(spark, data_dir),
    )
    return routing.read_routed(spark, out)


def unanswered_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None, wait: dt.timedelta = unanswered.WAIT) -> DataFrame:
    """Requests that got no outcome within ``wait`` of their receipt, from both logs read as streams."""
    out = out_dir or scratch_path(spark, "unanswered-requests")
    unanswered.watch_requests(spark, stream_path(data_dir, INTAKE_REQUESTS), stream_path(data_dir, ROUTING_EVENTS), out, f"{out}/_checkpoint")
    return unanswered.read_unanswered(spark, out, wait)


UNANSWERED_SQL = """
WITH r AS (SELECT request_id, min(received_at) AS received_at FROM intake_requests GROUP BY ALL),
a AS (SELECT request_id, min(event_time) AS answered_at FROM routing_events GROUP BY ALL)
SELECT request_id, received_at, answered_at FROM r LEFT JOIN a USING (request_id)
WHERE answered_at IS NULL OR answered_at > received_at + INTERVAL 10 MINUTE
"""

# The batch definition of the hourly counts, for checking the stream.
OUTCOME_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM intake_events),
m AS (SELECT e.*, max(event_time) OVER (ORDER BY logged_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen FROM e)
SELECT date_trunc('hour', event_time) AS window_start, event_type, sum(count)::BIGINT AS n FROM m
WHERE seen IS NULL OR event_time >= seen - INTERVAL 2 HOUR
GROUP BY ALL
"""
