"""Streaming intake: route requests as they arrive and append to the logs.

Of a request's deliveries in one micro-batch the earliest received counts, and requests that
an earlier batch routed are left out; their ids, and nothing else, are read back from that
batch's output. No watermark is used, since first deliveries can be days late. Each micro-batch
is routed with the batch router and writes its routed rows and log rows into folders of
its own batch id; the entity-id base of a batch comes only from the initial logs and the
rows of earlier batches, so a replayed batch reproduces the same ids and replaces its
earlier attempt. No row is lost, repeated, or given an id twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.operators import intake as it
from murmur.operators.ordering import global_positions
from murmur.sources import logs
from murmur.sources.tables import read_written

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])


def _earlier_max(spark: SparkSession, path: str, batch_id: int, initial: DataFrame) -> int:
    base = logs.next_entity_base(initial)
    earlier = read_written(spark, path, "entity_id long, batch_id long").where(F.col("batch_id") < batch_id)
    top = earlier.agg(F.max("entity_id")).first()[0]
    return max(base, int(top)) if top is not None else base


def _with_ids(batch_rows: DataFrame, base: int) -> DataFrame:
    ranked = global_positions(batch_rows.select("request_id"), "request_id", "_pos")
    return batch_rows.join(ranked, "request_id").withColumn("entity_id", (F.lit(base) + F.col("_pos")).cast("bigint"))


def route_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                 request_vectors: DataFrame, references: DataFrame, lexicon: DataFrame,
                 prediction_log: DataFrame, drift_log: DataFrame, classify: it.Classifier | None = None,
                 glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Run the routing stream over ``source_dir`` until all available files are done."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(source_dir)
    vectors = request_vectors.persist()
    refs = references.persist()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = read_written(spark, f"{out_dir}/routed", "request_id long, batch_id long").where(F.col("batch_id") < batch_id)
        # Read back in the caller's session: queries on the batch itself run without adaptive execution.
        arrived = f"{out_dir}/arrived/batch_id={batch_id}"
        batch.join(earlier, "request_id", "left_anti").write.mode("overwrite").parquet(arrived)
        rows = spark.read.schema(REQUEST_SCHEMA).parquet(arrived)
        own = vectors.join(rows.select("request_id"), "request_id", "left_semi")
        routed = it.route(rows, own, refs, lexicon, classify).persist()
        routed.select(*it.ROUTED_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/routed/batch_id={batch_id}")
        accepted = routed.where(F.col("status") == "accepted")
        pbase = _earlier_max(spark, f"{out_dir}/prediction_log", batch_id, prediction_log)
        logs.prediction_rows(_with_ids(accepted, pbase)).write.mode("overwrite").parquet(
            f"{out_dir}/prediction_log/batch_id={batch_id}")
        drifted = it.drifted_hindi(routed, lexicon)
        dbase = _earlier_max(spark, f"{out_dir}/drift_log", batch_id, drift_log)
        _with_ids(drifted, dbase).select(
            "entity_id", "abuse_free_complaint_hindi", "max_cosine_similarity",
            F.lit(None).cast("string").alias("product"), F.lit(None).cast("string").alias("department"),
        ).write.mode("overwrite").parquet(f"{out_dir}/drift_log/batch_id={batch_id}")
        routed.unpersist()

    query = (requests.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    vectors.unpersist()
    refs.unpersist()


def read_routed(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/routed").select(*it.ROUTED_COLUMNS)
