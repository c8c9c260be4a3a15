"""Bias mitigation: find the labels that a text classifier serves badly and refit it with their rows oversampled.

The classifier is a multinomial naive Bayes over the distinct words of a text, kept as two tables: one row per
label, and one per word and label that occur together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.features import doc_key, terms_of
from murmur.operators.sampling import oversample
from murmur.sources.logs import write_step

SMOOTHING = 0.05
THRESHOLD = 0.8


def fit_words(rows: DataFrame, path: str, smoothing: float = SMOOTHING) -> None:
    """Fit on (text, label) rows, repeats counted, and save the classifier under ``path``."""
    docs = write_step(rows.groupBy(doc_key("text").alias("doc"), "label").agg(
        F.count("*").alias("copies"), F.any_value("text").alias("text")), "training-texts")
    counts = write_step(docs.select("label", "copies", F.explode(F.array_distinct(terms_of("text"))).alias("term")).groupBy(
        "term", "label").agg(F.sum("copies").alias("n")), "training-words")
    counts.select("term", "label", F.log1p(F.col("n") / smoothing).alias("gain")).write.mode("overwrite").parquet(f"{path}/words")
    terms = counts.agg(F.count_distinct("term")).scalar()
    words = F.coalesce("words", F.lit(0))
    docs.groupBy("label").agg(F.sum("copies").alias("n")).join(counts.groupBy("label").agg(F.sum("n").alias("words")), "label", "left").select(
        "label", F.log("n").alias("prior"), F.log(F.lit(smoothing) / (words + smoothing * F.greatest(terms, F.lit(1)))).alias("unseen")).coalesce(
        1).write.mode("overwrite").parquet(f"{path}/labels")


def predict_words(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with the label `predicted` from their column `text` by the classifier saved under ``path``. Words never
    seen in training don't count; of equally likely labels the first is taken."""
    words, labels = (rows.sparkSession.read.parquet(f"{path}/{name}") for name in ("words", "labels"))
    keyed = rows.withColumn("_doc", doc_key("text"))
    docs = keyed.groupBy("_doc").agg(F.any_value("text").alias("text"))
    gains = docs.select("_doc", F.explode(F.array_distinct(terms_of("text"))).alias("term")).join(
        words.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("label", "gain"))).alias("gains")), "term")
    known = gains.groupBy("_doc").agg(F.count("*").alias("known"))
    sums = gains.select("_doc", F.explode("gains").alias("label", "gain")).groupBy("_doc", "label").agg(F.sum("gain").alias("gain"))
    score = F.col("prior") + F.coalesce("known", F.lit(0)) * F.col("unseen") + F.coalesce("gain", F.lit(0.0))
    each = docs.select("_doc").join(known, "_doc", "left").join(F.broadcast(labels)).join(sums, ["_doc", "label"], "left")  # labels: one row per class
    best = each.groupBy("_doc").agg(F.min(F.struct((-F.round(score, 9)).alias("order"), "label"))["label"].alias("predicted"))
    return keyed.join(best, "_doc", "left").drop("_doc")


def _accuracy(rows: DataFrame, path: str, name: str) -> DataFrame:
    right: Column = F.coalesce(F.col("label") == F.col("predicted"), F.lit(False)).cast("double")
    return predict_words(rows, path).groupBy("label").agg(F.count("*").alias("n"), F.avg(right).alias(name))


def mitigate_bias(train: DataFrame, audit: DataFrame, new: DataFrame, out: str, threshold: float = THRESHOLD) -> DataFrame:
    """(label, n, weak, accuracy_before, accuracy_after) for each label of ``new``.

    All tables hold (text, label). A label is weak if the classifier fitted on ``train`` gets less than ``threshold`` of
    its rows of ``audit`` right. The second classifier is fitted with the weak labels' rows repeated up to the size of
    the largest label. Both are saved, under ``out``/before and ``out``/after."""
    fit_words(train, f"{out}/before")
    found = _accuracy(audit, f"{out}/before", "accuracy").where(F.col("accuracy") < threshold)
    weak = [r.label for r in found.select("label").collect()]  # at most one row per class
    fit_words(oversample(train, "label", only=weak), f"{out}/after")
    before, after = _accuracy(new, f"{out}/before", "accuracy_before"), _accuracy(new, f"{out}/after", "accuracy_after")
    return before.join(after.drop("n"), "label").select(
        "label", "n", F.col("label").isin(weak).alias("weak"), "accuracy_before", "accuracy_after")


def write_report(report: DataFrame, out: str, threshold: float = THRESHOLD) -> DataFrame:
    """Write the report with the technique and its parameters, and read it back."""
    spark: SparkSession = report.sparkSession
    report.withColumns({"technique": F.lit("oversampling of weak labels"), "threshold": F.lit(threshold), "smoothing": F.lit(SMOOTHING)}).coalesce(
        1).write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")
