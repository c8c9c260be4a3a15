"""Classifiers: relational multinomial naive Bayes on TF-IDF terms, and Spark ML
pipelines of one-vs-rest boosted trees that carry their vocabulary and label encoder in one
saved artifact."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators import boosted_trees
from murmur.operators.features import distinct_docs, doc_key, fit_idf, tfidf_stages, weigh_terms

NB_SMOOTHING = 0.8


# ---- naive Bayes ------------------------------------------------------------------------

MAX_CLASSES = 10_000
# Parameter tables up to this many (class, term) rows are broadcast to the scoring join.
MAX_BROADCAST_PARAMS = 2_000_000


def class_list(labels: DataFrame, label_col: str) -> list[str]:
    """Sorted distinct class names: a bounded list (a classifier has few classes)."""
    rows = labels.select(label_col).where(F.col(label_col).isNotNull()).distinct().limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes in {label_col}")
    return sorted(r[0] for r in rows)


def train_naive_bayes(weights: DataFrame, labels: DataFrame, vocab: DataFrame, label_col: str = "label",
                      id_cols: list[str] | None = None, smoothing: float = NB_SMOOTHING) -> DataFrame:
    """Fitted parameters, one row per (label, vocabulary term), from row-keyed inputs.

    ``weights`` holds (ids..., term, weight) of the training rows and ``labels`` holds
    (ids..., label) with one row per training row (the ids are unique). log_prior is the
    label's row share; log_prob smooths the label's term-weight sums.
    """
    ids = id_cols or ["_row"]
    lab = labels.select(*ids, F.col(label_col).alias("label"))
    per_term = weights.join(lab, ids).groupBy("label", "term").agg(F.sum("weight").alias("_tw"))
    prior = lab.groupBy("label").agg(F.count("*").alias("_n"))
    return _naive_bayes_params(per_term, prior, vocab, smoothing)


def train_naive_bayes_texts(rows: DataFrame, text_col: str, label_col: str, idf: DataFrame,
                            smoothing: float = NB_SMOOTHING) -> DataFrame:
    """Naive Bayes parameters straight from (text, label) rows, repeats counted.

    Each row's weights are summed by label and term where the row is, so no row identifier
    is needed and only the sums are shuffled.
    """
    data = rows.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    data = data.select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    per_term = weigh_terms(data, idf, "text", ["label"]).groupBy("label", "term").agg(F.sum("weight").alias("_tw"))
    labels = data.groupBy("label").agg(F.count("*").alias("_n"))
    return _naive_bayes_params(per_term, labels, idf, smoothing)


def _naive_bayes_params(per_term: DataFrame, prior: DataFrame, vocab: DataFrame, smoothing: float) -> DataFrame:
    classes = class_list(prior, "label")
    total = prior.agg(F.sum("_n")).scalar()
    per_label = per_term.groupBy("label").agg(F.sum("_tw").alias("_lw"))
    v = vocab.select("term").distinct()
    n_vocab = v.agg(F.count("*")).scalar()
    grid = v.select("term", F.explode(F.array(*[F.lit(c) for c in classes])).alias("label"))
    out = (
        grid.join(F.broadcast(prior), "label")
        .join(per_term, ["label", "term"], "left")
        .join(F.broadcast(per_label), "label", "left")
    )
    log_prior = F.log(F.col("_n") / total)
    log_prob = F.log(
        (F.coalesce("_tw", F.lit(0.0)) + F.lit(smoothing))
        / (F.coalesce("_lw", F.lit(0.0)) + F.lit(smoothing) * n_vocab)
    )
    return out.select("label", "term", log_prior.alias("log_prior"), log_prob.alias("log_prob"))


def naive_bayes_doc_scores(texts: DataFrame, params: DataFrame, idf: DataFrame, text_col: str) -> DataFrame:
    """(doc, scores, predicted_label) for every distinct non-NULL text, keyed by the text's
    hash key (see ``doc_key``), so callers join predictions back without row ids."""
    prior_rows = params.select("label", "log_prior").distinct().collect()
    classes = sorted(r.label for r in prior_rows)
    priors = dict((r.label, r.log_prior) for r in prior_rows)
    docs = distinct_docs(texts, text_col)
    w = weigh_terms(docs, idf, "_text", ["doc"])
    p = params.select("label", "term", "log_prob")
    if len(classes) * idf.count() <= MAX_BROADCAST_PARAMS:
        p = F.broadcast(p)
    evidence = (
        w.join(p, "term")
        .groupBy("doc", "label").agg(F.sum(F.col("weight") * F.col("log_prob")).alias("_e"))
        .groupBy("doc").agg(F.map_from_entries(F.collect_list(F.struct("label", "_e"))).alias("_ev"))
    )
    per_doc = docs.select("doc").join(evidence, "doc", "left")
    scores = F.array(*[
        F.lit(priors[c]) + F.coalesce(F.try_element_at(F.col("_ev"), F.lit(c)), F.lit(0.0)) for c in classes
    ])
    labels = F.array(*[F.lit(c) for c in classes])
    return per_doc.select("doc", scores.alias("scores")).withColumn(
        "predicted_label", F.element_at(labels, F.array_position("scores", F.array_max("scores")).cast("int"))
    )


def _score_rows(texts: DataFrame, params: DataFrame, priors: dict[str, float], idf: DataFrame, text_col: str, ids: list[str]) -> DataFrame:
    classes, stages = sorted(priors), tfidf_stages(idf, "_text")
    column, place = ({name: i for i, name in enumerate(names)} for names in (classes, stages[1].vocabulary))
    weights = np.zeros((len(place), len(classes)))
    for r in params.select("label", "term", "log_prob").toLocalIterator():
        weights[place[r.term], column[r.label]] = r.log_prob
    shared = texts.sparkSession.sparkContext.broadcast((weights, np.array([priors[c] for c in classes])))

    @F.pandas_udf("array<double>")
    def score(indices: pd.Series, values: pd.Series) -> pd.Series:
        weights, prior = shared.value
        return pd.Series([prior + v @ weights[i] for i, v in zip(indices, values)], dtype=object)

    rows = texts.where(F.col(text_col).isNotNull()).select(*ids, F.col(text_col).alias("_text"))
    vector = F.unwrap_udt(F.col("features"))
    scored = PipelineModel(stages=stages).transform(rows).select(*ids, score(vector["indices"], vector["values"]).alias("scores"))
    labels = F.array(*[F.lit(c) for c in classes])
    return scored.withColumn("predicted_label", F.element_at(labels, F.array_position("scores", F.array_max("scores")).cast("int")))


def naive_bayes_scores(texts: DataFrame, params: DataFrame, idf: DataFrame, text_col: str = "complaint",
                       id_cols: list[str] | None = None) -> DataFrame:
    """Class scores (log prior + sum of weight x log_prob) per row, in sorted label order,
    with the decoded label (first label wins a tie).

    With at most MAX_BROADCAST_PARAMS parameters (classes x vocabulary), every row is scored
    where it is, as the product of its TF-IDF vector with the parameters. With more, each
    distinct text's weights are joined to the parameter table and summed per (text, class), and
    rows are joined back by text key. A text with no vocabulary term scores its priors.
    """
    ids = id_cols or ["complaint_id"]
    priors = {r.label: r.log_prior for r in params.select("label", "log_prior").distinct().collect()}
    if priors and len(priors) * idf.count() <= MAX_BROADCAST_PARAMS:
        return _score_rows(texts, params, priors, idf, text_col, ids)
    per_doc = naive_bayes_doc_scores(texts, params, idf, text_col)
    keyed = texts.where(F.col(text_col).isNotNull()).select(*ids, doc_key(text_col).alias("doc"))
    return keyed.join(per_doc, "doc").select(*ids, "scores", "predicted_label")


# ---- Spark ML pipelines ---------------------------------------------------------------

def _fit_label_encoder(train: DataFrame, label_col: str):
    """Label -> index in sorted order; kept out of the inference pipeline so unseen
    labels of scored rows never drop or break a row."""
    return StringIndexer(inputCol=label_col, outputCol="label_idx", stringOrderType="alphabetAsc",
                         handleInvalid="error").fit(train)


def fit_boosted_trees(train: DataFrame, text_col: str = "complaint", label_col: str = "label",
                      vocab_size: int = 5000) -> PipelineModel:
    """TF-IDF features into one-vs-rest gradient-boosted trees. The saved pipeline ends with the label decoder."""
    train = train.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    labels = _fit_label_encoder(train, label_col)
    feats = PipelineModel(stages=tfidf_stages(fit_idf(train, text_col, vocab_size), text_col))
    trees = boosted_trees.fit(feats.transform(labels.transform(train)), len(labels.labels))
    decode = IndexToString(inputCol="_pred_idx", outputCol="predicted_label", labels=labels.labels)
    return PipelineModel(stages=[*feats.stages, trees, decode])


def save_model(model: PipelineModel, path: str, meta: dict | None = None) -> None:
    """Save the whole pipeline (featuriser, classifier, label encoder) as one artifact."""
    model.write().overwrite().save(path)
    if meta is not None:
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/_meta")


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
