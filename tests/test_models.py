"""Classifier checks on a small learnable table built in the test (texts are made up):
naive Bayes parameters against a direct computation, models beat the majority class,
and a saved model predicts the same after reloading."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from murmur.operators import features as fe
from murmur.operators import models as mo
from murmur.operators import softmax
from murmur.plans import training
from murmur.sources import logs

TOPICS = {
    "mortgage": ["escrow", "foreclosure", "refinance", "appraisal", "lien"],
    "student loan": ["tuition", "servicer", "forbearance", "campus", "semester"],
    "credit card": ["interest", "statement", "limit", "merchant", "cardholder"],
}
FILLER = ["the", "my", "bank", "called", "about", "account", "again", "and", "was", "told"]


def _texts(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = list(TOPICS)[i % 3] if i % 5 else "mortgage"
        words = rnd.sample(FILLER, 6) + rnd.sample(TOPICS[label], 2)
        rnd.shuffle(words)
        rows.append((i, " ".join(words), label))
    return rows


def test_naive_bayes_parameters_match_direct_computation(spark):
    rows = _texts(60, 1)
    df = spark.createDataFrame(rows, "_row long, complaint string, label string")
    idf = fe.fit_idf(df, "complaint", 5000)
    weights = fe.tfidf(df, df, "complaint", ["_row"])
    params = {(r.label, r.term): (r.log_prior, r.log_prob)
              for r in mo.train_naive_bayes(weights, df.select("_row", "label"), idf, "label", ["_row"]).collect()}
    w = {}
    for r in weights.collect():
        w.setdefault(r._row, {})[r.term] = r.weight
    vocab = sorted({t for d in w.values() for t in d} | {r.term for r in idf.collect()})
    labels = {i: lab for i, _, lab in rows}
    for label in TOPICS:
        members = [i for i in labels if labels[i] == label]
        total = sum(sum(w.get(i, {}).values()) for i in members)
        for term in vocab[:25]:
            tw = sum(w.get(i, {}).get(term, 0.0) for i in members)
            expect = math.log((tw + 0.8) / (total + 0.8 * len(vocab)))
            assert abs(params[(label, term)][1] - expect) < 1e-9
            assert abs(params[(label, term)][0] - math.log(len(members) / len(rows))) < 1e-12


def test_vectors_hold_the_tfidf_weights(spark):
    rows = spark.createDataFrame([*_texts(40, 5), (900, "Été été LOAN x loan_2", "a"), (901, "", "a")], "complaint_id long, complaint string, label string")
    idf = fe.fit_idf(rows, "complaint", 30)
    want = {(r.complaint_id, r.term): r.weight for r in fe.tfidf(rows, rows, "complaint", max_features=30).collect()}
    terms = sorted(r.term for r in idf.collect())
    vectors = PipelineModel(stages=mo.tfidf_stages(idf, "complaint")).transform(rows).select("complaint_id", "features").collect()
    got = {(r.complaint_id, terms[i]): w for r in vectors for i, w in zip(r.features.indices, r.features.values)}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_terms_are_weighed_without_moving_texts(spark):
    rows = spark.createDataFrame(_texts(40, 6), "complaint_id long, complaint string, label string")
    idf = fe.fit_idf(rows, "complaint", 30)
    weights = fe.tfidf(rows, rows, "complaint", max_features=30)
    assert "Exchange" not in weights._jdf.queryExecution().executedPlan().toString() and weights.count() > 0
    nothing = fe.tfidf(rows, rows.where("false"), "complaint")
    assert nothing.count() == 0 and idf.count() == len({r.term for r in weights.collect()})


def test_keywords_count_terms_where_the_texts_are(spark):
    texts = [("loan loan fee the", "a"), ("loan loan fee the", "a"), ("fee card", "a"), ("card card_2 card", "b"), ("the", "b"), (None, "b"), ("fee", None)]
    found = fe.label_keywords(spark.createDataFrame(texts, "complaint string, label string"))
    assert "Window [sum" not in found._jdf.queryExecution().executedPlan().toString()  # terms don't meet again to measure their text
    docs = [([w for w in text.split() if w != "the"], label) for text, label in texts if text and label]
    idf = {w: math.log((1 + len(docs)) / (1 + sum(w in words for words, _ in docs))) + 1 for w in ("loan", "fee", "card", "card_2")}
    want = Counter()
    for words, label in docs:
        weights = {w: words.count(w) * idf[w] for w in set(words)}
        for w in weights:
            want[label, w] += weights[w] / math.hypot(*weights.values()) / sum(own == label for _, own in docs)
    got = {(r.label, r.keyword): r.score for r in found.collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_naive_bayes_of_repeated_texts_counts_each_row(spark):
    rows = spark.createDataFrame([*_texts(40, 7), *_texts(10, 7)], "complaint_id long, complaint string, label string").withColumn("_row", F.monotonically_increasing_id())
    idf = fe.fit_idf(rows, "complaint", 30)
    fitted = mo.train_naive_bayes_texts(rows, "complaint", "label", idf)
    assert "xxhash64" not in fitted._jdf.queryExecution().executedPlan().toString()  # texts aren't moved to meet their copies
    by_row = mo.train_naive_bayes(fe.tfidf(rows, rows, "complaint", ["_row"], 30), rows.select("_row", "label"), idf, "label", ["_row"])
    got, want = ({(r.label, r.term): (r.log_prior, r.log_prob) for r in df.collect()} for df in (fitted, by_row))
    assert got.keys() == want.keys() and all(np.allclose(got[k], want[k]) for k in want)


def test_models_beat_majority_and_reload(spark, tmp_dir):
    train = spark.createDataFrame(_texts(300, 2), "complaint_id long, complaint string, label string")
    test = spark.createDataFrame(_texts(120, 3), "complaint_id long, complaint string, label string")
    majority = max(np.mean([r.label == lab for r in test.collect()]) for lab in TOPICS)
    gbt = mo.fit_boosted_trees(train, "complaint", "label")
    preds = gbt.transform(test).select("complaint_id", "label", "predicted_label").collect()
    assert np.mean([r.label == r.predicted_label for r in preds]) >= majority + 0.10
    mo.save_model(gbt, f"{tmp_dir}/gbt")
    again = mo.load_model(f"{tmp_dir}/gbt").transform(test).select("complaint_id", "predicted_label").collect()
    assert {r.complaint_id: r.predicted_label for r in again} == {r.complaint_id: r.predicted_label for r in preds}


def test_softmax_descends_twice_and_reloads(spark, tmp_dir, monkeypatch):
    train = spark.createDataFrame(_texts(600, 2) + [(-1, None, "mortgage"), (-2, "no label", None), (-3, "", "mortgage")], "complaint_id long, complaints string, label string")
    test = spark.createDataFrame([*_texts(120, 3), (-1, "my lien", "unseen"), (-2, "", "mortgage"), (-3, None, None)], "complaint_id long, complaints string, label string")
    passes = []
    monkeypatch.setattr(softmax, "_one_pass", lambda *a, run=softmax._one_pass: passes.append(1) or run(*a))
    for rows_per_task in (20_000, 150):  # in one task, and averaged over several
        monkeypatch.setattr(softmax, "ROWS_PER_TASK", rows_per_task)
        model = softmax.fit(train, test)
        model.save(spark, f"{tmp_dir}/{rows_per_task}")
        found = model.scores(test, "complaints").collect()
        known = [r for r in found if r.complaint_id >= 0]
        majority = max(np.mean([r.label == topic for r in known]) for topic in TOPICS)
        assert len(found) == 123 and np.mean([r.label == r.predicted_label for r in known]) >= majority + 0.10
        losses = [-math.log(r.scores[model.labels.index(r.label)]) for r in found if r.label in TOPICS]
        assert abs(model.loss - np.mean(losses)) < 1e-6 and model.loss < math.log(3)
        again = softmax.load(spark, f"{tmp_dir}/{rows_per_task}").scores(test, "complaints").collect()
        assert [r.predicted_label for r in again] == [r.predicted_label for r in found]
    assert len(passes) == 4


def test_retraining_only_on_the_signal(spark, sf001, tmp_dir):
    for name in ("complaints_raw", "lexicon_words"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_dir}/{name}.parquet")
    log = spark.read.parquet(f"{sf001}/drift_log.parquet")
    log.limit(5).write.parquet(f"{tmp_dir}/drift_log.parquet")
    places = {"out_dir": f"{tmp_dir}/out", "registry": f"{tmp_dir}/serving", "runs_log": f"{tmp_dir}/runs"}
    quiet = training.retrain_on_drift(spark, tmp_dir, **places).collect()
    assert [tuple(r) for r in quiet] == [("product", False, None, None, None), ("department", False, None, None, None)]
    assert not any(os.path.exists(path) for path in places.values())
    log.limit(6).write.mode("overwrite").parquet(f"{tmp_dir}/drift_log.parquet")
    logs.promote_model(spark, places["registry"], "department", "old", dt.datetime(2020, 1, 1))
    rows = training.retrain_on_drift(spark, tmp_dir, dt.datetime(2024, 1, 1), **places).collect()
    assert [r.target for r in rows] == ["product", "department"] and all(r.retrained and r.promoted == (r.f1 > 0.2) for r in rows)
    for r in rows:
        serving = logs.serving_model(spark, places["registry"], r.target)
        assert serving == (f"{tmp_dir}/out/{r.target}/models/{r.model_name}" if r.promoted else {"department": "old"}.get(r.target))
        assert not r.promoted or os.listdir(serving)
        metrics = spark.read.json(f"{tmp_dir}/out/{r.target}/metrics_records").collect()
        assert len(metrics) == 3 and max(m.f1 for m in metrics) == r.f1
        assert spark.read.parquet(f"{tmp_dir}/out/{r.target}/bias_report").where(f"model_name != '{r.model_name}'").count() == 0
    assert spark.read.parquet(places["runs_log"]).count() == 2
