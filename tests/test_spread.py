"""Work is spread by row or by block, whatever the sizes of labels and tables."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from murmur.operators import features, models, sampling


@pytest.mark.parametrize("balance", [sampling.oversample, lambda rows: sampling.undersample(rows, min_count=1)])
def test_rows_of_a_label_are_balanced_by_several_tasks(spark, balance):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}  # as for large tables
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = spark.range(400).select("id", F.when(F.col("id") < 300, "a").otherwise("b").alias("label"))
        plan = balance(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert "SortMergeJoin" in plan and not re.search(r"SortMergeJoin \[label#\d+\]", plan)  # no join deals rows by label alone


def test_naive_bayes_scores_each_row_where_it_is(spark, monkeypatch):
    texts = [(1, "red apple pie", "x"), (2, "blue boat boat", "y"), (3, "red boat", "x"), (3, "red boat", "x"), (4, "??", "y"), (5, None, "x")]
    rows = spark.createDataFrame(texts, "complaint_id long, complaint string, label string")
    idf = features.fit_idf(rows, "complaint").localCheckpoint()
    params = models.train_naive_bayes_texts(rows, "complaint", "label", idf).localCheckpoint()
    scored = models.naive_bayes_scores(rows.coalesce(1), params, idf)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(models, "MAX_BROADCAST_PARAMS", 0)
    got, want = (sorted(table.collect()) for table in (scored, models.naive_bayes_scores(rows, params, idf)))
    assert len(got) == len(want) == 5
    for a, b in zip(got, want):
        assert (a.complaint_id, a.predicted_label) == (b.complaint_id, b.predicted_label) and a.scores == pytest.approx(b.scores)
