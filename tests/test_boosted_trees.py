"""Boosted trees on small vectors that the tests draw: the first cut against a direct search, and equal models from equal rows."""

from __future__ import annotations

import json
import random

import numpy as np
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from murmur.operators import boosted_trees

ROW = T.StructType([T.StructField("features", VectorUDT()), T.StructField("label_idx", T.DoubleType())])


def _rows(n, features=5000):
    draw = random.Random(3)
    rows = []
    for _ in range(n):
        label = draw.randrange(3)
        own = {label: draw.choice([0.25, 0.5])} if draw.random() < 0.9 else {}
        own |= {draw.randrange(3, features): 0.5 for _ in range(5)}
        rows.append((Vectors.sparse(features, own), float(label)))
    return [*rows, (Vectors.sparse(features, {}), 0.0)]


def test_trees_start_with_the_best_cut_whatever_the_order_of_rows(spark):
    rows = _rows(400)
    model = boosted_trees.fit(spark.createDataFrame(rows, ROW), 3)
    again = boosted_trees.fit(spark.createDataFrame(rows[::-1], ROW).repartition(3), 3)
    assert model.getOrDefault(model.trees) == again.getOrDefault(again.trees)
    low, _, value = map(np.array, json.loads(model.getOrDefault(model.trees)))
    dense = np.array([r[0].toArray() for r in rows])
    for label in range(3):
        wanted = np.array([1.0 if r[1] == label else -1.0 for r in rows])

        def spread(right):
            return sum(((own - own.mean()) ** 2).sum() for own in (wanted[right], wanted[~right]) if len(own))

        feature, at = int(low[label, 0, 0] // 2), low[label, 0, 0] % 2
        chosen = (dense[:, feature] > 0) & (dense[:, feature] >= at)
        least = min(spread(dense[:, f] >= v) for f in range(dense.shape[1]) for v in (0.25, 0.5) if dense[:, f].any())
        assert abs(spread(chosen) - least) < 1e-6
        assert abs(value[label, 0, 2] - wanted[chosen].mean()) < 1e-6 and abs(value[label, 0, 1] - wanted[~chosen].mean()) < 1e-6
    predicted = model.transform(spark.createDataFrame(rows, ROW)).select("label_idx", "_pred_idx").collect()
    assert sum(r[0] == r[1] for r in predicted) > 0.9 * len(rows)


def test_one_class_and_vectors_without_entries(spark):
    rows = spark.createDataFrame([(Vectors.sparse(4, {}), 0.0)] * 3, ROW)
    assert {r["_pred_idx"] for r in boosted_trees.fit(rows, 1).transform(rows).collect()} == {0.0}
    assert {r["_pred_idx"] for r in boosted_trees.fit(rows, 2).transform(rows).collect()} == {0.0}
