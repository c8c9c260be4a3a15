"""A multinomial cross-entropy classifier of texts, trained by mini-batch gradient descent.

Words are hashed into a fixed number of features, so there is no vocabulary to cap, and the weights have a
bounded size. A feature counts for the more the fewer training rows have it. In a pass over the training rows every task starts from the same weights and steps
through its rows once, in batches. The tasks' changes are averaged by how many rows each saw, and the next pass
goes on from there. After each pass the validation loss is measured; the best weights are kept.

The module is registered for pickling by value, so executors need no copy of the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.operators.features import terms_of

FEATURES = 2**18
BATCH_ROWS = 16
STEP = 0.3
ROWS_PER_TASK = 20_000  # fewer rows move the weights too little to be worth a task


def hashed_terms(text: str | Column) -> Column:
    return F.transform(terms_of(text), lambda term: F.pmod(F.xxhash64(term), F.lit(FEATURES)).cast("int"))


def _inputs(terms: list[np.ndarray], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, their values and their rows; a text's values have length 1 and grow with the log of a word's count."""
    found = [np.unique(np.asarray(own, np.int64), return_counts=True) for own in terms]
    values = [(1 + np.log(counts)) * rarity[features] for features, counts in found]
    values = [own / max(np.sqrt((own * own).sum()), 1e-9) for own in values]
    return (np.concatenate([f for f, _ in found]), np.concatenate(values).astype(np.float32),
            np.repeat(np.arange(len(terms)), [len(f) for f, _ in found]))


def probabilities(weights: np.ndarray, inputs: tuple[np.ndarray, np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """One row of class probabilities for each of `n` texts; the last row of `weights` is the bias."""
    features, values, rows = inputs
    scores = np.repeat(weights[-1:], n, axis=0).astype(np.float64)
    np.add.at(scores, rows, weights[features] * values[:, None])
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def descend(weights: np.ndarray, rarity: np.ndarray, batches: Iterator[tuple[list[np.ndarray], np.ndarray]]) -> int:
    """Step through batches of (terms, class indices) once, changing `weights`; returns how many rows there were.
    Steps shrink for features that have moved much, so that rare words learn as well as frequent ones."""
    moved, n = np.full(weights.shape, 0.1, np.float32), 0
    for terms, classes in batches:
        features, values, rows = inputs = _inputs(terms, rarity)
        error = probabilities(weights, inputs, len(terms))
        error[np.arange(len(terms)), classes] -= 1
        used, place = np.unique(np.append(features, len(weights) - 1), return_inverse=True)
        gradient = np.zeros((len(used), weights.shape[1]), np.float32)
        np.add.at(gradient, place[:-1], error[rows] * values[:, None])
        gradient[place[-1]] = error.sum(axis=0) / len(terms)
        moved[used] += gradient * gradient
        weights[used] -= STEP * gradient / np.sqrt(moved[used])
        n += len(terms)
    return n


class SoftmaxModel(NamedTuple):
    labels: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    loss: float
    passes: int

    def scores(self, rows: DataFrame, text_col: str) -> DataFrame:
        """``rows`` with `scores`, the class probabilities in label order, and `predicted_label`."""
        shared = rows.sparkSession.sparkContext.broadcast((self.rarity, self.weights))

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            rarity, weights = shared.value
            for terms in batches:
                yield pd.Series(list(probabilities(weights, _inputs(list(terms), rarity), len(terms))) if len(terms) else [], dtype=object)

        labels = F.array(*[F.lit(label) for label in self.labels])
        scored = rows.withColumn("scores", score(F.coalesce(hashed_terms(text_col), F.array().cast("array<int>"))))
        return scored.withColumn("predicted_label", F.element_at(labels, F.array_position("scores", F.array_max("scores")).cast("int")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights of all features that training rows have, and the label list with the validation loss."""
        used = np.flatnonzero(self.weights.any(axis=1) | (self.rarity < self.rarity.max()))
        rows = pd.DataFrame({"feature": used, "rarity": self.rarity[used], "weights": [row.tolist() for row in self.weights[used]]})
        spark.createDataFrame(rows, "feature long, rarity float, weights array<float>").write.mode("overwrite").parquet(f"{path}/weights")
        spark.createDataFrame([(self.labels, float(self.rarity.max()), self.loss, self.passes)],
                              "labels array<string>, unseen float, validation_loss double, passes int").write.mode(
            "overwrite").parquet(f"{path}/labels")


def load(spark: SparkSession, path: str) -> SoftmaxModel:
    labels, unseen, loss, passes = spark.read.parquet(f"{path}/labels").first()
    rows = spark.read.parquet(f"{path}/weights").toPandas()
    weights, rarity = np.zeros((FEATURES + 1, len(labels)), np.float32), np.full(FEATURES + 1, unseen, np.float32)
    if len(rows):
        weights[rows["feature"]], rarity[rows["feature"]] = np.stack(rows["weights"]), rows["rarity"]
    return SoftmaxModel(labels, rarity, weights, loss, passes)


def _one_pass(rows: DataFrame, rarity: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weights after every one of ``rows`` (terms, class) was used once."""
    shared = rows.sparkSession.sparkContext.broadcast((rarity, weights))

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rarity, start = shared.value
        own = start.copy()
        n = descend(own, rarity, ((list(batch["terms"][i:i + BATCH_ROWS]), batch["class"].to_numpy()[i:i + BATCH_ROWS])
                          for batch in batches for i in range(0, len(batch), BATCH_ROWS)))
        change = (own - start) * n
        used = np.append(np.flatnonzero(change[:-1].any(axis=1)), len(own) - 1)
        for part in np.array_split(used, len(used) // 10_000 + 1):
            yield pd.DataFrame({"feature": part, "rows": np.where(part == len(own) - 1, n, 0), "change": list(change[part])})

    changes = rows.mapInPandas(train, "feature long, rows long, change array<double>").groupBy("feature").agg(
        F.sum("rows").alias("rows"), F.array(*[F.sum(F.col("change")[i]) for i in range(weights.shape[1])]).alias("change")).toPandas()
    total = changes["rows"].sum()
    after = weights.copy()
    if total:
        after[changes["feature"]] += np.stack(changes["change"]) / total
    return after


def fit(train: DataFrame, validation: DataFrame, text_col: str = "complaints", label_col: str = "label", max_passes: int = 2) -> SoftmaxModel:
    """Fit on the rows of ``train`` with a text and a label, at most ``max_passes`` times, and keep the weights with the
    lowest cross-entropy on the rows of ``validation`` whose label occurs in training."""
    rows = train.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}  # one row per class, as many as the weights have columns
    labels = sorted(counts)
    index = F.array_position(F.array(*[F.lit(label) for label in labels]).cast("array<string>"), F.col(label_col)).cast("int") - 1
    tasks = max(1, min(train.sparkSession.sparkContext.defaultParallelism, sum(counts.values()) // ROWS_PER_TASK))
    order = F.xxhash64(text_col, label_col)  # a fixed order that mixes the classes
    ready = rows.select(hashed_terms(text_col).alias("terms"), index.alias("class"), order.alias("order")).repartition(
        tasks, "order").sortWithinPartitions("order").select("terms", "class").persist()
    total = sum(counts.values())
    rarity = np.full(FEATURES + 1, np.log(total + 1), np.float32)
    found = ready.select(F.explode(F.array_distinct("terms")).alias("feature")).groupBy("feature").count().toPandas()  # at most FEATURES rows
    rarity[found["feature"]] = np.log((total + 1) / (found["count"] + 1))
    weights = np.zeros((FEATURES + 1, len(labels)), np.float32)
    best = SoftmaxModel(labels, rarity, weights, float("inf"), 0)
    known = validation.where(F.col(text_col).isNotNull() & F.col(label_col).isin(labels)).select(text_col, index.alias("class"))
    for done in range(1, max_passes + 1) if labels else ():
        weights = _one_pass(ready, rarity, weights)
        scored = SoftmaxModel(labels, rarity, weights, 0.0, done).scores(known, text_col)
        loss = scored.agg(F.avg(-F.log(F.greatest(F.get("scores", "class"), F.lit(1e-15))))).first()[0]
        if loss is None or loss < best.loss:
            best = SoftmaxModel(labels, rarity, weights, float("inf") if loss is None else loss, done)
    ready.unpersist()
    return best


cloudpickle.register_pickle_by_value(sys.modules[__name__])
