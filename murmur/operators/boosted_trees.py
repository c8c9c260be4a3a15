"""One-vs-rest gradient-boosted trees over sparse vectors with values from 0 to 1, such as normalised word weights.

Each class has its own trees, which tell it from all others. A tree is fitted to what the trees before it leave of the
logistic loss. It grows level by level, for all classes at once: every task sums its rows' gradients by node and value
range, the sums are added up per node, and the best cut of each node is kept. Only values other than zero are stored and
summed, so the work grows with the words of the texts and not with the vocabulary. What is moved are sums, whose size
doesn't depend on the number of rows. Gradients are rounded to multiples of 2**-20, so their sums are exact and a
model doesn't depend on the order of its rows.

The module is registered for pickling by value, so executors need no copy of the package.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, cloudpickle, keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

TREES, DEPTH, RATE = 20, 5, 0.1
RANGES = 31  # of a feature's values, besides zero
NODES = 2 ** (DEPTH + 1) - 1  # of a tree; the children of node i are 2i + 1 and 2i + 2
UNIT = 2.0**20
STEPS = 128  # value ranges are made of these steps, eight to each halving of the value
BLOCK_ENTRIES = 2_000_000
CLASSES_AT_ONCE = 16  # bounds the sums that a task holds


class Forest(NamedTuple):
    """Values by class and node, or by class, tree and node. Rows with an entry from `low` up to, but not including, `high` go right; a node
    whose `low` is negative is a leaf."""
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray


def _entries(indices: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The entries of some vectors as sorted numbers, twice the feature plus the value, and the row of each."""
    if not len(indices):
        return np.empty(0), np.empty(0, np.int32)
    entries = 2.0 * np.concatenate(indices) + np.concatenate(values)
    order = np.argsort(entries, kind="stable")
    return entries[order], np.repeat(np.arange(len(indices), dtype=np.int32), [len(own) for own in indices])[order]


def _leaves(entries: np.ndarray, rows: np.ndarray, n: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The node of one tree that each of `n` rows ends in."""
    node, first, last = np.zeros(n, np.int8), np.searchsorted(entries, low), np.searchsorted(entries, high)
    for depth in range(DEPTH):
        left = np.arange(NODES, dtype=np.int8)
        for i in range(2**depth - 1, 2 ** (depth + 1) - 1):
            if low[i] >= 0:
                right = rows[first[i]:last[i]]
                node[right[node[right] == i]] = 2 * i + 2
                left[i] = 2 * i + 1
        if (left == np.arange(NODES)).all():
            break
        node = left[node]
    return node


class Block(NamedTuple):
    """Many rows: the value range and the row of each entry, by range, the rows' classes, and their margins by class."""
    ranges: np.ndarray
    rows: np.ndarray
    classes: np.ndarray
    margins: np.ndarray


def _value_ranges(vectors: DataFrame) -> np.ndarray:
    """Where the value ranges of all features begin, as sorted entries. Each feature's values are dealt evenly."""

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            if len(batch):
                step = np.clip(STEPS + np.floor(8 * np.log2(np.concatenate(batch["values"].to_list()))), 0, STEPS - 1)
                found, n = np.unique(np.concatenate(batch["indices"].to_list()) * STEPS + step.astype(np.int64), return_counts=True)
                counts = counts.add(pd.Series(n, found), fill_value=0)
        yield pd.DataFrame({"step": counts.index.astype("int64"), "n": counts.to_numpy("int64")})

    # at most STEPS rows for each feature of a bounded vocabulary
    found = vectors.select("indices", "values").mapInPandas(steps, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).toPandas()
    found = found.sort_values("step", ignore_index=True)
    feature, step = found["step"] // STEPS, found["step"] % STEPS
    by = found["n"].groupby(feature)
    place = (by.cumsum() - found["n"]) * RANGES // by.transform("sum")
    first = feature.ne(feature.shift())
    begins = first | place.ne(place.shift())
    return (2.0 * feature + np.where(first, 0.0, 2.0 ** ((step - STEPS) / 8)))[begins].to_numpy(float)


def _blocks(vectors: DataFrame, begins: np.ndarray, n_classes: int) -> RDD:
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def block() -> pd.DataFrame:
            rows = pd.concat(held)
            entries, row = _entries(rows["indices"].to_list(), rows["values"].to_list())
            ranges = (np.searchsorted(begins, entries, "right") - 1).astype(np.int32)
            return pd.DataFrame([[own.tobytes() for own in (ranges, row, rows["class"].to_numpy(np.int32))]], columns=["ranges", "rows", "classes"])

        for batch in batches:
            held.append(batch)
            size += sum(map(len, batch["indices"]))
            if size >= BLOCK_ENTRIES:
                yield block()
                held, size = [], 0
        if sum(map(len, held)):
            yield block()

    def unpacked(row: Row) -> Block:
        ranges, rows, classes = (np.frombuffer(own, np.int32) for own in row)
        return Block(ranges, rows, classes, np.zeros((n_classes, len(classes))))

    tasks = vectors.sparkSession.sparkContext.defaultParallelism  # each sends sums of its own
    return vectors.mapInPandas(packed, "ranges binary, rows binary, classes binary").repartition(tasks).rdd.map(unpacked)


def _add_tree(blocks: RDD, tree: Forest) -> RDD:
    """`blocks` with the margins that the classes' new trees give."""

    def added(block: Block) -> Block:
        new = [own + value[_leaves(block.ranges, block.rows, len(own), low, high)] for own, low, high, value in zip(block.margins, *tree)]
        return block._replace(margins=np.stack(new))

    return blocks.map(added)


def _best_cuts(blocks: RDD, ends: np.ndarray, tree: Forest, classes: range, first: bool, depth: int) -> list[tuple]:
    """(class, node, cut, (sum, rows) of the node, (sum, rows) right of the cut) for every node at `depth` of the classes'
    new trees. The cut is the first of the best ones, or -1. `ends` has where each value range's feature ends."""
    n_ranges, width, start = len(ends), 2**depth, 2**depth - 1

    def summed(blocks: Iterator[Block]) -> Iterator[tuple]:
        sums, counts, size = {}, {}, (width + 1) * (n_ranges + 1)
        for ranges, rows, own, margins in blocks:
            for label in classes:
                sign = np.where(own == label, 1.0, -1.0)
                # the first tree is fitted to the classes themselves
                wanted = np.rint(UNIT * (sign if first else 4 * sign / (1 + np.exp(np.minimum(2 * sign * margins[label], 700)))))
                node = _leaves(ranges, rows, len(own), tree.low[label], tree.high[label]).astype(np.int64) - start
                node[node < 0] = width  # these rows are in a leaf already
                # the sums of each value range, and after them those of all rows
                place = np.concatenate([node[rows] * (n_ranges + 1) + ranges, node * (n_ranges + 1) + n_ranges])
                sums[label] = sums.get(label, 0) + np.bincount(place, np.concatenate([wanted[rows], wanted]), size)
                counts[label] = counts.get(label, 0) + np.bincount(place, minlength=size)
        for label in sums:
            for i, own in enumerate(zip(sums[label].reshape(width + 1, -1)[:-1], counts[label].reshape(width + 1, -1)[:-1])):
                if own[1][-1]:
                    yield (label, start + i), own

    def best(found: tuple) -> tuple:
        key, (s, c) = found
        total, n = s[-1], c[-1]
        s, c = (np.append(0, np.cumsum(own[:-1])) for own in (s, c))
        s, c = s[ends] - s[:-1], c[ends] - c[:-1]  # of the rows that would go right
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = np.where((c > 0) & (c < n), s * s / c + (total - s) ** 2 / (n - c) - total * total / n, 0.0)
        cut = int(gains.argmax()) if (gains > 1e-9 * UNIT * UNIT * n).any() else -1
        return *key, cut, (total, n), (s[cut], c[cut]) if cut >= 0 else None

    return blocks.mapPartitions(summed).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1])).map(best).collect()


def fit(rows: DataFrame, n_classes: int, features_col: str = "features", class_col: str = "label_idx") -> BoostedTrees:
    """Trees for the classes 0 to ``n_classes`` - 1 of ``rows``."""
    vector = F.unwrap_udt(F.col(features_col))
    vectors = rows.select(vector["indices"].alias("indices"), vector["values"].alias("values"), F.col(class_col).cast("int").alias("class"))
    begins = _value_ranges(vectors)
    ends = np.searchsorted(begins, 2 * (begins // 2) + 2)
    blocks, before, grown = _blocks(vectors, begins, n_classes).persist(StorageLevel.MEMORY_AND_DISK), None, []
    for number in range(TREES):
        rate, shape = (RATE if number else 1.0) / UNIT, (n_classes, NODES)
        tree = Forest(np.full(shape, -1), np.full(shape, -1), np.zeros(shape))
        for depth in range(DEPTH):
            for first in range(0, n_classes, CLASSES_AT_ONCE):
                some = range(first, min(n_classes, first + CLASSES_AT_ONCE))
                for label, node, cut, (total, n), right in _best_cuts(blocks, ends, tree, some, number == 0, depth):
                    tree.value[label, node] = rate * total / n
                    if cut >= 0:
                        tree.low[label, node], tree.high[label, node] = cut, ends[cut]
                        tree.value[label, 2 * node + 1] = rate * (total - right[0]) / (n - right[1])
                        tree.value[label, 2 * node + 2] = rate * right[0] / right[1]
            if before is not None:  # all blocks have their new margins by now
                before.unpersist()
                before = None
            if (tree.low[:, 2**depth - 1:2 ** (depth + 1) - 1] < 0).all():
                break
        grown.append(tree)
        if number < TREES - 1:
            before, blocks = blocks, _add_tree(blocks, tree).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.unpersist()
    forest = Forest(*(np.stack(own, axis=1) for own in zip(*grown)))
    split = forest.low >= 0
    low, high = np.full(split.shape, -1.0), np.full(split.shape, -1.0)
    low[split] = begins[forest.low[split]]
    high[split] = 2 * (low[split] // 2) + 2
    return BoostedTrees(featuresCol=features_col, trees=json.dumps([low.tolist(), high.tolist(), forest.value.tolist()]))


class BoostedTrees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the class with the highest margin, the first of equal ones."""

    featuresCol = Param(Params._dummy(), "featuresCol", "column of sparse vectors", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "column for the class", TypeConverters.toString)
    trees = Param(Params._dummy(), "trees", "the fitted trees as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", predictionCol: str = "_pred_idx", trees: str = "[[], [], []]"):
        super().__init__()
        self._setDefault(featuresCol="features", predictionCol="_pred_idx", trees="[[], [], []]")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        forest = Forest(*map(np.array, json.loads(self.getOrDefault(self.trees))))
        shared = dataset.sparkSession.sparkContext.broadcast(forest)

        @F.pandas_udf("double")
        def predict(indices: pd.Series, values: pd.Series) -> pd.Series:
            forest, (entries, rows) = shared.value, _entries(indices.to_list(), values.to_list())
            margins = [sum(value[_leaves(entries, rows, len(indices), low, high)] for low, high, value in zip(*trees)) for trees in zip(*forest)]
            return pd.Series(np.argmax(margins, axis=0).astype(float))

        vector = F.unwrap_udt(F.col(self.getOrDefault(self.featuresCol)))
        return dataset.withColumn(self.getOrDefault(self.predictionCol), predict(vector["indices"], vector["values"]))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
