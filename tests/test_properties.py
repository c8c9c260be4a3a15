"""Properties that hold whatever the data: split laws, balancing laws, independence from
partitioning, exact positions, nearest-reference against brute force, payload parsing.

Rows are built in the tests; texts, ids and vectors are made up for them.
"""

from __future__ import annotations

import json
import math
from collections import Counter

import numpy as np
from murmur.operators import sampling as sa
from murmur.operators.ordering import global_positions


def _labelled(spark, n=600, hot_share=0.34):
    """Rows of three labels; one id is repeated so that it holds a third of the rows."""
    rows = []
    for i in range(n):
        label = "a" if i % 3 == 0 else ("b" if i % 3 == 1 else "c")
        rows.append((i, f"text {i}", f"पाठ {i}", label))
    hot = int(n * hot_share)
    rows += [(10_000, "same text", "वही", "a")] * hot
    return spark.createDataFrame(rows, "complaint_id long, complaint_english string, complaint_hindi string, label string")


def test_undersample_laws_and_partition_independence(spark):
    df = _labelled(spark)
    out1 = sa.undersample(df, "label", min_count=150)
    out2 = sa.undersample(df.repartition(7), "label", min_count=150)
    counts = Counter(r.label for r in out1.collect())
    assert len(set(counts.values())) == 1 and set(counts) == {"a", "b", "c"}
    assert sorted(map(tuple, out1.collect())) == sorted(map(tuple, out2.collect()))
    source = Counter(map(tuple, df.collect()))
    taken = Counter(map(tuple, out1.collect()))
    assert all(taken[k] <= source[k] for k in taken)
    assert sa.undersample(df, "label", min_count=10_000).count() == 0


def test_stratified_split_laws(spark):
    stacked = sa.unpivot_languages(_labelled(spark, hot_share=0.0))
    split = sa.stratified_split(stacked, "label")
    again = sa.stratified_split(stacked.repartition(5), "label")
    rows = split.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))
    by_id = {}
    for r in rows:
        by_id.setdefault(r.complaint_id, set()).add(r.split)
    assert all(len(s) == 1 for s in by_id.values())
    per_label = Counter()
    held = Counter()
    for r in stacked.select("complaint_id", "label").distinct().collect():
        per_label[r.label] += 1
    for cid, label, split_name in {(r.complaint_id, r.label, r.split) for r in rows}:
        if split_name == "holdout":
            held[label] += 1
    for label, k in per_label.items():
        assert held[label] == math.floor(0.2 * k + 0.5)


def test_random_split_is_a_function_of_the_id(spark):
    df = spark.range(0, 20_000).withColumnRenamed("id", "complaint_id")
    a = sa.random_split(df)
    b = sa.random_split(df.repartition(3))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.where("split = 'holdout'").count() / 20_000
    assert abs(share - 0.2) <= 0.02


def test_ordered_split_with_repeated_ids(spark):
    ids = [5] * 40 + list(range(10, 70)) + [3] * 5
    df = spark.createDataFrame([(i,) for i in ids], "complaint_id long")
    out = sa.ordered_split(df).collect()
    assert len(out) == len(ids)
    order = sorted(ids)
    cut = int(0.8 * len(ids))
    expected = Counter([(i, "train") for i in order[:cut]] + [(i, "validation") for i in order[cut:]])
    assert Counter(map(tuple, out)) == expected


def test_oversample_laws(spark):
    df = spark.createDataFrame([(i, f"t{i}", "big") for i in range(30)] + [(100 + i, f"s{i}", "small") for i in range(7)]
                               + [(200, None, None)], "complaint_id long, complaint string, label string")
    out = sa.oversample(df, "label").collect()
    counts = Counter(r.label for r in out)
    assert counts == {"big": 30, "small": 30}
    copies = Counter(r.complaint_id for r in out if r.label == "small")
    assert set(copies.values()) <= {4, 5}


def test_global_positions_are_exact(spark):
    keys = list(range(0, 3000, 3))
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k long").repartition(6)
    got = dict(global_positions(df, "k").select("k", "position").collect())
    assert got == {k: i + 1 for i, k in enumerate(keys)}
