"""The feature sync, the watch over unanswered requests, drift thresholds and bias mitigation, on tables built here."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmur.operators import mitigation
from murmur.operators.feature_table import read_features, sync_features
from murmur.operators.sampling import oversample
from murmur.plans import curation
from murmur.streaming import routing, unanswered

FEATURES = "entity_id long, feature_timestamp timestamp_ntz, state string, zipcode string"
DAY = dt.datetime(2024, 1, 1)


def test_feature_table_follows_the_rows_of_each_day(spark, tmp_dir):
    days = [
        {1: ("NY", None), 2: ("CA", "1"), 3: (None, "2")},
        {1: (None, "NY"), 2: ("CA", "1"), 4: ("TX", "3")},  # a value that moves to the next column is a change
        {1: (None, "NY"), 2: ("CA", "1"), 4: ("TX", "3")},
        {3: (None, "2")},  # an entity comes back
        {},
    ]
    before, path = {}, f"{tmp_dir}/features"
    for day in days:
        today = spark.createDataFrame([(i, DAY + dt.timedelta(i), *values) for i, values in day.items()], FEATURES)
        want = {i: "added" if i not in before else "removed" if i not in day else "changed"
                for i in before.keys() | day.keys() if before.get(i) != day.get(i)}
        for dry_run in (True, False):
            got = sync_features(today, path, dry_run).collect()
            assert {r.entity_id: r.change for r in got} == want and len(got) == len(want)
            assert all(r.feature_timestamp == DAY + dt.timedelta(r.entity_id) for r in got)
        assert sorted(read_features(spark, path, today.schema).collect()) == sorted(today.collect())
        before = day


def test_published_features_are_synced(spark, data_root, tmp_dir):
    odd, path = f"{data_root}/odd", f"{tmp_dir}/features"
    rows = curation.publish_features(spark, odd).persist()
    curation.publish(rows.where("entity_id % 3 > 0").withColumnsRenamed(
        {"entity_id": "complaint_id", "feature_timestamp": "date_received"}), path, dry_run=False)
    changes = curation.sync_features(spark, odd, path).collect()
    assert {(r.entity_id, r.change) for r in changes} == {(r.entity_id, "added") for r in rows.where("entity_id % 3 = 0").collect()}
    assert curation.sync_features(spark, odd, path).count() == 0
    assert read_features(spark, path, rows.schema).exceptAll(rows).count() == 0


@pytest.mark.parametrize("order", [1, -1])
def test_unanswered_requests_in_any_order_of_arrival(spark, tmp_dir, order):
    def at(minutes):
        return DAY + dt.timedelta(minutes=minutes)

    requests = [[(1, at(0)), (2, at(0)), (3, at(5))], [(3, at(0)), (4, at(0)), (5, at(9))], [(5, at(0)), (1, at(60)), (6, at(0))]]
    events = [[(1, at(10)), (3, at(12)), (9, at(0))], [(2, at(10.001)), (2, at(30)), (4, at(-3))], [(5, at(11)), (5, at(11))]]
    for step, (some, other) in list(enumerate(zip(requests, events)))[::order]:
        spark.createDataFrame(some, "request_id long, received_at timestamp_ntz").coalesce(1).write.mode("append").parquet(f"{tmp_dir}/requests")
        spark.createDataFrame(other, "request_id long, event_time timestamp_ntz").coalesce(1).write.mode("append").parquet(f"{tmp_dir}/events")
        # the watch is stopped and started again between the files
        unanswered.watch_requests(spark, f"{tmp_dir}/requests", f"{tmp_dir}/events", f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    got = {r.request_id: (r.received_at, r.answered_at) for r in unanswered.read_unanswered(spark, f"{tmp_dir}/out").collect()}
    assert got == {2: (at(0), at(10.001)), 3: (at(0), at(12)), 5: (at(0), at(11)), 6: (at(0), None)}


@pytest.mark.parametrize("order", [1, -1])
def test_the_earliest_delivery_of_a_batch_is_routed(spark, tmp_dir, order):
    text = "I was charged a fee that I never agreed to and the bank will not answer my letters"
    deliveries = [(1, DAY, "{"), (1, DAY + dt.timedelta(hours=1), f'{{"complaint_text": "{text}"}}')]  # made up
    for row in deliveries[::order]:
        spark.createDataFrame([row], routing.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
    none = [spark.createDataFrame([], schema) for schema in (
        "request_id long, language string, embedding array<float>", "ref_id long, language string, embedding array<float>",
        "language string, word string", "entity_id long", "entity_id long")]
    for _ in range(2):
        routing.route_stream(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/checkpoint", *none)
        assert [(r.request_id, r.status) for r in routing.read_routed(spark, f"{tmp_dir}/out").collect()] == [(1, "rejected")]
        spark.createDataFrame(deliveries[1:], routing.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")


@pytest.fixture(scope="module")
def references():
    draw = np.random.default_rng(5)
    rows = [(i, "EN" if i % 3 else "HI", draw.normal(size=4).tolist()) for i in range(90)]
    return [*rows, (90, "EN", rows[1][2]), (91, "FR", [1.0, 0.0, 0.0, 0.0]), (92, "EN", [0.0] * 4)]


def test_only_the_named_labels_are_repeated(spark):
    rows = spark.createDataFrame([("a", i) for i in range(7)] + [("b", 1), ("b", 2), ("c", 1)], "label string, x int")
    counts = {r.label: r["count"] for r in oversample(rows, "label", only=["b"]).groupBy("label").count().collect()}
    assert counts == {"a": 7, "b": 7, "c": 1}


def test_weak_labels_gain_from_their_repeated_rows(spark, tmp_dir):
    draw = random.Random(1)

    def rows(n):
        """Rare texts of the loan label share most words with frequent ones of the card label."""
        out = []
        for _ in range(n):
            label = "loan" if draw.random() < 0.08 else "card"
            words = draw.choices(["rate", "bank", "letter", "fee"], k=3) + draw.choices(["loan", "owed", "card", "swipe"], [3, 3, 1, 1] if label == "loan" else [1, 1, 3, 3], k=2)
            out.append((" ".join(words), label))
        return spark.createDataFrame(out, "text string, label string")

    train, audit, new = rows(1500), rows(600), rows(600).union(spark.createDataFrame([("", "other")], "text string, label string"))
    got = {r.label: r for r in mitigation.mitigate_bias(train, audit, new, tmp_dir).collect()}
    assert {k: r.weak for k, r in got.items()} == {"loan": True, "card": False, "other": False}
    assert got["loan"].accuracy_after > got["loan"].accuracy_before + 0.1 and got["other"].accuracy_after == 0
    again = mitigation.predict_words(new, f"{tmp_dir}/after").where("label = 'loan'")  # the saved classifier
    assert again.agg(F.avg((F.col("predicted") == "loan").cast("double"))).first()[0] == pytest.approx(got["loan"].accuracy_after)
