"""Jobs whose laws are worked out here from their inputs."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from murmur.operators import  profile
from murmur.plans import curation, training
from murmur.sources.tables import read_written


def test_expectations_and_anomalies(spark):
    schema = "a string, b string, c int"
    known = spark.createDataFrame([("x", None, i) for i in range(60)] + [("y", None, 1)], schema)
    learned = profile.infer_expectations(known).collect()
    assert {r.column_name: (r.nullable, r.domain) for r in learned} == {
        "a": (False, ["x", "y"]), "b": (True, []), "c": (False, None)}
    batch = spark.createDataFrame([("x", "new", 99), ("z", None, 1), (None, None, 2), ("z", None, 3)], schema)
    found = profile.detect_anomalies(batch, spark.createDataFrame(learned, "column_name string, data_type string, nullable boolean, domain array<string>"))
    assert {tuple(r) for r in found.collect()} == {
        ("a", "unexpected_null", 1, 0.25), ("a", "out_of_domain", 2, 0.5), ("b", "out_of_domain", 1, 0.25)}


def test_training_set_is_balanced_by_complaint(spark, sf001, tmp_dir):
    ids, splits = defaultdict(set), defaultdict(set)
    for r in training.build_training_set(spark, sf001, min_count=20, out_dir=tmp_dir).collect():
        ids[r.label].add(r.complaint_id)
        splits[r.complaint_id].add(r.split)
    sizes = {len(own) for own in ids.values()}
    assert len(ids) > 1 and len(sizes) == 1
    assert all(len(s) == 1 for s in splits.values())
    held = {sum(splits[i] == {"holdout"} for i in own) for own in ids.values()}
    assert held == {int(0.2 * sizes.pop() + 0.5)}


def test_training_runs_are_appended_as_returned(spark, sf001, tmp_dir):
    log = os.path.join(tmp_dir, "runs")
    first = curation.append_training_run(spark, sf001, dt.datetime(2024, 5, 6, 7, 8), log).collect()
    second = curation.append_training_run(spark, sf001, log_path=log).collect()
    assert first[0].last_training_timestamp == dt.datetime(2024, 5, 6, 7, 8) and first[0].record_count > 0
    assert sorted(spark.read.parquet(log).collect()) == sorted(first + second)


def test_masking_before_cleaning_finds_addresses(spark, sf001):
    # The address and the number are made up for this test
    rows = curation.profiled_rows(spark, sf001).withColumn(
        "complaint", F.concat("complaint", F.lit(" Write to ann.bell@example.com about 219-09-9999 please.")))
    lexicon = curation.load_lexicon(spark, sf001)

    def left(**options) -> int:
        return curation.curate_profiled(rows, lexicon, **options).where("complaint rlike 'ann ?bell|219 ?09 ?9999'").count()

    assert left(mask_first=True) == 0 < left()


def test_only_a_missing_folder_counts_as_nothing_written(spark, tmp_dir):
    assert read_written(spark, f"{tmp_dir}/none", "entity_id long").count() == 0
    os.makedirs(f"{tmp_dir}/broken")
    with open(f"{tmp_dir}/broken/part.parquet", "w") as out:
        out.write("not a table")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_written(spark, f"{tmp_dir}/broken", "entity_id long").agg(F.max("entity_id")).collect()


def test_language_report_counts_complaints_once(spark, data_root):
    odd = os.path.join(data_root, "odd")
    pairs = defaultdict(set)
    for r in curation.detect_language(spark, odd).collect():
        pairs[r.complaint_language or "UND", r.hindi_language or "UND"].add(r.complaint_id)
    pairs.pop(("EN", "HI"))
    got = {(r.complaint_language, r.hindi_language): r.complaints for r in curation.curate_language_report(spark, odd).collect()}
    assert got == {pair: len(ids) for pair, ids in pairs.items()} and ("UND", "HI") in got
