"""Laws of jobs with open outputs, checked on the odd tables (NULLs, repeated rows and
repeated keys) against the raw rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from murmur.plans import curation, profiling, training, validation
from murmur.sources import complaints as src


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_dedupe_by_id_keeps_whole_rows(spark, odd):
    raw = src.read_complaints(spark, odd)
    cols = ["complaint_id", "company_response_consumer", "date_resolved", "time_resolved_in_days"]
    got = [tuple(r) for r in validation.dedupe_by_id(spark, odd).collect()]
    ids = [r[0] for r in got]
    assert len(ids) == len(set(ids)) == raw.select("complaint_id").distinct().count()
    source = {tuple(r) for r in raw.select(*cols).collect()}
    assert all(r in source for r in got)


def test_validated_rows_follow_the_rules(spark, odd):
    rows = validation.validate_quality(spark, odd)
    assert rows.count() == rows.select("complaint_id").distinct().count()
    assert rows.where("complaint_id <= 0").count() == 0
    assert rows.where("time_resolved_in_days < 0").count() == 0
    assert rows.where("date_resolved < date_received").count() == 0
    assert rows.where("date_received > current_date()").count() == 0
    assert rows.where("length(complaint) > 5000").count() == 0
    assert rows.where("tags IS NULL").count() == 0
    assert rows.where("timely_response NOT IN ('Yes', 'No')").count() == 0


def test_profile_and_clean_stages(spark, odd):
    profiled = profiling.profile_stage(spark, odd)
    assert profiled.where("complaint IS NULL OR sub_issue IS NULL").count() == 0
    assert dict(profiled.dtypes)["date_received"] == "timestamp_ntz"
    cleaned = curation.clean_stage(spark, odd)
    keys = [(r.product, r.complaint) for r in cleaned.collect()]
    assert cleaned.where("product IS NULL OR department IS NULL OR complaint IS NULL").count() == 0
    assert cleaned.where(F.col("complaint").rlike("[\\\\/\\n\\t]|[xX]{2,}")).count() == 0
    assert len(keys) <= profiled.count()


def test_curated_table_is_reproducible(spark, odd):
    first = sorted(map(tuple, curation.curate_complaints(spark, odd).collect()), key=str)
    again = sorted(map(tuple, curation.curate_complaints(spark, odd).collect()), key=str)
    assert first == again and first
    products = {r[6] for r in first}
    assert "other financial service" not in products and None not in products


def test_undersample_and_stratified_on_tables(spark, odd):
    out = training.undersample(spark, odd, min_count=20)
    counts = Counter(r.label for r in out.collect())
    assert counts and len(set(counts.values())) == 1
    split = training.stratified_split(spark, odd)
    per_id = split.groupBy("complaint_id").agg(F.countDistinct("split").alias("n"))
    assert per_id.where("n > 1").count() == 0


def test_curated_table_by_year_prunes_partitions(spark, odd, tmp_dir):
    flat = curation.curate_complaints(spark, odd, out_dir=f"{tmp_dir}/flat")
    by_year = curation.curate_complaints(spark, odd, out_dir=f"{tmp_dir}/by_year", partition_by_year=True)
    assert sorted(map(tuple, flat.collect()), key=str) == sorted(map(tuple, by_year.select(*flat.columns).collect()), key=str)
    plan = spark.read.parquet(f"{tmp_dir}/by_year/curated").where("year = 2019")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_keyword_csv_round_trip(spark, sf001, tmp_dir):
    back = training.write_keywords_csv(spark, sf001, out_dir=f"{tmp_dir}/kw")
    direct = training.label_keywords(spark, sf001).collect()
    got = sorted((r.Label, r.Keyword, r["Importance Score"]) for r in back.collect())
    want = sorted((r.label, r.keyword, round(r.score, 4)) for r in direct)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(abs(g[2] - w[2]) <= 1e-4 for g, w in zip(got, want))


def test_token_encoding_shape(spark, sf001):
    rows = training.encode_tokens(spark, sf001).collect()
    assert rows
    for r in rows:
        assert len(r.input_ids) == len(r.attention_mask) == len(r.token_type_ids) == 128
        n = sum(r.attention_mask)
        assert r.attention_mask == [1] * n + [0] * (128 - n)
        assert r.input_ids[0] == 2 and r.input_ids[n - 1] == 3 and all(t == 0 for t in r.input_ids[n:])
        assert all(t >= 1 for t in r.input_ids[1:n - 1])
