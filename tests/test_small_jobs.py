"""Small jobs whose results are worked out here from their input tables."""

from __future__ import annotations

import os
import re
from collections import Counter

from murmur.functions.labels import DEPARTMENT_LABELS, PRODUCT_LABELS
from murmur.operators import masking
from murmur.plans import curation, training


def test_slices_follow_the_id(spark, data_root):
    odd = os.path.join(data_root, "odd")
    ids = sorted(r[0] for r in spark.read.parquet(f"{odd}/complaints_raw.parquet").select("complaint_id").collect())
    assert sorted(r.complaint_id for r in curation.slice_rows(spark, odd, 100, 50).collect()) == ids[100:150]
    assert curation.slice_rows(spark, odd, len(ids) - 3, 50).count() == 3


def test_hindi_words_are_masked_as_whole_pieces(spark):
    lexicon = spark.createDataFrame([("hi", "बुरा"), ("en", "bad"), ("hi", "x.y")], "language string, word string")
    rows = [(1, " बुरा  बुराई bad बुरा\n"), (2, "x.y xzy"), (3, None), (4, "")]
    out = masking.process_hindi(spark.createDataFrame(rows, "complaint_id long, complaint_hindi string"), lexicon).collect()
    assert {r.complaint_id: r.processed_text for r in out} == {
        1: "<abusive_data>  बुराई bad बुरा", 2: "<abusive_data> xzy", 3: None, 4: ""}


def test_fixed_label_positions(spark, sf001):
    rows = training.encode_labels_fixed(spark, sf001).collect()
    assert rows and all(r.product_idx == (PRODUCT_LABELS.index(r.product) if r.product in PRODUCT_LABELS else None) for r in rows)
    assert all(r.department_idx == (DEPARTMENT_LABELS.index(r.department) if r.department in DEPARTMENT_LABELS else None) for r in rows)
    assert {r.product_idx for r in rows} >= {0, 1, 2}


def test_features_are_published_only_on_demand(spark, sf001, tmp_dir):
    table = f"{tmp_dir}/features"
    dry = curation.publish_features(spark, sf001, feature_table=table).select("entity_id", "feature_timestamp", "complaint")
    assert not os.path.exists(table)
    curation.publish_features(spark, sf001, dry_run=False, feature_table=table)
    written = spark.read.parquet(table).select(dry.columns)
    assert Counter(map(tuple, written.collect())) == Counter(map(tuple, dry.collect())) and written.count() > 400


def test_keywords_belong_to_their_label(spark, sf001):
    rows = training.label_keywords(spark, sf001, 5).collect()
    texts = training.labelled_source(spark, sf001).where("complaint is not null").select("product", "complaint").collect()
    words = {}
    for r in texts:
        words.setdefault(r.product, set()).update(re.findall(r"\w{2,}", r.complaint.lower()))
    for label in words:
        own = sorted((r for r in rows if r.label == label), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and {r.keyword for r in own} <= words[label]
        assert [r.score for r in own] == sorted((r.score for r in own), reverse=True)
