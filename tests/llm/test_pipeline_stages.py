"""Each stage of the corpus pipeline on small made-up rows with missing texts and ids, copies and extra columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, kept string, n_chars long"  # `kept` clashes with a column that operators add


def prose(seed: int, n: int) -> str:
    """Made-up sentences of nine words."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(n)]
    return " ".join(w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8) for i, w in enumerate(words))


SHARED = prose(9, 63)
ROWS = [(1, prose(1, 180)), (2, prose(1, 180)), (3, prose(2, 90) + " " + SHARED), (4, SHARED + " " + prose(3, 90)), (4, SHARED + " " + prose(3, 90)),
        (5, None), (6, ""), (7, "one two"), (None, prose(4, 90))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "own", None if t is None else len(t)) for i, t in ROWS], DOCS)


def texts(spark, step, docs, root=""):
    """What a stage keeps, after the checks that hold for all but the last."""
    out = step(spark, docs, root)
    rows = out.collect()
    assert out.columns == docs.columns
    assert all(r.kept == "own" and r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_rules_keep_clean_documents_as_they_are(spark, docs):
    assert texts(spark, pipeline.apply_rules, docs) == sorted([r for r in ROWS if r[1] and len(r[1]) > 100], key=str)


def test_one_of_each_group_of_copies_stays(spark, docs):
    assert texts(spark, pipeline.drop_copies, docs) == sorted([r for i, r in enumerate(ROWS) if i not in (1, 4)], key=str)


def test_a_repeated_passage_stays_in_the_first_document(spark, docs):
    found = dict(texts(spark, pipeline.drop_repeats, docs.where("doc_id in (3, 4, 7)").distinct()))
    assert found[3] == ROWS[2][1] and found[7] == "one two" and found[4].strip() == prose(3, 90)


def test_benchmark_words_go(spark, docs, tmp_dir):
    spark.createDataFrame([("a", SHARED), ("b", None)], "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    found = texts(spark, pipeline.drop_benchmark, docs, tmp_dir)
    assert len(found) == len(ROWS) and [t.strip() for i, t in found if i == 4] == [prose(3, 90)] * 2
    assert [r for r in found if r[0] not in (3, 4)] == sorted([r for r in ROWS if r[0] not in (3, 4)], key=str)


def test_stages_take_empty_tables(spark, docs, tmp_dir):
    docs.select("doc_id", "text").limit(0).withColumnRenamed("doc_id", "item_id").write.parquet(f"{tmp_dir}/benchmark.parquet")
    assert all(step(spark, docs.limit(0), tmp_dir).count() == 0 for _, step in pipeline.STAGES)
