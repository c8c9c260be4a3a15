"""Masking of personal data and its audit. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from murmur.functions.pii import mask_pii
from murmur.functions.text import scrub_redactions
from murmur.operators.privacy import audit
from murmur.plans import curation


@pytest.mark.parametrize("text,expected", [
    ("accounts 12345678,87654321.", "accounts <bank_account_number>,<bank_account_number>."),
    ("ssn.219-09-9999", "ssn.<ssn_tin>"),
    ("219-09-9999,219-09-9998", "<ssn_tin>,<ssn_tin>"),
    ("_12-3456789_ (000-12-3456)", "_<ein>_ (<ssn_tin>)"),
    ("x219-09-9999 219-09-9999-1", "x219-09-9999 219-09-9999-1"),
    ("mail:a%b.c+d@my-mail.example.org;", "mail:<email_address>;"),
    ("an african american from Southeast Asia, West African", "an <race> from <region>, <region>"),
])
def test_numbers_beside_punctuation(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(mask_pii("t")).first()[0] == expected


def test_scrub_keeps_named_placeholders_whole(spark):
    df = spark.createDataFrame([("to <email_address>, or_by <ein>/<other_one>.",)], "t string")
    kept, plain = df.select(scrub_redactions("t", ["<email_address>", "<ein>"]), scrub_redactions("t")).first()
    assert kept == "to <email_address> or by <ein><other one>" and plain == "to <email address> or by <ein><other one>"


def test_audit_counts_what_is_left(spark):
    raw = spark.createDataFrame([
        (1, "a.b@mail.example", None), (1, "a.b@mail.example", None), (1, "none", "219-09-9999।"), (2, "x 12-3456789 y 98-7654321", ""),
        (3, "1-12-3456789", "4111-1111-1111-1111"), (4, "12-3456789", None)], "complaint_id long, en string, hi string")
    curated = spark.createDataFrame([
        (1, "A B (mail) example", None), (2, "98765 4321 112 3456789", None), (3, "12 3456789", "4111 1111 1111 11112"), (5, "12 3456789", None)],
        "complaint_id long, en string, hi string")
    out = {(r.text_column, r.entity): (r.found, r.survived) for r in audit(raw, curated, {"en": ["en"], "hi": ["hi"]}).collect()}
    assert len(out) == 8 and out["en", "email_address"] == (1, 1) and out["en", "ein"] == (2, 0)
    assert out["hi", "ssn_tin"] == (1, 0) and out["hi", "credit_card_number"] == (1, 0) and out["en", "ssn_tin"] == (0, 0)


def test_nothing_survives_curation(spark, sf001, tmp_dir):
    told = " है219-09-9999, (12-3456789)_4111-1111-1111-1111_ ann.bell@mail.example।"
    raw = spark.read.parquet(f"{sf001}/complaints_raw.parquet")
    raw.withColumns({c: F.concat(c, F.lit(told)) for c in ("complaint", "complaint_hindi")}).write.parquet(f"{tmp_dir}/complaints_raw.parquet")
    spark.read.parquet(f"{sf001}/lexicon_words.parquet").write.parquet(f"{tmp_dir}/lexicon_words.parquet")
    rows = curation.privacy_audit(spark, tmp_dir, f"{tmp_dir}/out").collect()
    assert len(rows) == 8 and all(r.survived == 0 and r.found > 800 for r in rows)
    curated = spark.read.parquet(f"{tmp_dir}/out/curated").where("length(complaint) < 4000")  # longer texts were cut before their end
    assert curated.count() > 400
    for name in ("complaint", "complaint_hindi", "abuse_free_complaint_hindi"):
        assert curated.where(~F.col(name).contains("<email_address>") | ~F.col(name).contains("<ssn_tin>")).count() == 0
