"""Curation behaviour on small tables built in the test, including odd rows.

All complaint texts, names and numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from murmur.functions.language import detect_language
from murmur.functions.pii import mask_pii, mask_pii_intake, mask_pronouns
from murmur.functions.text import scrub_redactions, word_count
from murmur.operators import cleaning as c
from murmur.operators import masking as m
from murmur.operators import quality as q
from murmur.sources import complaints as src


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_scan_round_trip_and_schema_check(spark, tmp_dir):
    rows = [(i, dt.date(2020, 1, i), None, i, f"text {i}", "पाठ", None, None, None, "issue", None, "Co", None,
             None, "Closed", "Yes", "Web", "2020-01-01", "Yes", "No", None, None) for i in (1, 2, 3)]
    df = spark.createDataFrame(rows, src.RAW_SCHEMA)
    df.write.parquet(f"{tmp_dir}/ok")
    back = src.scan_complaints(spark, f"{tmp_dir}/ok")
    assert back.count() == 3 and back.columns == [n for n, _ in src.RAW_COLUMNS]
    df.drop("zipcode").write.parquet(f"{tmp_dir}/missing")
    with pytest.raises(src.SchemaMismatch):
        src.scan_complaints(spark, f"{tmp_dir}/missing")
    df.withColumn("complaint_id", F.col("complaint_id").cast("string")).write.parquet(f"{tmp_dir}/typed")
    with pytest.raises(src.SchemaMismatch):
        src.scan_complaints(spark, f"{tmp_dir}/typed")


def test_csv_round_trip_keeps_odd_text(spark, tmp_dir):
    odd = ['a, "quoted"\nline', "", None, "  edge  ", "tab\tand\rcr", "नमस्ते – ‘curly’", "\\N-like", "\\N", "\\\\N", "\\"]
    rows = [(i, dt.date(2021, 2, 3) if i % 2 else None, None, None, t, t, None, None, None, "i", None, "Co", None,
             None, "r", "c", "s", None, None, None, None, None) for i, t in enumerate(odd)]
    df = spark.createDataFrame(rows, src.RAW_SCHEMA)
    src.write_csv(df, f"{tmp_dir}/csv")
    back = src.read_csv(spark, f"{tmp_dir}/csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_words_and_dates(spark):
    df = spark.createDataFrame(
        [
            (1, "one two three four five six", "एक दो तीन चार पांच छह", dt.date(2016, 1, 1)),
            (2, "one two", "एक", dt.date(2014, 1, 1)),
            (3, "", "", dt.date(2018, 5, 20)),
            (4, "one two three", "एक दो तीन चार", dt.date(2025, 1, 1)),
            (5, None, "एक दो तीन चार पांच छह", dt.date(2016, 1, 1)),
        ],
        "complaint_id long, complaint string, complaint_hindi string, date_received date",
    )
    kept = c.filter_date_range(c.filter_word_count(df))
    assert _rows(kept, "complaint_id") == [(1,)]


def test_word_count_counts_empty_pieces(spark):
    df = spark.createDataFrame([("a  b",), ("",), ("a\tb c",), (None,)], "t string")
    assert [r[0] for r in df.select(word_count("t")).collect()] == [3, 1, 2, None]


def test_language_detection(spark):
    df = spark.createDataFrame(
        [
            (1, "I am writing because my account was charged twice and the bank did not help"),
            (2, "मेरे खाते से दो बार पैसे काटे गए और बैंक ने कोई मदद नहीं की"),
            (3, "Je vous écris car mon compte a été débité deux fois et la banque ne répond pas"),
            (4, "   "),
            (5, None),
        ],
        "complaint_id long, complaint string",
    )
    langs = dict(df.select("complaint_id", detect_language("complaint")).collect())
    assert langs == {1: "EN", 2: "HI", 3: "FR", 4: "UND", 5: "UND"}
    assert _rows(c.filter_language(df), "complaint_id") == [(1,), (2,)]


def test_join_branches_keeps_shared_ids_and_left_values(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "complaint_id long, product string")
    right = spark.createDataFrame([(2, "X", "h2"), (3, "Y", "h3"), (4, "Z", "h4")],
                                  "complaint_id long, product string, complaint_hindi string")
    out = c.join_branches(left, right, columns=["complaint_id", "product", "complaint_hindi"])
    assert _rows(out, "complaint_id", "product", "complaint_hindi") == [(2, "b", "h2"), (3, "c", "h3")]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("My card XXXX xxxx5512 was billed by shopxxx, twice!", "My card was billed by shop twice"),
        ("Paid XXXX on XX/XX/2020, ref xxxx77; see abcxxx.", "Paid on ref see abc"),
        ("keep $50 <tag> {x}\\slash\nline\tend", "keep $50 <tag> {x}slashlineend"),
        (None, None),
    ],
)
def test_scrub(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(scrub_redactions("t")).first()[0] == expected


def test_clean_stage(spark):
    df = spark.createDataFrame(
        [
            (11, "mortgage", "loans", "Escrow Account xxxx was short", "एस्क्रो xxxx कम था"),
            (12, "mortgage", None, "No department named", "विभाग नहीं"),
            (13, None, "loans", "No product named", "उत्पाद नहीं"),
            (14, "mortgage", "loans", "escrow account XXXX was SHORT", "दूसरा पाठ"),
        ],
        "complaint_id long, product string, department string, complaint string, complaint_hindi string",
    )
    out = c.clean_stage(df)
    assert _rows(out, "complaint_id", "complaint", "complaint_hindi") == [(11, "escrow account was short", "एस्क्रो कम था")]


def test_dedupe_text_keeps_lowest_id_and_null_product_groups(spark):
    df = spark.createDataFrame(
        [(5, None, "Same"), (3, None, "same"), (4, "p", "same "), (9, "p", "same "), (1, "q", None), (2, "q", None)],
        "complaint_id long, product string, complaint string",
    )
    out = c.dedupe_text(c.lower_text(df)).select("product", "complaint", "complaint_id").collect()
    assert sorted(map(tuple, out), key=str) == sorted([(None, "same", 3), ("p", "same ", 4), ("q", None, 1)], key=str)


def test_profanity_masking(spark):
    lexicon = m.load_lexicon(spark.createDataFrame(
        [("en", "badword"), ("hi", "गाली"), ("en", " badword "), ("en", ""), (None, "x"), ("en", "Badword")],
        "language string, word string"))
    df = spark.createDataFrame(
        [(1, "this badword is bad badword, Badword", "यह गाली है"), (2, "clean text", "साफ़"), (3, None, None)],
        "complaint_id long, complaint string, complaint_hindi string",
    )
    out = {r[0]: (r[1], r[2]) for r in m.mask_lexicon(df, lexicon).select(
        "complaint_id", "abuse_free_complaint", "abuse_free_complaint_hindi").collect()}
    assert out[1] == ("this <abusive_data> is bad badword, <abusive_data>", "यह <गाल> है")
    assert out[2] == ("clean text", "साफ़")
    assert out[3] == (None, None)
    assert lexicon.count() == 3


def test_standardize_labels(spark):
    df = spark.createDataFrame(
        [("CREDIT reporting", "Fraud"), ("debt Collection", "Loans"), ("other financial service", "x"), ("Garden Tools", "Sales"),
         (None, "y")],
        "product string, department string",
    )
    out = _rows(c.standardize_labels(df), "product", "department")
    assert out == sorted([
        ("credit / debt management & repair services", "fraud"),
        ("credit / debt management & repair services", "loans"),
        ("garden tools", "sales"),
    ])


def test_drop_rules_keep_rows_with_null_dates(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2020, 1, 5), dt.date(2020, 1, 4)), (2, None, dt.date(2020, 1, 1)), (3, dt.date(2020, 1, 1), None),
         (4, dt.date(2999, 1, 1), None)],
        "complaint_id long, date_received date, date_resolved date",
    )
    out = q.drop_future_dates(q.drop_inverted_dates(df), as_of="2024-12-31")
    assert _rows(out, "complaint_id") == [(2,), (3,)]


def test_required_sub_issue_treats_blank_as_present(spark):
    df = spark.createDataFrame(
        [(1, "Fraud or scam", None), (2, "Fraud or scam", ""), (3, "Fraud or scam", "  "), (4, "Other", None)],
        "complaint_id long, issue string, sub_issue string",
    )
    assert _rows(q.check_required_sub_issue(df), "complaint_id") == [(1,), (2,)]


def test_zipcode_rule(spark):
    df = spark.createDataFrame(
        [(1, "12345"), (2, "12345-6789"), (3, "123XX"), (4, "1234"), (5, " 12345"), (6, "N/A"), (7, None), (8, "12345\n")],
        "complaint_id long, zipcode string",
    )
    assert _rows(q.check_zipcode(df), "complaint_id") == [(3,), (4,), (5,), (6,), (8,)]


# Invented personal data.
@pytest.mark.parametrize("text,expected", [
    ("call 415-555-0134 or (415) 555-0134 now", "call <phone_number> or <phone_number> now"),
    ("call 4155550134 now", "call <phone_number> now"),
    ("write to a.b@mail.example, please", "write to <email_address>, please"),
    ("ssn 219-09-9999, ein 12-3456789", "ssn <ssn_tin>, ein <ein>"),
    ("card 4111 1111 1111 1111 and 3782 822463 10005", "card <credit_card_number> and <credit_card_number>"),
    ("routing 021000021 account 1234567890123", "routing <bank_routing_number> account <bank_account_number>"),
    ("on 2024-03-09, 3/9/2024 and March 9, 2024", "on <date>, <date> and <date>"),
    ("born on 3/9/1980 here", "born on <dates_of_birth> here"),
    ("passport C1234567 shown", "passport <passport_number> shown"),
    ("paid $1,250.00 and {$30.00} today", "paid <money> and <money> today"),
    ("lives at 12 Old Mill Road, Springfield, IL 62701", "lives at <home_address>"),
    ("an Asian woman, Puerto Rican", "an <race> <gender>, <ethnicity>"),
    ("waited 10 days, 3 calls; version 2.5.1          end", "waited 10 days, 3 calls; version 2.5.1          end"),
    ("the manual says nobody may borrow 7 times", "the manual says nobody may borrow 7 times"),
    (None, None),
])
def test_personal_data(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(mask_pii("t")).first()[0] == expected


def test_intake_masks_every_number(spark):
    df = spark.createDataFrame([("took 12 days and 3,5 calls, account 12345678",)], "t string")
    assert df.select(mask_pii_intake("t")).first()[0] == (
        "took <transaction_amounts> days and <transaction_amounts> calls, account <bank_account_numbers>")


def test_pronouns(spark):
    df = spark.createDataFrame([("He said her's was there, HIMSELF at hershey",)], "t string")
    assert df.select(mask_pronouns("t")).first()[0] == "<gender> said <gender>'s was there, <gender> at hershey"


def _scrub_stepwise(text):
    """The scrub as specified: collapse whitespace after each of the four steps."""
    import re

    def collapse(x):
        return re.sub(r"[\s\x1c-\x1f\x85]+", " ", x)

    text = collapse(re.sub(r"[\\/\n\t]", "", text))
    text = collapse(re.sub(r"(?<!\w)[xX]{2,}\w*", "", text))
    text = collapse(re.sub(r"""[!"#%&'()*+,\-./:;=?@\[\]^_`|~]""", " ", text))
    text = collapse(re.sub(r"[xX]{2,}", " ", text))
    return text.strip(" ")


def test_scrub_matches_stepwise_definition_on_random_text(spark):
    import random

    rnd = random.Random(7)
    alphabet = list("xXab1 \t\n\r/\\.,;é_-{}$<>") + [" ", " "]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 20))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = dict(df.select("i", scrub_redactions("t")).collect())
    assert got == {i: _scrub_stepwise(t) for i, t in enumerate(texts)}


def test_guarded_pii_rules_equal_the_plain_fold(spark, sf001):
    from murmur.functions.pii import BATCH_RULES, INTAKE_RULES, _fold

    texts = spark.read.parquet(f"{sf001}/complaints_raw.parquet").select("complaint_id", "complaint")
    extra = spark.createDataFrame(
        # Made-up personal data for the test: digit-free e-mail, long runs of dots and spaces.
        [(-1, "write to jane@mail.example ..........   now"), (-2, "a - - - - - - - - - - b"), (-3, None)],
        "complaint_id long, complaint string")
    rows = texts.unionByName(extra)
    for rules, fn in ((BATCH_RULES, mask_pii), (INTAKE_RULES, mask_pii_intake)):
        got = rows.select("complaint_id", fn("complaint").alias("a"), _fold(rows["complaint"], rules).alias("b"))
        assert got.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_strict_dates_fail_on_a_bad_value(spark):
    good = spark.createDataFrame([("2024-02-29",), (None,)], "date_sent_to_company string")
    assert [r[0] for r in q.parse_dates(good).collect()] == [dt.date(2024, 2, 29), None]
    bad = good.union(spark.createDataFrame([("2023-02-29",)], "date_sent_to_company string"))
    assert [r[0] for r in q.parse_dates(bad, strict=False).collect()] == [dt.date(2024, 2, 29), None, None]
    with pytest.raises(Exception, match="holds no date"):
        q.parse_dates(bad).collect()


def test_stripping_keeps_every_kind_of_white_space(spark):
    from murmur.functions.text import strip_non_alphanumeric

    df = spark.createDataFrame([("a\u00a0b, c\u00e9!",)], "t string")
    assert df.select(strip_non_alphanumeric("t")).first()[0] == "a\u00a0b c"
