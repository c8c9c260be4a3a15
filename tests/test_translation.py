"""Word-by-word translation against a plain version, on made-up rows and on the tables."""

from __future__ import annotations

import os
from collections import Counter

import regex

from murmur.operators.translation import translate
from murmur.plans import curation

TOKEN = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def plain(text, glossary, max_tokens=512):
    best = {}
    for english, hindi, weight in glossary:
        if english is not None and hindi is not None and hindi.strip():
            best.setdefault(english.lower(), []).append((-weight, hindi))
    if text is None:
        return None
    found = list(TOKEN.finditer(text))
    if len(found) > max_tokens:
        text = text[:found[max_tokens - 1].end()]
    return TOKEN.sub(lambda m: min(best[m[0].lower()])[1] if m[0].lower() in best else m[0], text)


def test_each_word_by_its_best_entry(spark):
    glossary = [("bank", "\u092c\u0948\u0902\u0915", 5), ("bank", "\u092c\u0948\u0902\u0915", 5), ("Bank", "\u0915\u093f\u0928\u093e\u0930\u093e", 5), ("the", " ", 9),
                ("the", None, 9), ("fee", " \u0936\u0941\u0932\u094d\u0915", 1), ("fee ", "no", 7), ("two words", "no", 7), (None, "no", 7), ("caf\u00e9", "\u0915\u0948\u092b\u0947", 1), ("9", "\u096f", 1)]
    texts = ["The BANK\n\tof  fees, fee!", "bank", " -- bank's 9-9 (caf\u00e9)", "", None, "...", "bank", "\u00c9t\u00e9 Caf\u00c9 x_y bank_fee",
             "w " * 511 + "fee, bank", "- " + "fee\n" * 513, "fee " * 512 + " .", "fee " * 512 + "."]
    df = spark.createDataFrame(list(enumerate(texts)), "complaint_id long, complaint string")
    out = translate(df, spark.createDataFrame(glossary, "english string, hindi string, weight long")).collect()
    assert {r.complaint_id: r.complaint_translated for r in out} == {i: plain(t, glossary) for i, t in enumerate(texts)}
    assert len(out) == len(texts)
    short = translate(df, spark.createDataFrame(glossary, "english string, hindi string, weight long"), max_tokens=1).collect()
    assert {r.complaint_id: r.complaint_translated for r in short} == {i: plain(t, glossary, 1) for i, t in enumerate(texts)}


def test_whole_table(spark, data_root):
    odd = os.path.join(data_root, "odd")
    glossary = [tuple(r) for r in spark.read.parquet(f"{odd}/glossary.parquet").select("english", "hindi", "weight").collect()]
    rows = spark.read.parquet(f"{odd}/complaints_raw.parquet").select("complaint_id", "complaint").collect()
    best = {}
    for english, hindi, weight in glossary:
        if english is not None and hindi is not None and hindi.strip():
            best[english.lower()] = min(best.get(english.lower(), (0, "")), (-(weight or 0), hindi))
    entries = [(word, hindi, -weight) for word, (weight, hindi) in best.items()]
    seen = {text: plain(text, [e for e in entries if text and e[0] in text.lower()]) for text in {r.complaint for r in rows}}
    got = Counter(map(tuple, curation.translate_text(spark, odd).collect()))
    assert got == Counter((r.complaint_id, seen[r.complaint]) for r in rows)
