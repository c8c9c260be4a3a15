"""Removal of passages that repeat across documents, by hashing their lines.

Texts are split into pieces: lines, within a line its sentences, and within a sentence before
each capitalised word, so that a passage pasted into the middle of a line is still seen. A piece
of at least `UNIT_WORDS` words is a unit. A shorter one says little alone, so it is taken together
with the pieces after it, and again with those before it, until there are as many words. So every
piece of a repeated passage lies in a unit that repeats, up to the passage's ends, however short
its lines are or however many capitals it has.

A unit is normalised (case, white space), and the digests of all units are grouped over the whole
corpus. The occurrence in the document with the smallest id, and there the first one, stays. All
later ones are candidates; they are removed where candidates without a piece between them add up
to a passage of at least `min_words` words, so that short phrases in common use are left alone.
What was removed is kept as (start, length) in characters of the original text.

Defined results: a missing text stays missing, an empty one empty. Rows without an id rank
last. Rows that share an id count as one document, so exact copies of a row all keep their
text. Columns of the input are kept, except `text`, and `removed` and `removed_words`, which
replace columns of the same name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.storage import stage
from murmur.llm.words import hash_words

MIN_WORDS = 40
UNIT_WORDS = 4
NO_ID = 2**63 - 1
_ENDS = re.compile(r"(?<=[.!?])\s+|\s*\n\s*|\s+(?=[^\W\d_a-z])")
_UNITS = "doc_id long, row long, start int, length int, words int, digest long, again boolean"


def units(text: str | None) -> list[tuple[int, int, int, bytes]]:
    """(start, length, words, normalised text) of all units, in order of their start."""
    pieces, start = [], 0
    if not text:
        return []
    bounds = [m.span() for m in _ENDS.finditer(text)]
    for end, after in [*bounds, (len(text), len(text))]:
        if after < len(text) and text[end - 1] not in ".!?" and "\n" not in text[end:after]:
            if not text[after].isupper() or text[after + 1:after + 2].isupper():
                continue  # no capitalised word: the piece goes on
        if words := text[start:end].lower().split():
            pieces.append((start, end, words))
        start = after
    spans = set()
    for i, (_, _, words) in enumerate(pieces):
        for step in (1, -1):
            last, count = i, len(words)
            while count < UNIT_WORDS and 0 <= last + step < len(pieces):
                last += step
                count += len(pieces[last][2])
            if count >= UNIT_WORDS:
                spans.add((min(i, last), max(i, last)))
    out = []
    for first, last in sorted(spans):
        words = [word for piece in pieces[first:last + 1] for word in piece[2]]
        start = pieces[first][0]
        out.append((start, pieces[last][1] - start, len(words), " ".join(words).encode("utf-8", "surrogatepass")))
    return out


def _hashed_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.iloc[at:at + 1000]
            found = [units(text) for text in part["text"]]
            counts = [len(own) for own in found]
            flat = [unit for own in found for unit in own]
            if not flat:
                continue
            start, length, words, texts = zip(*flat)
            doc = np.repeat(np.arange(len(part)), counts)
            digest = hash_words(list(texts)).view(np.int64)
            yield pd.DataFrame({
                "doc_id": part["doc_id"].to_numpy()[doc], "row": part["row"].to_numpy()[doc],
                "start": start, "length": length, "words": words, "digest": digest,
                "again": pd.DataFrame({"doc": doc, "digest": digest}).duplicated().to_numpy(),
            })


def cut_passages(text: str, flat: np.ndarray, min_words: int) -> tuple[str, list[dict], int]:
    """The text without its repeated passages, what was removed, and how many words.
    `flat` holds start, length and words of each repeated unit, in order of appearance."""
    removed, total = [], 0
    runs: list[list[int]] = []
    for start, length, _ in flat.reshape(-1, 3).tolist():
        if runs and not text[runs[-1][1]:start].strip():
            runs[-1][1] = max(runs[-1][1], start + length)
        else:
            runs.append([start, start + length])
    kept, last = [], 0
    for start, end in runs:
        words = len(text[start:end].split())
        if words >= min_words:
            removed.append({"start": start, "length": end - start})
            total += words
            kept.append(text[last:start])
            last = end
    kept.append(text[last:].lstrip(" ") if last else text)
    return "".join(kept), removed, total


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` (doc_id, text, ...) with repeated passages removed from `text`, and the columns
    `removed` (array of start and length) and `removed_words`."""
    row = F.xxhash64("doc_id", "text")
    found = stage(
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), row.alias("row"), "text")
        .mapInPandas(_hashed_units, _UNITS), "units")
    repeated = stage(
        found.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.max("again").alias("twice"))
        .where("first < last or twice").select("digest", "first"), "repeated")
    later = found.join(repeated, "digest").where("doc_id > first or again").select("row", "start", "length", "words").distinct()
    passages = stage(
        later.groupBy("row").agg(F.sum("words").alias("words"), F.sort_array(F.collect_list(F.struct("start", "length", "words"))).alias("units"))
        .where(F.col("words") >= min_words)
        .select("row", F.flatten(F.transform("units", lambda u: F.array(u["start"], u["length"], u["words"]))).alias("units")),
        "passages")

    @F.pandas_udf("text string, removed array<struct<start: int, length: int>>, removed_words int")
    def cleaned(texts: pd.Series, flat: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(t, [], 0) if t is None or f is None else cut_passages(t, np.asarray(f), min_words)
                             for t, f in zip(texts, flat)], columns=["text", "removed", "removed_words"])

    own = [c for c in docs.columns if c not in ("removed", "removed_words")]
    joined = (docs.select(*own, row.alias("__row"))
              .join(passages.select(F.col("row").alias("__row"), F.col("units").alias("__units")), "__row", "left")
              .withColumn("__clean", cleaned("text", "__units")))
    return joined.select(*[F.col("__clean.text") if c == "text" else F.col(c) for c in own],
                         "__clean.removed", "__clean.removed_words")
