"""Scores of texts under a trigram model with Katz backoff that is counted on the corpus itself.

Tokens are the words of a text, A to Z lower-cased, and one end. A token's probability rests on
the two before it; two starts stand before each text. Every distinct trigram, pair and word is
counted. Counts up to five are discounted after Good and Turing. The mass set free in a context
goes to the tokens never seen there, in proportion to their probability in the context that is
one word shorter, with a weight that makes each context sum to one exactly. Words back off to
one class of unknown words in the same way.

Counts, and the weights of each context, are tables that are dealt out by their keys, so their size
isn't bounded by a machine's memory. A frequent context is summed where its rows are before its sums
meet, and its rows are spread over tasks when its weights are joined to them.

Defined results: a missing text counts as empty and has one token, its end. Equal rows get equal
scores. Rows without an id are trained on. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.storage import stage
from murmur.llm.words import hash_windows, hash_words, split_words

DISCOUNTED = 5
CHUNK_TOKENS = 500_000
END = hash_words([b" "])  # no word has a space
STARTS = np.repeat(hash_words([b"  "]), 2)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows, their trigrams (u, v, w), the keys of these, and the place of each one's row."""
    for batch in batches:
        texts, first, size = [], 0, 0
        for i, text in enumerate(batch["text"]):
            texts.append(np.concatenate([STARTS, hash_words(split_words(text)), END]))
            size += len(texts[-1])
            if size >= CHUNK_TOKENS or i == len(batch) - 1:
                words = np.concatenate([np.stack([t[:-2], t[1:-1], t[2:]]) for t in texts], axis=1)
                keys = np.concatenate([hash_windows(t, 3) for t in texts])
                yield batch.iloc[first:i + 1], words.view(np.int64), keys.view(np.int64), np.repeat(np.arange(len(texts)), [len(t) - 2 for t in texts])
                texts, first, size = [], i + 1, 0


def count_trigrams(docs: DataFrame) -> DataFrame:
    """(key, u, v, w, n) for every distinct trigram of `docs` (text, held_out); `n` is how often it
    occurs in texts that aren't held out."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words, keys, text in _chunks(batches):
            distinct, at, place = np.unique(keys, return_index=True, return_inverse=True)
            n = np.bincount(place, ~rows["held_out"].to_numpy(bool)[text], len(distinct)).astype(np.int64)
            yield pd.DataFrame({"key": distinct, "u": words[0][at], "v": words[1][at], "w": words[2][at], "n": n})

    return docs.select("text", "held_out").mapInPandas(counted, "key long, u long, v long, w long, n long").groupBy("key").agg(
        *[F.first(c).alias(c) for c in "uvw"], F.sum("n").alias("n"))


def good_turing(n: np.ndarray) -> np.ndarray:
    """Factors for the counts 0 to 6 from how many things occur 1 to 6 times; 6 stands for all above 5.
    Where the counts are too few or uneven for Good-Turing, a constant is subtracted instead."""
    factors = np.ones(DISCOUNTED + 2)
    r = np.arange(1, DISCOUNTED + 1)
    if (n > 0).all():
        cut = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
        found = ((r + 1) * n[1:] / n[:-1] / r - cut) / (1 - cut) if cut < 1 else np.zeros(DISCOUNTED)
        if ((found > 0) & (found < 1)).all():
            factors[1:-1] = found
            return factors
    factors[1:-1] = (r - max(0.1, n[0] / max(1.0, n[0] + 2 * n[1]))) / r if n[0] else 1 - 0.1 / r
    return np.maximum(factors, 0.05)


def _discounted(counts: DataFrame) -> Column:
    """The discounted count for the column `n`."""
    found = dict(counts.where(F.col("n").between(1, DISCOUNTED + 1)).groupBy("n").count().collect())
    factors = good_turing(np.array([found.get(r, 0) for r in range(1, DISCOUNTED + 2)], float))
    factor = F.array(*[F.lit(float(f)) for f in factors])[F.least("n", F.lit(DISCOUNTED + 1)).cast("int")]
    return F.col("n") * factor


def back_off(counts: DataFrame, context: list[str]) -> DataFrame:
    """`counts` with `p`, the probability of a token in a shorter context, replaced by that in `context`."""
    kept = _discounted(counts)
    left = F.greatest(1 - F.col("kept") / F.col("total"), 0.5 / (F.col("total") + 1))
    weights = counts.where("n > 0").groupBy(*context).agg(
        F.sum("n").alias("total"), F.sum(kept).alias("kept"), F.sum("p").alias("covered")).select(
        *context, ((1 - left) / F.col("kept")).alias("scale"), (left / F.greatest(1 - F.col("covered"), F.lit(1e-12))).alias("backoff"))
    p = F.when(F.col("n") > 0, F.col("scale") * kept).otherwise(F.coalesce("backoff", F.lit(1.0)) * F.col("p"))
    return counts.join(weights, context, "left").select(*[p.alias(c) if c == "p" else F.col(c) for c in counts.columns])


def trigram_probabilities(trigrams: DataFrame) -> tuple[DataFrame, int]:
    """(key, u, v, w, total, n, p, base) for all of `trigrams` (key, u, v, w, n), and the number of
    tokens counted. `total` is how often the word w occurs, `base` its smoothed probability."""
    pairs = stage(trigrams.groupBy("v", "w").agg(F.sum("n").alias("n")), "pairs")
    words = stage(pairs.groupBy("w").agg(F.sum("n").alias("n")), "words")
    kept = _discounted(words)
    tokens, types, mass = words.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.sum(kept)).first()
    tokens, mass = tokens or 0, mass or 0.0
    unknown = max(1 - mass / max(1, tokens), 0.5 / (tokens + 1))  # probability of the class of unknown words
    p = F.when(F.col("n") > 0, kept * ((1 - unknown) / mass if mass else 0.0)).otherwise(F.lit(float(unknown)))
    base = (F.col("n") + 0.5) / (tokens + 0.5 * ((types or 0) + 1))
    words = words.select("w", F.col("n").alias("total"), p.alias("p"), base.alias("base"))
    pairs = stage(back_off(stage(pairs.join(words, "w"), "pair-words"), ["v"]), "pair-probabilities")
    return back_off(stage(trigrams.join(pairs.drop("n"), ["v", "w"]), "trigram-pairs"), ["u", "v"]), tokens


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of `docs`
    (doc_id, text); the model learns from the rows that aren't held out. Scores are log10
    probabilities; `base_score` is that of smoothed unigrams."""
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model, tokens = trigram_probabilities(stage(count_trigrams(rows), "trigrams"))

    def used(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own, _, keys, text in _chunks(batches):
            yield pd.DataFrame({"key": keys, "row": own["row"].to_numpy()[text]})

    scored = rows.select("row", "text").mapInPandas(used, "key long, row long").join(
        model.select("key", (F.col("w") == int(END.view(np.int64)[0])).cast("long").alias("ends"), (F.col("total") > 0).cast("long").alias("known"),
                     F.log10("base").alias("base"), F.log10("p").alias("p")), "key")
    sums = scored.groupBy("row").agg(F.sum("ends").alias("copies"), F.count("*").alias("n_tokens"), F.sum("known").alias("n_known"),
                                     F.sum("base").alias("base_score"), F.sum("p").alias("score"))
    each = [(F.col(c) / F.col("copies")).alias(c) for c in ("base_score", "score")]
    each += [F.expr(f"{c} div copies").alias(c) for c in ("n_tokens", "n_known")]
    return rows.select("doc_id", "row", "held_out").join(sums.select("row", *each), "row").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
