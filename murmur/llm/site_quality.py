"""Document quality from the text and from where it was found, by hierarchical empirical Bayes.

1. A logistic classifier over hashed words and a few traits of the text gives every document a
   probability. It is fitted on at most `max_fit` labelled documents.
2. Probabilities are summed per path and per host. A host's rate is drawn toward the global
   rate, and a path's rate toward its host's, as if `strength` further documents had been seen
   there. The strength is estimated from how much more the hosts differ than they would by chance.
3. A document's log-odds are moved by how far its path's rate lies from the global one. Both rates
   leave the document itself out, so one alone on its site stays where it is.

Defined results: a missing text has no words and is judged by its traits and its path. Missing
hosts and paths are groups of their own. Labels without a document, or with a missing value,
are left out, and of rows that share a labelled id one is learnt from; without any labels the
probability is 0.5. Equal rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.quality_rules import SYMBOLS, repeated_words
from murmur.llm.storage import stage
from murmur.llm.words import hash_words, split_words

BUCKETS = 2**20
MAX_FIT = 20_000
TRAITS = 8  # the last buckets


def features(text: str | None) -> np.ndarray:
    """Buckets of the distinct words, and of the traits that hold."""
    raw = split_words(text, lower=False)
    n, text = max(1, len(raw)), text or ""
    capitals = sum(map(bytes.isupper, raw))
    symbols = sum(text.count(c) for c in SYMBOLS) + text.count("!")
    repeated = repeated_words(raw)
    traits = [len(raw) < 50, len(raw) < 20, 10 * symbols > n, 3 * symbols > n, 2 * capitals > n, 10 * repeated > n, 2 * repeated > n, True]
    words = np.unique(hash_words([w.lower().strip(b".,;:!?\"'()") for w in raw]) % np.uint64(BUCKETS - TRAITS))
    return np.concatenate([words.astype(np.int32), BUCKETS - TRAITS + np.flatnonzero(traits).astype(np.int32)])


def fit(rows: list[np.ndarray], labels: np.ndarray, steps: int = 200, penalty: float = 1e-5, chance: float = 2.0) -> np.ndarray:
    """Weights of a logistic model over buckets. A bucket counts by how far its labels lie from
    chance, in standard deviations beyond `chance`; the others get no weight, so that the many
    words seen once don't learn the labels by heart."""
    weights = np.zeros(BUCKETS)
    if not len(rows):
        return weights
    rate = labels.mean()
    seen, positive = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for buckets, label in zip(rows, labels):  # a row's buckets are distinct
        seen[buckets] += 1
        positive[buckets] += label
    away = (positive - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1)
    scale = np.sign(away) * np.maximum(0, np.abs(away) - chance)
    scale /= max(1e-9, np.abs(scale).max())
    scale[-1] = 1  # the trait that always holds
    used = np.flatnonzero(scale)
    telling = [buckets[scale[buckets] != 0] for buckets in rows]
    flat, row = np.searchsorted(used, np.concatenate(telling)), np.repeat(np.arange(len(rows)), [len(t) for t in telling])
    scale = scale[used]
    own, squares = np.zeros(len(used)), np.full(len(used), 1e-8)
    for _ in range(steps):
        score = np.bincount(row, (own * scale)[flat], len(rows))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        gradient = np.bincount(flat, error[row], len(used)) * scale / len(rows) + penalty * own
        squares += gradient**2
        own -= 0.5 * gradient / np.sqrt(squares)
    weights[used] = own * scale
    return weights


def document_evidence(docs: DataFrame, labels: DataFrame, targets: list[str], max_fit: int = MAX_FIT) -> DataFrame:
    """`docs` with a column `<target>_logit` for every 0/1 column in `targets` of `labels` (doc_id, ...)."""
    spark = docs.sparkSession
    chosen = labels.dropna(subset=["doc_id", *targets]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_fit)
    buckets = F.pandas_udf(lambda texts: texts.map(lambda t: features(t).tobytes(), na_action=None), "binary")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", *targets)), "doc_id")  # at most max_fit rows
    fitted = sample.select("doc_id", F.struct(buckets("text").alias("x"), *targets).alias("s")).groupBy("doc_id").agg(
        F.min("s").alias("s")).orderBy("doc_id").select("s.*").toPandas()
    x = [np.frombuffer(row, np.int32) for row in fitted["x"]]
    weights = spark.sparkContext.broadcast(
        np.stack([fit(x, fitted[t].to_numpy(float)) for t in targets]).astype(np.float32))

    @F.pandas_udf(", ".join(f"{t}_logit double" for t in targets))
    def logits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            scores = [weights.value[:, features(text)].sum(axis=1, dtype=np.float64) for text in texts]
            yield pd.DataFrame(np.array(scores).reshape(-1, len(targets)), columns=[f"{t}_logit" for t in targets])

    own = [c for c in docs.columns if c not in {f"{t}_logit" for t in targets}]
    return docs.select(*own, logits("text").alias("__logits")).select(*own, "__logits.*")


def prior(hosts: int, n: int | None, total: float | None, squares: float | None, between: float | None, sizes: float | None) -> tuple[float, float]:
    """The global rate, and the strength of a beta prior for the rates of hosts, from sums over all documents: their
    number and probabilities, the squares of these, and over hosts the squares of sums and of numbers."""
    if not n:
        return 0.5, 1.0
    rate = min(max(total / n, 1e-6), 1 - 1e-6)
    spread = between - total * total / n  # of the hosts' means
    chance = (squares - between) / (n - hosts) if n > hosts else spread / max(1, hosts - 1)  # variance within hosts
    variance = max(0.0, spread - (hosts - 1) * chance) / max(1e-9, n - sizes / n)
    return rate, min(max(rate * (1 - rate) / max(variance, 1e-9) - 1, 1.0), 1e6)


def site_posteriors(evidence: DataFrame, logit: str, host: str, path: str) -> DataFrame:
    """`evidence` with `<target>_probability`: the document's evidence moved by its site's."""
    name = logit.removesuffix("_logit") + "_probability"
    probability = 1 / (1 + F.exp(-F.col(logit)))
    paths = stage(evidence.groupBy(F.col(host).alias("__host"), F.col(path).alias("__path")).agg(
        F.count("*").alias("n"), F.sum(probability).alias("total"), F.sum(probability * probability).alias("squares")), "paths")
    hosts = stage(paths.groupBy(F.col("__host").alias("__of")).agg(
        F.sum("n").alias("host_n"), F.sum("total").alias("host_total"), F.sum("squares").alias("squares")), "hosts")
    rate, strength = prior(*hosts.agg(F.count("*"), F.sum("host_n"), F.sum("host_total"), F.sum("squares"), F.sum(F.pow("host_total", F.lit(2)) / F.col("host_n")),
                                      F.sum(F.pow(F.col("host_n").cast("double"), F.lit(2)))).first())
    sums = stage(paths.drop("squares").join(hosts.drop("squares"), F.col("__host").eqNullSafe(F.col("__of"))).drop("__of"), "sites")
    host_rate = (F.col("host_total") - probability + strength * rate) / (F.col("host_n") - 1 + strength)
    path_rate = (F.col("total") - probability + strength * host_rate) / (F.col("n") - 1 + strength)
    shift = F.log(path_rate / (1 - path_rate)) - float(np.log(rate / (1 - rate)))
    own = [c for c in evidence.columns if c != name]
    same = evidence[host].eqNullSafe(sums["__host"]) & evidence[path].eqNullSafe(sums["__path"])
    return evidence.join(sums, same).select(*own, (1 / (1 + F.exp(-F.col(logit) - shift))).alias(name))


def classify_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                     max_fit: int = MAX_FIT) -> DataFrame:
    """(doc_id, host, path, quality_probability, toxic_probability, kept) for every document; kept
    are documents that are more likely good than not, and not toxic."""
    judged = stage(document_evidence(docs.select("doc_id", host, path, "text"), labels, ["quality", "toxic"], max_fit).drop("text"), "evidence")
    for logit in ("quality_logit", "toxic_logit"):
        judged = site_posteriors(judged, logit, host, path)
    return judged.select("doc_id", host, path, "quality_probability", "toxic_probability",
                         F.expr("quality_probability >= 0.5 and toxic_probability < 0.5").alias("kept"))
