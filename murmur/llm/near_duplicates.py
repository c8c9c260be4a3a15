"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

A document's set holds the hashes of its distinct five-word shingles (a shorter text is one
shingle). Documents whose sets have a Jaccard similarity at or above the threshold are
linked, and each connected component keeps the document with the smallest id.

1. Every text is hashed once. Each of `PERMUTATIONS` random permutations yields both its
   minimum and its maximum, so a signature of 288 values costs 144 evaluations. The values
   per band follow from the threshold, so that a pair exactly at it is missed with a chance
   of at most `MISSED`: 8 values at 0.85 (about 1 in 100,000), 6 at 0.8 (1 in 2 million).
2. Texts with equal sets form a class, which goes on as one member.
3. Members that share a band value, directly or through others, form a candidate group.
4. Within a group all members are compared on their full sets through an inverted index.
   Groups are cut into blocks, and each pair of blocks is a task of bounded size. Only the
   links of a spanning forest leave a task, so a group of n copies never yields n^2 rows.

Defined results: a missing text, or one without words, has an empty set and is linked with
nothing. A row without an id is kept and has no component. Rows that share an id count as
one document. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.components import connected_components
from murmur.llm.storage import stage
from murmur.llm.words import hash_windows, hash_words, mix, split_words

SHINGLE_WORDS = 5
PERMUTATIONS = 144
MISSED = 2e-5
BLOCK_MEMBERS = 1000
BLOCK_SHINGLES = 1_000_000
FILTER_BITS = 26  # 8 MB in every task

_draw = np.random.RandomState(7)
_FACTORS = (_draw.randint(0, 2**31, PERMUTATIONS).astype(np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _draw.randint(0, 2**31, PERMUTATIONS).astype(np.uint32)[:, None]


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of one text."""
    return np.unique(hash_windows(hash_words(split_words(text)), SHINGLE_WORDS))


def band_values(percent: int) -> int:
    """The most values per band that miss a pair at the threshold with a chance of `MISSED` at most."""
    total = 2 * PERMUTATIONS
    return max((k for k in range(1, total + 1) if total % k == 0 and (1 - (percent / 100) ** k) ** (total // k) <= MISSED), default=1)


def min_max_bands(shingles: np.ndarray, size: int) -> np.ndarray:
    """Band values, of `size` values each, of the min-max signature of a non-empty set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(PERMUTATIONS, 2**32 - 1, np.uint32)
    high = np.zeros(PERMUTATIONS, np.uint32)
    for start in range(0, len(values), 512):  # pieces that stay in the processor's cache
        permuted = values[start:start + 512] * _FACTORS + _SHIFTS
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    rows = np.concatenate([low, high]).astype(np.uint64).reshape(size, -1)
    bands = np.arange(rows.shape[1], dtype=np.uint64)
    for row in rows:
        bands = mix(bands + row)
    return bands.view(np.int64)


_SIGNATURE = "n_shingles long, digest binary, bands array<long>"


def _signature(size: int):
    @F.pandas_udf(_SIGNATURE)
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                shingles = shingle_set(text)
                if len(shingles):
                    out.append((len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                                min_max_bands(shingles, size)))
                else:
                    out.append((0, None, None))
            yield pd.DataFrame(out, columns=["n_shingles", "digest", "bands"])

    return sign


def link_sets(ids: list, sets: list[np.ndarray], blocks: list, percent: int) -> list[tuple]:
    """Links of a spanning forest over the sets whose similarity is at least `percent` / 100.
    When several blocks are given, only sets of different blocks are compared."""
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    owners = np.repeat(np.arange(n), sizes)
    _, shingle, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_shingle = owners[np.argsort(shingle, kind="stable")]
    first = np.cumsum(copies) - copies
    blocks = np.array(blocks)
    several = len(set(blocks)) > 1
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for i in range(n):
        own = shingle[ends[i] - sizes[i]:ends[i]]
        own = own[copies[own] > 1]
        if not len(own):
            continue
        lengths = copies[own]
        at = np.repeat(first[own] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        common = np.bincount(by_shingle[at], minlength=n)
        near = 100 * common >= percent * (sizes + sizes[i] - common)
        near[:i + 1] = False
        if several:
            near &= blocks != blocks[i]
        for j in np.flatnonzero(near):
            a, b = find(i), find(int(j))
            if a != b:
                root[b] = a
                links.append((ids[i], ids[j]))
    return links


def _texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """(row, text) of the rows of `docs` that may be among `members`, most of the others being left out by a Bloom
    filter of fixed size, so that not all texts are moved to find a few."""
    places = F.array(F.shiftrightunsigned("row", 64 - FILTER_BITS), F.col("row").bitwiseAND(2**FILTER_BITS - 1))
    words = members.select(F.explode(places).alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas()
    known = np.zeros(2 ** (FILTER_BITS - 6), np.int64)
    known[words["word"]] = words["bits"]
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @F.pandas_udf("boolean")
    def maybe(rows: pd.Series) -> pd.Series:
        row, found = rows.to_numpy(np.int64).view(np.uint64), True
        for bit in (row >> np.uint64(64 - FILTER_BITS), row & np.uint64(2**FILTER_BITS - 1)):
            found &= (shared.value.view(np.uint64)[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
        return pd.Series(found)

    return docs.select(F.xxhash64("doc_id", "text").alias("row"), "text").where(maybe("row"))


def _confirmed_links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """(a, b) links between members (row, node, component, n_shingles), confirmed on full sets."""
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    total = sizes.agg(F.greatest(F.sum("n") / BLOCK_MEMBERS, F.sum("total") / BLOCK_SHINGLES)).first()[0]
    packs = int(total or 0) + 1
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_MEMBERS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    placed = (
        members.join(sizes.select("component", blocks.alias("blocks")), "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "row", "node", "component", "block",
            # small groups share a task; a large one has a task for each pair of its blocks
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.col("component")).alias("task"),
            F.when(F.col("blocks") == 1, -1).otherwise(F.least("block", "other")).alias("low"),
            F.greatest("block", "other").alias("high"),
        )
    )
    texts = _texts_of(docs, members)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, group in rows.groupby("component", sort=False):
            if len(group) > 1:
                links += link_sets(group["node"].tolist(), [shingle_set(t) for t in group["text"]],
                                   group["block"].tolist(), percent)
        return pd.DataFrame(links, columns=["a", "b"])

    return placed.join(texts, "row").groupBy("task", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs` (doc_id, text)."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signature = _signature(band_values(percent))
    signed = stage(
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), signature("text").alias("s"))
        .select("doc_id", "row", "s.*"), "signatures")
    classes = stage(
        signed.where("doc_id is not null and digest is not null").groupBy("digest")
        .agg(F.min_by(F.struct("row", "bands", "n_shingles"), F.struct("doc_id", "row")).alias("first"),
             F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        .select("digest", "node", "copies", "first.*"), "classes")
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last")
    groups = connected_components(banded.join(shared, "band").select("a", F.col("node").alias("b")))
    members = stage(
        classes.select("node", "row", "n_shingles").join(groups, "node"), "members")
    linked = connected_components(_confirmed_links(docs, members, percent))
    found = stage(
        classes.join(linked, "node", "left").where("copies > 1 or component is not null")
        .select("digest", F.coalesce("component", "node").alias("component")), "components")
    component = F.coalesce("component", "doc_id")
    return signed.join(found, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of `docs` for each component: that with the smallest id, rows without one last. Every
    row counts by itself, also if it shares its id or has none; rows without words are kept."""
    rows = stage(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")  # written, so that the numbers stay
    found = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), percent)
    first = rows.select("__row", "doc_id").join(found.select(F.col("doc_id").alias("__row"), "component_id"), "__row").groupBy(
        "component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first"))
    return rows.join(first.select("first.__row"), "__row", "left_semi").select(docs.columns)
