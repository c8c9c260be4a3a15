"""Packing of documents into fixed-length training sequences, by dominance reduction and
best fit.

Lengths are whole numbers up to the capacity, so an instance of any size is a histogram of
at most `capacity` entries, and only that histogram is solved on the driver. The pieces
themselves are numbered within their length on the executors and joined with the solution.

Dominance reduction after Martello and Toth: the set {s, k} dominates every other set that
holds s when k fills the rest of the sequence, or when k is the largest length that fits
beside s and no two would fit. Such sets are part of some best packing and are fixed at once,
which shrinks the instance. What remains is packed by best fit, longest pieces first.

Defined results: a missing text counts as empty and yields its end-of-text id. Repeated rows
are packed each for itself. An empty table gives an empty result. Columns other than the id
and the text are ignored.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.storage import stage
from murmur.llm.tokens import END_OF_TEXT, encoder, rank_file
from murmur.operators.ordering import bucket_bits, hash_bucket, running_before

CAPACITY = 1024


class Placement(NamedTuple):
    """Where the pieces of one length with the ranks `first_rank` to `last_rank` go:
    `per_sequence` of them, from `offset` on, in each sequence from `first_sequence` on."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


class _Packing:
    """A packing in the making; sequences with equal contents are handled as one range."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {length: n for length, n in counts.items() if n}
        self.lengths = sorted(self.left)
        self.capacity = capacity
        self.done = dict.fromkeys(self.left, 0)
        self.sequences = 0
        self.placements: list[Placement] = []

    def new_sequences(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def place(self, length: int, n: int, first_sequence: int, per_sequence: int, offset: int) -> None:
        rank = self.done[length]
        self.placements.append(Placement(length, rank, rank + n - 1, first_sequence, per_sequence, offset))
        self.done[length] += n
        self.left[length] -= n
        if not self.left[length]:
            self.lengths.remove(length)

    def partner(self, length: int) -> int | None:
        """The length k for which {length, k} dominates; 0 if nothing fits; None if no such set."""
        rest = self.capacity - length
        others = [k for k in self.lengths[:3] for _ in range(min(2, self.left[k] - (k == length)))][:2]
        if not others or others[0] > rest:
            return 0
        largest = self.lengths[bisect.bisect_right(self.lengths, rest) - 1]
        if largest == length and self.left[length] < 2:
            largest = self.lengths[self.lengths.index(length) - 1]
        return largest if largest == rest or len(others) < 2 or sum(others) > rest else None

    def reduce(self) -> None:
        for length in reversed(list(self.lengths)):
            while self.left[length] and (other := self.partner(length)) is not None:
                n = self.left[length]
                if other == length:
                    self.place(length, n // 2 * 2, self.new_sequences(n // 2), 2, 0)
                    continue
                n = min(n, self.left[other]) if other else n
                first = self.new_sequences(n)
                self.place(length, n, first, 1, 0)
                if other:
                    self.place(other, n, first, 1, length)

    def best_fit(self) -> None:
        free: dict[int, list[tuple[int, int]]] = {}  # free places -> ranges (first sequence, how many)
        for length in reversed(list(self.lengths)):
            while n := self.left[length]:
                room = min((r for r in free if r >= length), default=self.capacity)
                per = room // length
                if room not in free:
                    free[room] = [(self.new_sequences(-(-n // per)), -(-n // per))]
                first, many = free[room].pop()
                if not free[room]:
                    del free[room]
                full = min(many, n // per)
                if not full:
                    full, per = 1, n
                self.place(length, full * per, first, per, self.capacity - room)
                free.setdefault(room - per * length, []).append((first, full))
                if many > full:
                    free.setdefault(room, []).append((first + full, many - full))


def solve(counts: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Pack `counts` (length -> how many pieces) into as few sequences as the method can."""
    packing = _Packing(counts, capacity)
    packing.reduce()
    packing.best_fit()
    return packing.placements


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of one document; only the first may be shorter."""
    first = (length - 1) % capacity + 1 if length else 0
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_OF_TEXT,
                 ranks: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for the pieces of all documents, each
    document being the ids of its text and the end id."""
    path, end = rank_file(ranks), end_id.to_bytes(4, "little")

    def cut_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(path).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end
                rows += [(doc_id, i, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]))
                         for i, (start, length) in enumerate(cut(len(ids) // 4, capacity))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    # ids travel as text, since pandas turns long columns with missing values into floats
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        cut_all, "doc_id string, piece int, start long, length long, ids_crc32 long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to a written table of pieces (doc_id, piece, length, ...)."""
    spark = pieces.sparkSession
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    placements = spark.createDataFrame(
        solve(counts, capacity),
        "length long, first_rank long, last_rank long, first_sequence long, per_sequence long, place long")
    order = F.xxhash64("doc_id", "piece")
    bucket = hash_bucket(order, bucket_bits(sum(counts.values())))
    ranked = running_before(pieces.withColumn("_bucket", bucket).withColumn("_one", F.lit(1)), ["length"], "_bucket",
                            [order, F.col("doc_id"), F.col("piece")], "_one", "_rank")
    after = F.col("_rank") - F.col("first_rank")
    # at most a few entries for each length up to the capacity, so the broadcast is bounded
    placed = ranked.join(F.broadcast(placements.withColumnRenamed("length", "_length")),
                         (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")))
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(after / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("place") + after % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_OF_TEXT,
                   ranks: str | None = None) -> DataFrame:
    """One row per piece of every document, with its place in the packed sequences."""
    return pack(stage(token_pieces(docs, capacity, end_id, ranks), "pieces"), capacity)
