"""Token ids in training order, as binary shards of fixed-length records.

Documents are cut into sequences of `RECORD_TOKENS` ids (16-bit, padded with the end id). Every sequence has
a number, its input split and its place there, and a keyed Feistel permutation of all such numbers gives
its position in a random order. It permutes a range of 4^k numbers, and positions outside the numbers in use
are permuted again until they fall inside (cycle walking). Each task writes one range of positions, in order,
as one shard. How many records the shards have then gives every sequence its slot, without gaps.

So texts are encoded once, and no copy of all ids is kept but the shards. Record r of a shard begins at byte
r * 2 * `RECORD_TOKENS`, and the table `index` beside the shards has the first slot of each, so a reader resumes
anywhere by arithmetic. A lost executor repeats its splits and shards; a shard appears under its name only
when it is complete.

Defined results: a missing text counts as empty and has one sequence, of end ids. Repeated rows are sequences of
their own. An empty table gives no shards. Other columns are ignored. The order depends on how the input is split.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.storage import stage
from murmur.llm.tokens import END_OF_TEXT, encoder, rank_file
from murmur.session import scratch_path

RECORD_TOKENS = 512
SPLITS, PLACES = 10**6, 2**33  # input splits, and sequences of one split, that can be numbered
ROUNDS = 6


def feistel(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0 to `size` - 1, applied to some of these numbers."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64(2**half - 1), np.uint64(half)
    keys = np.random.RandomState(key % 2**32).randint(1, 2**62, ROUNDS).astype(np.uint64)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) & mask)
        out[todo] = left << shift | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _records(text: str | None, path: str, end_id: int) -> np.ndarray:
    ids = np.append(np.frombuffer(encoder(path).encode(text), "<u4"), end_id).astype("<u2")
    out = np.full(-(-len(ids) // RECORD_TOKENS) * RECORD_TOKENS, end_id, "<u2")
    out[:len(ids)] = ids
    return out.reshape(-1, RECORD_TOKENS)


def write_training_order(docs: DataFrame, out_dir: str | None = None, shards: int | None = None, key: int = 1,
                         end_id: int = END_OF_TEXT, ranks: str | None = None) -> DataFrame:
    """Write the shards under `out_dir` (default: a new folder beside the checkpoints) and return
    (doc_id, sequence, slot, shard, place, ids_crc32), one row per record. There are as many `shards` as
    the session's shuffles have partitions, unless another number is given."""
    spark = docs.sparkSession
    path, out_dir = rank_file(ranks), out_dir or scratch_path(spark, "training-order")
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("string"), "text")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, pack = TaskContext.get().partitionId() * PLACES, zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.iloc[begin:begin + 500]
                records = [_records(text, path, end_id) for text in part["text"]]
                sizes = [len(own) for own in records]
                positions = feistel(np.arange(at, at + sum(sizes)), SPLITS * PLACES, key)
                at += sum(sizes)
                yield pd.DataFrame({
                    "doc_id": np.repeat(part["doc_id"].to_numpy(), sizes), "sequence": np.concatenate([np.arange(n) for n in sizes]),
                    "position": positions, "shard": positions // -(-SPLITS * PLACES // shards),
                    "ids": [pack(r.tobytes()) for own in records for r in own]})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(out_dir)
        store.create_dir(folder, recursive=True)
        unpack, shard, stream, draft, at = zstandard.ZstdDecompressor().decompress, None, None, "", 0

        def finish() -> None:
            if stream is not None:
                stream.close()
                store.move(draft, f"{folder}/shard-{shard:08d}.bin")

        for batch in batches:
            crcs, places = [], []
            for row in batch.itertuples():
                if row.shard != shard:
                    finish()
                    shard, draft, at = row.shard, f"{folder}/.{uuid.uuid4().hex}", 0
                    stream = store.open_output_stream(draft)
                ids = unpack(row.ids)
                stream.write(ids)
                crcs.append(zlib.crc32(ids))
                places.append(at)
                at += 1
            yield batch[["doc_id", "sequence", "shard"]].assign(place=places, ids_crc32=crcs)
        finish()

    placed = texts.mapInPandas(place, "doc_id string, sequence int, position long, shard int, ids binary")
    ordered = placed.repartitionById(shards, "shard").sortWithinPartitions("position")
    written = stage(ordered.mapInPandas(write, "doc_id string, sequence int, shard int, place long, ids_crc32 long"), "records")
    sizes = written.groupBy("shard").agg(F.count("*").alias("records"))  # one row per shard
    before = F.sum("records").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    sizes.select("shard", F.coalesce(before, F.lit(0)).alias("first_slot"), "records").write.mode("overwrite").parquet(f"{out_dir}/index")
    index = spark.read.schema("shard int, first_slot long, records long").parquet(f"{out_dir}/index")
    return written.join(F.broadcast(index), "shard").select(
        F.col("doc_id").cast("long"), "sequence", (F.col("first_slot") + F.col("place")).alias("slot"), "shard", "place", "ids_crc32")
