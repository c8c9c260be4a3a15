"""Removal of benchmark passages from training texts, with DataFrame functions only.

Benchmark items are normalised to words and cut into windows of `WINDOW` words (a shorter item
is one window). Any ten words in a row hold five words that start at a multiple of six, so every
sixth block of five document words is looked up among the blocks of the benchmark, and the
windows around a match are compared in full. The benchmark side is broadcast when it has been
counted and is small; otherwise the same hashes are joined by a shuffle.

A word is a run of digits, letters a to z and characters beyond ASCII, after A to Z have been
lower-cased. Defined results: a missing text or item has no words and no hits. Rows with equal
id and text are judged alike. Columns of the input are kept; the operators' own columns replace
columns of the same name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.storage import stage

WINDOW = 10
MAX_BROADCAST_WINDOWS = 300_000  # about 60 MB in memory
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NO_BLOCKS = "cast(array() as array<struct<start: int, size: int, hash: bigint>>)"
_PLAIN_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words(text: Column) -> Column:
    """The normalised words of a text."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lowered, _GAP), ""), F.array().cast("array<string>"))


def _block(size: int) -> tuple[int, int]:
    """(words, stride): every window of `size` words holds a block of that many words that
    starts at a multiple of the stride, so only those blocks need looking up first."""
    return (size + 1) // 2, size // 2 + 1


def _blocks(own: Column, size: int) -> Column:
    """(start, size, hash) of the blocks to look up for windows of `size` words."""
    length, stride = _block(size)
    starts = F.sequence(F.lit(1), F.size(own) - (length - 1), F.lit(stride))
    found = F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(size).alias("size"),
                                                   F.xxhash64(F.slice(own, i, length)).alias("hash")))
    return F.when(F.size(own) >= size, found).otherwise(F.expr(_NO_BLOCKS))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """(item_id, words, hash) of the distinct windows of all items (item_id, text)."""
    own = benchmark.select("item_id", words(F.col("text")).alias("w")).where("size(w) > 0")
    return (
        own.withColumn("n", F.least(F.size("w"), F.lit(size)))
        .withColumn("start", F.explode(F.expr("sequence(1, size(w) - n + 1)")))
        .select("item_id", F.expr("slice(w, start, n)").alias("words")).distinct()
        .withColumn("hash", F.xxhash64("words"))
    )


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                         max_broadcast: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """(row, runs, items) of the documents with hits: `row` is xxhash64(doc_id, text), `runs` the
    covered words as (start, end), from 0 with the end excluded, `items` the ids as sorted texts."""
    grams = stage(benchmark_windows(benchmark, size), "grams")
    sizes = [row[0] for row in grams.select(F.size("words")).distinct().collect()]  # at most `size` values
    windows = grams.select("hash", "words").distinct()
    small = windows.count() <= max_broadcast
    limited = F.broadcast if small else lambda df: df
    blocks = grams.select(F.size("words").alias("n"), "words").withColumn("length", F.expr("(n + 1) div 2")).select(
        F.explode(F.expr("transform(sequence(1, n - length + 1), i -> xxhash64(slice(words, i, length)))")).alias("hash")).distinct()
    own = docs.select(F.xxhash64("doc_id", "text").alias("row"), words(F.col("text")).alias("w"))
    # explode_outer: for explode Spark adds a filter on the array that computes it twice, and slowly
    looked_up = own.withColumn("all", F.concat(F.expr(_NO_BLOCKS), *[_blocks(F.col("w"), n) for n in sizes])).select(
        "row", *["w"] * small, F.explode_outer("all").alias("at"))
    near = looked_up.join(limited(blocks), F.col("at.hash") == F.col("hash"), "left_semi")
    if not small:  # the words stay behind while the blocks are shuffled
        near = near.join(own.dropDuplicates(["row"]), "row")
    # the windows that hold the block
    around = near.withColumn("start", F.explode_outer(F.expr(
        "sequence(greatest(1, at.start + (at.size + 1) div 2 - at.size), least(at.start, size(w) - at.size + 1))")))
    around = around.select("row", "start", "at.size", F.expr("slice(w, start, at.size)").alias("own"))
    found = around.withColumn("key", F.xxhash64("own")).join(
        limited(windows), (F.col("key") == F.col("hash")) & (F.col("own") == F.col("words")))
    hits = stage(found.select("row", F.col("start").cast("int"), F.col("size").cast("int"), "hash").distinct(), "hits")
    runs = hits.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        (F.col("start") - 1).alias("start"), (F.col("start") + F.col("size") - 1).alias("end")))).alias("spans"))
    runs = runs.select("row", F.expr("""
        aggregate(spans, cast(array() as array<struct<start: int, end: int>>), (done, s) ->
            if(size(done) > 0 and s.start <= element_at(done, -1).end,
               concat(slice(done, 1, size(done) - 1),
                      array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
               concat(done, array(s))))""").alias("runs"))
    items = (hits.select("row", "hash").distinct().join(grams.select("hash", "item_id").distinct(), "hash")
             .groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return runs.join(items, "row")


def mark_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                       max_broadcast: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """`docs` with `benchmark_runs`, `benchmark_items` (both empty without hits) and `contaminated`."""
    added = ("benchmark_runs", "benchmark_items", "contaminated")
    hits = find_benchmark_words(docs, benchmark, size, max_broadcast)
    own = [c for c in docs.columns if c not in added]
    joined = docs.select(*own, F.xxhash64("doc_id", "text").alias("__row")).join(
        hits.select(F.col("row").alias("__row"), F.col("runs").alias("__runs"), F.col("items").alias("__items")), "__row", "left")
    return joined.select(
        *own, F.coalesce("__runs", F.expr("cast(array() as array<struct<start: int, end: int>>)")).alias(added[0]),
        F.coalesce("__items", F.array().cast("array<string>")).alias(added[1]), F.isnotnull("__runs").alias(added[2]))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, drop_documents: bool = False) -> DataFrame:
    """`docs` without the words that occur in benchmark windows, or without the documents that
    hold any. Documents of which nothing remains are dropped."""
    marked = mark_contamination(docs, benchmark, size)
    if drop_documents:
        return marked.where("not contaminated").select(docs.columns)
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    before = F.regexp_extract("text", f"^{_PLAIN_GAP}*", 0)
    pieces = F.regexp_extract_all("text", F.lit(f"{word}{_PLAIN_GAP}*"), 0)
    outside = F.filter(pieces, lambda piece, i: ~F.exists("benchmark_runs", lambda r: (i >= r["start"]) & (i < r["end"])))
    text = F.when(F.col("contaminated"), F.concat(before, F.array_join(outside, ""))).otherwise(F.col("text"))
    return marked.withColumn("text", text).where(~F.col("contaminated") | (F.size(words(F.col("text"))) > 0)).select(docs.columns)
