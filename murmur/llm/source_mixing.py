"""A mix of documents in which every source has its share of the words.

Targets follow the sources' weights, but no source is repeated more than `most` times; what one can't
take goes to the others. A document is expected to be taken as often as its source's target asks, times
its importance if a column gives one. Whole copies are certain. For the rest, documents are ranked
by the odds of a random number divided by the odds of their inclusion (Pareto sampling), and taken in
that order while they fit into the words that are left: first those with more than a hundredth of a source's
words, so that the others can make up for them. One exchange, the best fit, closes the gap.

Random numbers come from the id and the text, so runs agree however the table is split. Only sums for
each source reach the driver, as many as there are weights. Documents are ranked in ranges of their order, so
a source that holds most of them is spread over tasks.

Defined results: a missing text has no words, and is never taken. Rows equal in id and text are taken equally
often. Documents without a source form one, named None. A source without a weight isn't taken. As documents
are taken whole, a source of few long ones can miss its target by a part of one.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.storage import stage
from murmur.operators.ordering import bucket_bits, running_before

LONG = 100  # a document with more than this part of its source's words is long


def share_words(sizes: dict, weights: dict, total: int | Fraction, most: int = 2) -> dict:
    """The target of each source: `total` by weight, but at most `most` times its size."""
    targets, rest = dict.fromkeys(sizes, Fraction(0)), Fraction(total)
    open_ = {source for source in sizes if weights.get(source)}
    while open_:
        unit = rest / sum(Fraction(weights[source]) for source in open_)
        over = {source for source in open_ if unit * Fraction(weights[source]) > most * sizes[source]}
        for source in over or open_:
            targets[source] = Fraction(most * sizes[source]) if over else unit * Fraction(weights[source])
            rest -= targets[source]
        open_ = open_ - over if over else set()
    return targets


def _with_copies(docs: DataFrame, sources: dict, most: int) -> DataFrame:
    """Add `id`, `source_size`, `target`, and `copies`, how often each document is expected to be taken."""
    table = docs.sparkSession.createDataFrame(
        [(i, source, *values) for i, (source, values) in enumerate(sources.items())],
        "id int, __source string, source_size long, target double, rate double")
    return docs.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("__source"))).withColumn(
        "copies", F.least(F.col("rate") * F.col("importance"), F.lit(float(most)))).drop("__source")


def _raise_rates(docs: DataFrame, sources: dict, most: int) -> dict:
    """Rates at which the expected words meet the targets although no document exceeds `most` copies."""
    while True:
        full = F.col("copies") >= most
        sums = {r["source"]: r for r in _with_copies(docs, sources, most).groupBy("source").agg(
            F.sum(F.when(full, F.col("size"))).alias("full"), F.sum(F.when(~full, F.col("size") * F.col("importance"))).alias("open")).collect()}
        raised = {source: (size, target, (target - most * (sums[source]["full"] or 0)) / sums[source]["open"] if sums[source]["open"] else rate)
                  for source, (size, target, rate) in sources.items()}
        if all(new[2] <= old[2] * (1 + 1e-9) for new, old in zip(raised.values(), sources.values())):
            return raised
        sources = raised


def mix_sources(docs: DataFrame, weights, share: Fraction | float = 1, most: int = 2, importance: str | None = None, seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of `docs` (doc_id, text, source): its words, those of
    its source, how many the mix is to take of the source, and how many it takes of the document.

    `weights` maps sources to weights, or is called with the sorted list of sources (None last) to give that map. The
    targets add up to `share` times all words. `importance` names a column of positive numbers."""
    sized = stage(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        (F.coalesce(F.col(importance).cast("double"), F.lit(0.0)) if importance else F.lit(1.0)).alias("importance"),
        # between 0 and 1, both excluded
        ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5) / 2**52).alias("draw")), "sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in sorted(found, key=lambda r: (r["source"] is None, r["source"] or ""))}
    targets = share_words(sizes, weights(list(sizes)) if callable(weights) else weights, Fraction(share) * sum(sizes.values()), most)
    sources = {source: (size, float(targets[source]), float(targets[source] / size) if size else 0.0) for source, size in sizes.items()}
    if importance:
        sources = _raise_rates(sized, {source: (*values[:2], 0.0) for source, values in sources.items()}, most)

    whole = F.floor("copies")
    part = F.col("copies") - whole
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - part) / part
    drawn = _with_copies(sized, sources, most).withColumn("order", F.when((part > 0) & (F.col("size") > 0), odds / (1 + odds)))
    ranked = drawn.where("order is not null").groupBy(
        "id", (F.col("size") * LONG > F.col("source_size")).alias("long"), "order").agg(F.sum("size").alias("words"), F.sum(part * F.col("size")).alias("due"))
    buckets = 2 ** bucket_bits(sum(r["n"] for r in found))
    placed = stage(running_before(ranked.withColumn("bucket", F.floor(F.col("order") * buckets)), ["id", "long"], "bucket", ["order"], "words", "before")
                   .withColumn("upto", F.col("before") + F.col("words")), "order")

    # first the long ones, as many as come closest to what they are due and leave what the others can fill
    sums = placed.groupBy("id").agg(F.sum("due").alias("rest"), F.sum(F.when(F.col("long"), F.col("due")).otherwise(0)).alias("due_long"),
                                    F.sum(F.when(F.col("long"), 0).otherwise(F.col("words"))).alias("short"))
    ends = placed.where("long").select("id", "order", "upto").union(sums.select("id", F.lit(-1.0), F.lit(0))).join(F.broadcast(sums), "id")
    amiss = F.greatest(F.col("upto") - F.col("rest"), F.col("rest") - F.col("upto") - F.col("short"), F.lit(0.0))
    long = ends.groupBy("id").agg(F.min(F.struct(amiss, F.abs(F.col("upto") - F.col("due_long")), "order", (F.col("rest") - F.col("upto")).alias("rest"))).alias("b"))
    long = stage(long.select("id", F.col("b.order").alias("long_end"), F.col("b.rest").alias("rest")), "long")

    placed = placed.where("not long").join(F.broadcast(long), "id").withColumn("fits", F.col("upto") <= F.col("rest"))
    cuts = placed.groupBy("id").agg(
        (F.first("rest") - F.coalesce(F.max(F.when(F.col("fits"), F.col("upto"))), F.lit(0))).alias("gap"),
        F.min(F.when(~F.col("fits"), F.struct("order", "words"))).alias("next"))
    # either one more is taken, or the next one in place of one that fitted, whichever comes closest
    change = F.when(F.col("fits"), F.col("next.words") - F.col("words")).otherwise(F.col("words"))
    best = placed.join(F.broadcast(cuts), "id").withColumn("miss", F.abs(F.col("gap") - change)).where("miss < gap").groupBy("id").agg(
        F.min(F.struct("miss", "order", "fits")).alias("best"))
    cuts = long.join(cuts, "id", "left").join(best, "id", "left").select(
        "id", "long_end", F.coalesce("next.order", F.lit(1.0)).alias("end"), F.col("best.order").alias("last"), F.col("best.fits").alias("instead"))
    extra = F.when(F.col("size") * LONG > F.col("source_size"), F.col("order") <= F.col("long_end")).when(F.col("order") == F.col("last"), ~F.col("instead")).when(F.col("order") == F.col("end"), F.col("instead")).otherwise(
        F.col("order") < F.col("end"))
    return drawn.join(F.broadcast(cuts), "id", "left").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * (whole + F.coalesce(extra, F.lit(False)).cast("long"))).alias("taken"))
