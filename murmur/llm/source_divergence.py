"""How far the sources of each language differ from one another, and by which words.

A term is a run of letters, A to Z lower-cased, or of characters beyond ASCII. Terms are counted with
Arrow's own functions while texts are read, so one row per source and term leaves a batch. A language
keeps the terms found in enough of its documents. Each gets a smoothed share in parts per billion, in
every source and in the language as a whole, and all arithmetic is on whole numbers, so results don't
depend on how the work is split. The distance of p from q is the sum of (p - q)^2 / q over all terms.

The shares of all sources for some of a language's terms form a shard, a matrix of bounded size. The
distances between all pairs of sources are found shard by shard and added up.

Defined results: a missing text, language or source counts as empty. Repeated rows count each time. A
source without terms still has distances. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.storage import stage

BETWEEN_TERMS = r"[\x00-@\[-`{-\x7F]+"
BATCH_BYTES = 8_000_000
SHARD_CELLS = 500_000
PARTS = 1_000_000_000

# One row per source and other source, or telling term, of a language; the rank is within these.
DIVERGENCE_SQL = r"""
with docs as (
  select coalesce(lang, '') as lang, coalesce(source, '') as source, row_number() over () as doc,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                       '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms
  from documents),
used as (select lang, source, doc, unnest(terms) as term from docs),
kept as (select lang, term, count(*) as n from used group by all having count(distinct doc) >= 3),
groups as (select distinct lang, source from docs),
cells as (
  select g.lang, g.source, k.term, count(u.doc) as n
  from groups g join kept k using (lang) left join used u on u.lang = g.lang and u.source = g.source and u.term = k.term
  group by all),
shares as (
  select *, 1 + (1000000000::hugeint * (n + 1)) // (sum(n) over own + count(*) over own)::hugeint as p
  from cells window own as (partition by lang, source)),
whole as (
  select *, 1 + (1000000000::hugeint * (n + 1)) // (sum(n) over own + count(*) over own)::hugeint as q
  from kept window own as (partition by lang)),
found as (
  select a.lang, a.source, 'pair' as part, b.source as item,
    coalesce((select sum((x.p - y.p) * (x.p - y.p) // y.p) from shares x join shares y using (lang, term)
              where x.lang = a.lang and x.source = a.source and y.source = b.source), 0) as value
  from groups a join groups b on a.lang = b.lang and a.source <> b.source
  union all
  select s.lang, s.source, 'term', s.term, (p - q) * (p - q) // q
  from shares s join whole w using (lang, term) where s.n > 0 and p > q)
select lang, source, part, item, value::bigint as value,
  (row_number() over (partition by lang, source, part order by value desc, item))::int as rank
from found qualify part = 'pair' or rank <= 200
"""


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a bounded size of text; a longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BATCH_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _slices(batch):
            terms = pc.split_pattern_regex(pc.ascii_lower(part["text"]), BETWEEN_TERMS)
            found = pa.table({"doc": pc.list_parent_indices(terms), "term": pc.list_flatten(terms).dictionary_encode()})
            found = found.filter(pc.not_equal(found["term"].cast(pa.string()), ""))
            each = found.group_by(["doc", "term"]).aggregate([([], "count_all")])
            each = each.append_column("lang", part["lang"].take(each["doc"])).append_column("source", part["source"].take(each["doc"]))
            counts = each.group_by(["lang", "source", "term"]).aggregate([("count_all", "sum"), ([], "count_all")])
            yield from pa.table({
                "lang": counts["lang"], "source": counts["source"], "term": counts["term"].cast(pa.string()),
                "n": counts["count_all_sum"].cast(pa.int64()), "docs": counts["count_all"].cast(pa.int64())}).to_batches()


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often each term occurs in a source, and in how many documents."""
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    return texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str, terms: str):
    """The smoothed share of a term in parts per billion, as a whole number."""
    return F.expr(f"1 + cast({n} + 1 as decimal(20, 0)) * {PARTS} div greatest({total} + {terms}, 1)")


def _distances(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Distances between all sources over one shard; rows without a term hold a source's share of unseen terms."""
    unseen = cells[cells["term"].isna()].sort_values("source")
    seen = cells[cells["term"].notna()]
    sources = unseen["source"].to_numpy()
    term, names = pd.factorize(seen["term"])
    shares = np.repeat(unseen["p"].to_numpy(np.int64)[:, None], len(names), axis=1)
    shares[np.searchsorted(sources, seen["source"].to_numpy()), term] = seen["p"].to_numpy(np.int64)
    found = [pd.DataFrame({"lang": key[0], "source": source, "item": sources, "value": ((own - shares) ** 2 // shares).sum(axis=1)})[sources != source]
             for source, own in zip(sources, shares)]
    return pd.concat(found)


def audit_sources(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for `docs` (text, lang, source). Part `pair` has the distance of a
    source from each other source of its language, part `term` the terms that set it apart from the language most."""
    counts = stage(count_terms(docs), "term-counts")
    own = Window.partitionBy("lang", "term")
    kept = stage(counts.withColumn("all_docs", F.sum("docs").over(own)).withColumn("all_n", F.sum("n").over(own)).where(
        F.col("all_docs") >= min_docs).select("lang", "source", "term", "n", "all_n"), "terms")
    sizes = kept.groupBy("lang", "term").agg(F.first("all_n").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("all_total"))
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stage(
        groups.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0)
        .withColumn("shards", F.ceil(F.count("*").over(Window.partitionBy("lang")) * F.col("terms") / SHARD_CELLS)), "groups")
    shares = stage(kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total", "terms").alias("p"), _share("all_n", "all_total", "terms").alias("q"),
        F.pmod(F.xxhash64("term"), "shards").alias("shard")), "shares")
    unseen = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), _share("0", "total", "terms").alias("p"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("shards") - 1, F.lit(0)))).alias("shard"))
    pairs = unseen.unionByName(shares.drop("q")).groupBy("lang", "shard").applyInPandas(
        _distances, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    telling = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                           F.expr("(p - q) * (p - q) div q").alias("value"))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank).union(
        telling.select("*", rank).where(F.col("rank") <= top))
