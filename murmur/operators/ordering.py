"""Positions within an order, computed without funnelling rows into one task.

A global ``row_number`` (or one per label) sends every row of the group through a single
task. Here rows are first collapsed into weighted distinct rows (map-side combine, so a
key or group of copies holding a third of the table becomes one row), then spread over
buckets that follow the order: the leading bits of a hash for a seeded pseudo-random
order, or approximate-quantile ranges of the key for a key order. Bucket totals are tiny,
so their running sum is cheap; the exact position is the bucket's offset plus a running
sum inside the bucket, whose size is bounded by the bucket count.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TARGET_BUCKET_ROWS = 100_000
MIN_BITS, MAX_BITS = 4, 24
# Quantile buckets are capped so the approximate-quantile sketch stays small.
MAX_KEY_BUCKETS = 16_384


def bucket_bits(n_rows: int) -> int:
    """Hash-prefix bits so that a bucket holds about TARGET_BUCKET_ROWS distinct rows."""
    if n_rows <= TARGET_BUCKET_ROWS:
        return MIN_BITS
    return max(MIN_BITS, min(MAX_BITS, math.ceil(math.log2(n_rows / TARGET_BUCKET_ROWS)) + 1))


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the columns and the seed: a fixed pseudo-random order."""
    return F.xxhash64(F.lit(seed), *cols)


def hash_bucket(h: Column, bits: int) -> Column:
    """Leading bits of a signed 64-bit hash; monotone in the hash's signed order."""
    return F.shiftright(h, 64 - bits)


def key_bucket(df: DataFrame, key: str, n_buckets: int, out_col: str = "_bucket") -> DataFrame:
    """Range buckets of a numeric key from approximate quantiles (only the bucket
    boundaries reach the driver); monotone in the key."""
    n_buckets = min(n_buckets, MAX_KEY_BUCKETS)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted(set(df.approxQuantile(key, probs, 1.0 / (4 * n_buckets)))) if probs else []
    splits = [-math.inf] + [float(c) for c in cuts if c is not None] + [math.inf]
    if len(splits) < 3:
        return df.withColumn(out_col, F.lit(0.0))
    keyed = df.withColumn("_key_d", F.col(key).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_key_d", outputCol=out_col, handleInvalid="keep").transform(keyed)
    return out.drop("_key_d")


def running_before(df: DataFrame, group_cols: list[str], bucket_col: str, order_cols: list[str | Column],
                   weight_col: str, out_col: str = "_before") -> DataFrame:
    """Add ``out_col``: total weight of the rows that come earlier in the group's order.

    ``bucket_col`` must be monotone in the order. The bucket offsets are computed on the
    (group, bucket) totals; the in-bucket running sum is a window per (group, bucket).
    """
    totals = df.groupBy(*group_cols, bucket_col).agg(F.sum(weight_col).alias("_bw"))
    w_groups = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    offsets = totals.withColumn(
        "_boff",
        F.coalesce(F.sum("_bw").over(w_groups.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_bw")
    joined = df.join(offsets, [*group_cols, bucket_col])
    w_in = Window.partitionBy(*group_cols, bucket_col).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return joined.withColumn(out_col, F.col("_boff") + F.coalesce(F.sum(weight_col).over(w_in), F.lit(0))).drop("_boff")


def take_first(df: DataFrame, group_cols: list[str], order_cols: list[str | Column], bucket_col: str,
               weight_col: str, limit: Column, out_col: str = "_taken") -> DataFrame:
    """How many of each weighted row fall within the first ``limit`` of its group."""
    before = running_before(df, group_cols, bucket_col, order_cols, weight_col)
    taken = F.least(F.col(weight_col), F.greatest(F.lit(0), limit - F.col("_before")))
    return before.withColumn(out_col, taken)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Expand each row into ``count_col`` identical rows (0 gives none)."""
    return df.where(F.col(count_col) > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(count_col)))).drop("_copy")


def global_positions(df: DataFrame, key: str, out_col: str = "position", n_rows: int | None = None) -> DataFrame:
    """1-based position of each row of a table whose ``key`` is unique, in key order."""
    n = df.count() if n_rows is None else n_rows
    buckets = 2 ** (bucket_bits(n) - 1)
    keyed = key_bucket(df, key, buckets).withColumn("_one", F.lit(1))
    pos = running_before(keyed, [], "_bucket", [key], "_one")
    return pos.withColumn(out_col, F.col("_before") + 1).drop("_bucket", "_one", "_before")


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str = "_max_before",
                       n_buckets: int | None = None) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows strictly earlier in
    ``order_col`` order (NULL for the first). Buckets are ranges of the order value, so
    equal order values share a bucket; the prefix over earlier buckets is computed on the
    per-bucket maxima, the rest by a range window inside the bucket."""
    n = n_buckets or 2 ** (bucket_bits(df.count()) - 1)
    keyed = df.withColumn("_ord", F.unix_micros(F.col(order_col).cast("timestamp")) if _is_time(df, order_col)
                          else F.col(order_col).cast("long"))
    keyed = key_bucket(keyed, "_ord", n)
    per_bucket = keyed.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    prefix = per_bucket.withColumn(
        "_prefix", F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_bucket", "_prefix")
    inside = F.max(value_col).over(
        Window.partitionBy("_bucket").orderBy("_ord").rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        keyed.join(F.broadcast(prefix), "_bucket")
        .withColumn(out_col, F.greatest(F.col("_prefix"), inside))
        .drop("_bucket", "_prefix", "_ord")
    )


def _is_time(df: DataFrame, col: str) -> bool:
    return df.schema[col].dataType.typeName() in ("timestamp", "timestamp_ntz", "date")
