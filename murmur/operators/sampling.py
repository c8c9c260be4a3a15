"""Training-set preparation: balancing, stacking languages, and splits.

Every choice of rows is a fixed function of the row contents and a seed (a 64-bit hash),
never of the partitioning or of Spark's random generators, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.ordering import bucket_bits, hash_bucket, key_bucket, repeat_rows, seeded_hash, take_first

SEED = 42
HOLDOUT_SHARE = 0.2
TRAIN_SHARE = 0.8


def _collapse(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct rows with their multiplicity (map-side combined)."""
    return df.groupBy(*cols).agg(F.count("*").alias("_w"))


def _largest(counts: DataFrame, col: str) -> int:
    """The largest group size, read from a per-group count table (a one-row aggregate)."""
    return counts.agg(F.max(col)).first()[0] or 0


def in_year_range(col: str, start_year: int, end_year: int):
    return F.col(col).between(F.lit(f"{start_year:04d}-01-01").cast("date"), F.lit(f"{end_year:04d}-12-31").cast("date"))


def undersample(df: DataFrame, label: str = "label", min_count: int = 500, seed: int = SEED) -> DataFrame:
    """Drop labels with fewer than ``min_count`` rows; cut the others to the smallest
    remaining label's size. Rows are chosen by a seeded hash of their content, so the
    result is a sub-multiset that does not depend on partitioning."""
    rows = df.where(F.col(label).isNotNull())
    cols = rows.columns
    counts = rows.groupBy(label).agg(F.count("*").alias("_n")).where(F.col("_n") >= min_count)
    m = counts.agg(F.min("_n")).scalar()
    kept = counts.select(label, m.alias("_m"))
    d = _collapse(rows, cols).join(F.broadcast(kept), label)
    bits = bucket_bits(_largest(counts, "_n"))
    d = d.withColumn("_h", seeded_hash(seed, *cols)).withColumn("_bucket", hash_bucket(F.col("_h"), bits))
    order = ["_h", *[F.col(c).asc_nulls_first() for c in cols]]
    taken = take_first(d, [label], order, "_bucket", "_w", F.col("_m"))
    return repeat_rows(taken, "_taken").select(*cols)


def unpivot_languages(df: DataFrame, english: str = "complaint_english", hindi: str = "complaint_hindi",
                      label: str = "label", id_col: str = "complaint_id") -> DataFrame:
    """Two rows per input row: the English text and the Hindi text, label copied."""
    pairs = F.array(
        F.struct(F.lit(english).alias("source_column"), F.col(english).alias("complaints")),
        F.struct(F.lit(hindi).alias("source_column"), F.col(hindi).alias("complaints")),
    )
    return df.select(id_col, F.explode(pairs).alias("_p"), label).select(
        id_col, "_p.source_column", "_p.complaints", label
    )


def stratified_split(df: DataFrame, label: str = "label", id_col: str = "complaint_id",
                     holdout_share: float = HOLDOUT_SHARE, seed: int = SEED) -> DataFrame:
    """Whole complaint ids go to 'train' or 'holdout'; per label exactly
    round(share x ids), halves up, are held out. An id under several labels counts
    under its smallest label. The choice is a seeded hash of the id."""
    ids = df.groupBy(id_col).agg(F.min(label).alias("_label"))
    k = ids.groupBy("_label").agg(F.count("*").alias("_k")).withColumn(
        "_quota", F.floor(F.col("_k") * F.lit(holdout_share) + F.lit(0.5))
    )
    d = ids.join(k.select("_label", "_quota"), "_label", "left").withColumn("_w", F.lit(1))
    bits = bucket_bits(_largest(k, "_k"))
    d = d.withColumn("_h", seeded_hash(seed, id_col)).withColumn("_bucket", hash_bucket(F.col("_h"), bits))
    taken = take_first(d, ["_label"], ["_h", id_col], "_bucket", "_w", F.coalesce(F.col("_quota"), F.lit(0)))
    split = taken.select(id_col, F.when(F.col("_taken") > 0, "holdout").otherwise("train").alias("split"))
    return df.join(split, id_col, "left")


def random_split(df: DataFrame, id_col: str = "complaint_id", holdout_share: float = HOLDOUT_SHARE,
                 seed: int = SEED) -> DataFrame:
    """'holdout' when a seeded hash of the id falls in the lowest ``holdout_share`` of the
    hash range; no shuffle, and every row of an id shares its split."""
    u = (F.abs(seeded_hash(seed, id_col) % F.lit(1_000_003)).cast("double") / F.lit(1_000_003.0))
    return df.withColumn("split", F.when(u < holdout_share, "holdout").otherwise("train"))


def drop_unseen_labels(validation: DataFrame, train: DataFrame, label: str = "label") -> DataFrame:
    """Validation rows whose label occurs among the training labels."""
    seen = train.select(label).where(F.col(label).isNotNull()).distinct()
    return validation.join(seen, label, "left_semi")


def ordered_split(df: DataFrame, order_col: str = "complaint_id", train_share: float = TRAIN_SHARE,
                  extra_cols: list[str] | None = None) -> DataFrame:
    """The first floor(share x n) rows in ``order_col`` order are 'train', the rest
    'validation'. Rows sharing an order value are interchangeable, so they are collapsed
    into one weighted row before the running count; the output has one row per input row.
    """
    cols = [order_col, *(extra_cols or [])]
    d = _collapse(df, cols)
    n = d.agg(F.sum("_w")).first()[0] or 0
    cut = int(train_share * n)
    distinct_keys = d.count()
    buckets = 2 ** (bucket_bits(distinct_keys) - 1)
    d = key_bucket(d, order_col, buckets)
    order = [F.col(c).asc_nulls_first() for c in cols]
    taken = take_first(d, [], order, "_bucket", "_w", F.lit(cut))
    train = repeat_rows(taken.withColumn("_n", F.col("_taken")), "_n").select(*cols, F.lit("train").alias("split"))
    valid = repeat_rows(taken.withColumn("_n", F.col("_w") - F.col("_taken")), "_n").select(
        *cols, F.lit("validation").alias("split")
    )
    return train.unionByName(valid)


def oversample(df: DataFrame, label: str = "label", seed: int = SEED, only: list[str] | None = None) -> DataFrame:
    """Repeat rows of smaller labels up to the largest label's size M: each row appears
    floor(M/n) or floor(M/n)+1 times; the extra copies go to the first rows of a seeded
    hash order. With ``only``, all labels but these keep their rows as they are."""
    rows = df.where(F.col(label).isNotNull())
    cols = rows.columns
    counts = rows.groupBy(label).agg(F.count("*").alias("_n"))
    top = counts.agg(F.max("_n")).scalar()
    raised = F.lit(True) if only is None else F.col(label).isin(only)
    plan = counts.select(
        label, F.when(raised, (top / F.col("_n")).cast("long")).otherwise(1).alias("_base"),
        F.when(raised, top % F.col("_n")).otherwise(0).alias("_extra"),
    )
    d = _collapse(rows, cols).join(F.broadcast(plan), label)
    bits = bucket_bits(_largest(counts, "_n"))
    d = d.withColumn("_h", seeded_hash(seed, *cols)).withColumn("_bucket", hash_bucket(F.col("_h"), bits))
    order = ["_h", *[F.col(c).asc_nulls_first() for c in cols]]
    taken = take_first(d, [label], order, "_bucket", "_w", F.col("_extra"))
    return repeat_rows(taken.withColumn("_copies", F.col("_w") * F.col("_base") + F.col("_taken")), "_copies").select(*cols)


def label_counts(df: DataFrame, label: str = "label") -> DataFrame:
    return df.groupBy(label).agg(F.count("*").alias("n"))


def majority_share(df: DataFrame, label: str = "label") -> float:
    """Share of the most frequent label (a one-row aggregate)."""
    c = label_counts(df, label)
    row = c.agg(F.max("n").alias("top"), F.sum("n").alias("all")).first()
    return (row["top"] / row["all"]) if row and row["all"] else 0.0
