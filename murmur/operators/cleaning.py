"""Filters, text de-duplication, scrubbing and label standardisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.labels import CATCH_ALL_PRODUCT, standard_product
from murmur.functions.language import detect_language
from murmur.functions.pii import PLACEHOLDERS, mask_pii
from murmur.functions.text import scrub_redactions, word_count

CURATION_START = dt.date(2015, 3, 19)
CURATION_END = dt.date(2024, 7, 28)
MIN_WORDS = 5
KEEP_LANGUAGES = ("EN", "HI")
DEVANAGARI = r"[\x{0900}-\x{097F}]"


def more_words_than(col: str, n: int):
    return F.coalesce(word_count(F.col(col)) > n, F.lit(False))


def filter_word_count(df: DataFrame, min_words: int = MIN_WORDS,
                      columns=("complaint", "complaint_hindi")) -> DataFrame:
    """Keep rows where every text has more than ``min_words`` space-separated pieces."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & more_words_than(c, min_words)
    return df.where(cond)


def in_date_range(col: str, start=CURATION_START, end=CURATION_END):
    return F.col(col).between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))


def filter_date_range(df: DataFrame, start=CURATION_START, end=CURATION_END, col: str = "date_received") -> DataFrame:
    """Keep rows received from ``start`` to ``end`` inclusive (pushed into the scan)."""
    return df.where(in_date_range(col, start, end))


def with_languages(df: DataFrame) -> DataFrame:
    return df.withColumn("complaint_language", detect_language("complaint")).withColumn(
        "hindi_language", detect_language("complaint_hindi")
    )


def filter_language(df: DataFrame, col: str = "complaint", keep=KEEP_LANGUAGES) -> DataFrame:
    """Keep rows whose text is detected as one of ``keep`` (English or Hindi)."""
    return df.where(detect_language(col).isin(list(keep)))


def has_devanagari(col: str):
    return F.coalesce(F.col(col).rlike(DEVANAGARI), F.lit(False))


def join_branches(left: DataFrame, right: DataFrame, key: str = "complaint_id", columns: list[str] | None = None) -> DataFrame:
    """Inner equi-join of two branches on the id; the left value wins a name clash."""
    clash = [c for c in right.columns if c in left.columns and c != key]
    joined = left.join(right.drop(*clash), key, "inner")
    return joined.select(*columns) if columns else joined


def lower_text(df: DataFrame, col: str = "complaint") -> DataFrame:
    return df.withColumn(col, F.lower(F.col(col)))


def dedupe_text(df: DataFrame, keys=("product", "complaint"), order_col: str = "complaint_id") -> DataFrame:
    """One row per exact key tuple (NULLs equal), the one with the smallest ``order_col``.

    ``min_by`` is a declarative aggregate with a partial (map-side) phase, so a text
    repeated many times collapses before the shuffle instead of sorting one big group.
    Rows tied on ``order_col`` are broken by the whole row, which keeps reruns identical.
    """
    others = [c for c in df.columns if c not in keys]
    tie = F.struct(F.col(order_col), F.struct(*[F.col(c) for c in others]))
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), tie).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def drop_null_keys(df: DataFrame, keys=("product", "department", "complaint")) -> DataFrame:
    """Remove rows where any key column is NULL (empty strings stay)."""
    return df.na.drop(subset=list(keys))


def scrub_texts(df: DataFrame, columns=("complaint", "complaint_hindi"), keep=()) -> DataFrame:
    for c in columns:
        df = df.withColumn(c, scrub_redactions(c, keep))
    return df


def clean_stage(df: DataFrame, masked: tuple[str, ...] = ()) -> DataFrame:
    """Lower-case, keep one row per (product, text), drop NULL keys, scrub both texts. Personal data
    in the columns ``masked`` is replaced before the scrub, which leaves the placeholders whole."""
    out = lower_text(df)
    out = dedupe_text(out)
    out = drop_null_keys(out).withColumns({name: mask_pii(name) for name in masked})
    return scrub_texts(out, keep=PLACEHOLDERS if masked else ())


def standardize_labels(df: DataFrame, product: str = "product", department: str = "department") -> DataFrame:
    """Lower-case both labels, drop NULL and catch-all products, map product synonyms."""
    lowered = df.withColumn(product, F.lower(F.col(product)))
    if department in df.columns:
        lowered = lowered.withColumn(department, F.lower(F.col(department)))
    kept = lowered.where(F.col(product).isNotNull() & (F.col(product) != CATCH_ALL_PRODUCT))
    return kept.withColumn(product, standard_product(product))


def slice_rows(df: DataFrame, offset: int = 0, n: int = 1000, order_col: str = "complaint_id") -> DataFrame:
    """Rows at positions offset+1 .. offset+n under ``order_col`` ascending.

    Spark plans this as a per-partition top-(offset+n) and a final merge, so only
    offset+n rows per partition are ever held.
    """
    return df.orderBy(order_col).offset(offset).limit(n) if offset else df.orderBy(order_col).limit(n)
