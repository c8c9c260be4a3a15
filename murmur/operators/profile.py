"""Schema conformance, statistics and expectation-based anomaly detection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.functions.text import code_point_length
from murmur.operators.quality import parse_iso_date
from murmur.sources.complaints import CONFORMED_COLUMNS

MAX_LENGTH = 6000


def _midnight(c):
    return F.col(c).cast("date").cast(T.TimestampNTZType())


def conform_schema(df: DataFrame) -> DataFrame:
    """Cast to the curated types and drop the two sparse columns.

    Dates become midnight timestamps; the duration becomes smallint (out of range gives
    NULL); the sent date is parsed strictly from YYYY-MM-DD text (or taken as is when it
    is already a date). Other columns keep their values.
    """
    sent = F.col("date_sent_to_company")
    if isinstance(df.schema["date_sent_to_company"].dataType, T.StringType):
        sent_ts = parse_iso_date(sent).cast(T.TimestampNTZType())
    else:
        sent_ts = sent.cast("date").cast(T.TimestampNTZType())
    casts = {
        "date_received": _midnight("date_received"),
        "date_resolved": _midnight("date_resolved"),
        "time_resolved_in_days": F.when(
            F.col("time_resolved_in_days").between(-32768, 32767), F.col("time_resolved_in_days")
        ).cast("smallint"),
        "date_sent_to_company": sent_ts,
    }
    return df.select(*[casts[c].alias(c) if c in casts else F.col(c) for c in CONFORMED_COLUMNS])


def length_outliers(df: DataFrame, max_length: int = MAX_LENGTH, col: str = "complaint") -> DataFrame:
    """Rows longer than ``max_length`` code points, with the count and percent of all rows.

    The totals are scalar subqueries over the same input.
    """
    n = code_point_length(F.col(col))
    n_out = df.agg(F.count_if(F.coalesce(n > max_length, F.lit(False)))).scalar()
    n_rows = df.agg(F.count("*")).scalar()
    return df.where(n > max_length).select(
        "complaint_id", n.cast("int").alias("complaint_length"),
        n_out.alias("n_outliers"), (n_out * 100.0 / n_rows).alias("pct_outliers"),
    )


def drop_length_outliers(df: DataFrame, max_length: int = MAX_LENGTH, col: str = "complaint") -> DataFrame:
    """Keep rows whose text has at most ``max_length`` code points; NULL texts are dropped."""
    return df.where(code_point_length(F.col(col)) <= max_length)


def category_distribution(df: DataFrame, columns=("product", "department", "issue")) -> DataFrame:
    """Share of each exact value (NULL included) of each column.

    One unpivot, one grouped count with map-side combine, and a window over the tiny
    per-column totals.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "value", "n", (F.col("n") / total).alias("share"))


def minority_classes(df: DataFrame, threshold: float = 0.01, columns=("product", "department", "issue")) -> DataFrame:
    """Categories holding strictly less than ``threshold`` of the rows."""
    return category_distribution(df, columns).where(F.col("share") < threshold)


def yearly_stats(df: DataFrame) -> DataFrame:
    """Per year received: rows with an id, distinct products and issues (NULL counts once)."""
    def distinct_with_null(c):
        return F.count_distinct(c) + F.when(F.count_if(F.col(c).isNull()) > 0, 1).otherwise(0)

    return (
        df.where(F.col("date_received").isNotNull())
        .groupBy(F.year("date_received").alias("year"))
        .agg(
            F.count("complaint_id").alias("n_complaints"),
            distinct_with_null("product").cast("bigint").alias("n_products"),
            distinct_with_null("issue").cast("bigint").alias("n_issues"),
        )
    )


def year_over_year(df: DataFrame) -> DataFrame:
    """Relative change of each yearly measure against the previous year present.

    The window runs over the per-year table (one row per year), never over raw rows.
    """
    return changes_from_stats(yearly_stats(df))


def changes_from_stats(stats: DataFrame) -> DataFrame:
    """Year-over-year changes from a per-year statistics table."""
    w = Window.orderBy("year")

    def change(c):
        return F.try_divide(F.col(c), F.lag(c).over(w)) - 1

    return stats.select(
        "year",
        change("n_complaints").alias("volume_change"),
        change("n_products").alias("product_change"),
        change("n_issues").alias("issue_change"),
    )


def significant_changes(df: DataFrame, volume: float = 0.5, variety: float = 0.3) -> DataFrame:
    return sharp_changes(year_over_year(df), volume, variety)


def sharp_changes(yoy: DataFrame, volume: float = 0.5, variety: float = 0.3) -> DataFrame:
    """Years whose absolute changes exceed the bounds (strictly)."""
    return yoy.where(
        (F.abs("volume_change") > volume) | (F.abs("product_change") > variety) | (F.abs("issue_change") > variety)
    )


def duplicate_texts(df: DataFrame, col: str = "complaint") -> DataFrame:
    """Exact text values held by more than one row (NULL is one value)."""
    return (
        df.groupBy(F.col(col).alias("complaint"))
        .agg(F.count("*").alias("complaint_count"))
        .where(F.col("complaint_count") > 1)
    )


def duplicate_rows(df: DataFrame, col: str = "complaint") -> DataFrame:
    """Every row whose non-NULL text occurs at least twice.

    The repeated texts are found by a grouped count; the rows are then found with a
    semi join on a 64-bit hash plus the text itself, so the text is shuffled once.
    """
    keyed = df.where(F.col(col).isNotNull()).withColumn("_h", F.xxhash64(col))
    dups = keyed.groupBy("_h", col).agg(F.count("*").alias("_n")).where("_n > 1").select("_h", col)
    return keyed.join(dups, ["_h", col], "left_semi").drop("_h")


def summary_report(df: DataFrame) -> DataFrame:
    """Rows, columns, received-date range, resolved-before-received count."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.min("date_received").alias("first_received"),
        F.max("date_received").alias("last_received"),
        F.count_if(F.coalesce(F.col("date_resolved") < F.col("date_received"), F.lit(False))).alias(
            "n_resolved_before_received"
        ),
    )


def top_categories(df: DataFrame, k: int = 5, columns=("product", "issue")) -> DataFrame:
    """The k most frequent values per column; ties by value, NULL after every value."""
    dist = category_distribution(df, columns)
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.col("value").asc_nulls_last())
    return (
        dist.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", "rank", "value", "n", "share")
    )


def _as_text(c: str, dtype: T.DataType):
    if isinstance(dtype, T.DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def column_profile(df: DataFrame, null_threshold: float = 0.99) -> DataFrame:
    """Per column: rows, NULL share, exact distinct count, min and max (in the column's
    own type, written as text), and whether the column is nearly empty.

    Counts and extremes of all columns come from one aggregate pass, reshaped to one row
    per column. Distinct values are counted by their 128-bit hashes, so no text is moved.
    """
    fields = df.schema.fields
    hashes = F.array(*[F.when(F.col(f.name).isNotNull(), F.struct(
        F.lit(f.name).alias("column_name"), F.xxhash64(F.lit(1), f.name).alias("h1"), F.xxhash64(F.lit(2), f.name).alias("h2"))) for f in fields])
    distinct = df.select(F.explode(hashes).alias("h")).where("h is not null").select("h.*").distinct().groupBy("column_name").agg(
        F.count("*").alias("n_distinct"))
    aggs = [F.count("*").alias("_n")]
    for i, f in enumerate(fields):
        aggs += [
            F.count(f.name).alias(f"_c{i}"),
            F.min(f.name).alias(f"_lo{i}"),
            F.max(f.name).alias(f"_hi{i}"),
        ]
    row = df.agg(*aggs)
    per_col = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"_c{i}").alias("n_nonnull"),
            _as_text(f"_lo{i}", f.dataType).alias("min_value"),
            _as_text(f"_hi{i}", f.dataType).alias("max_value"),
        )
        for i, f in enumerate(fields)
    ]
    out = row.select("_n", F.explode(F.array(*per_col)).alias("p")).join(
        F.broadcast(distinct), F.col("p.column_name") == distinct["column_name"], "left").drop(distinct["column_name"])  # a row per column
    null_share = (F.col("_n") - F.col("p.n_nonnull")) / F.col("_n")
    return out.select(
        F.col("p.column_name").alias("column_name"),
        F.col("_n").alias("n_rows"),
        null_share.alias("null_share"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.col("p.min_value").alias("min_value"),
        F.col("p.max_value").alias("max_value"),
        (null_share >= null_threshold).alias("nearly_empty"),
    )


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every value of ``columns`` that isn't NULL, as text."""
    pairs = [F.struct(F.lit(c).alias("column_name"), _as_text(c, df.schema[c].dataType).alias("value")) for c in columns]
    pairs = F.array(*pairs).cast("array<struct<column_name: string, value: string>>")
    return df.select(F.explode(pairs).alias("kv")).select("kv.*").where(F.col("value").isNotNull())


def infer_expectations(df: DataFrame, max_domain: int = 50, columns: list[str] | None = None) -> DataFrame:
    """Learn type, presence and a small sorted value domain for each column.

    One approximate count rules out columns with far more than ``max_domain`` values, such
    as texts. The values of the others are unpivoted to (column, value) pairs,
    de-duplicated with map-side combine and counted exactly. The domain is NULL for a column
    with more than ``max_domain`` values and empty for one without any.
    """
    cols = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    presence = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    # The estimate is off by a few percent at most, so twice the limit leaves no column out
    about = df.agg(*[F.approx_count_distinct(c) for c in cols]).first()
    few = [c for c, n in zip(cols, about) if n <= 2 * max_domain + 2]
    distinct = _long(df, few).distinct()
    sizes = distinct.groupBy("column_name").agg(F.count("*").alias("n_values"))
    small = sizes.where(F.col("n_values") <= max_domain).select("column_name")
    domains = (
        distinct.join(F.broadcast(small), "column_name", "left_semi")
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list("value")).alias("domain"))
    )
    meta_rows = [(c, types[c].simpleString()) for c in cols]
    spark = df.sparkSession
    meta = spark.createDataFrame(meta_rows, "column_name string, data_type string")
    nulls = presence.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col(c) > 0).alias("nullable")) for c in cols])).alias("p")
    ).select("p.*")
    return (
        meta.join(nulls, "column_name")
        .join(domains, "column_name", "left")
        .join(F.broadcast(sizes), "column_name", "left")
        .select("column_name", "data_type", "nullable", F.when(
            F.col("column_name").isin(few) & (F.coalesce("n_values", F.lit(0)) <= max_domain),
            F.coalesce("domain", F.array().cast("array<string>"))).alias("domain"))
    )


def detect_anomalies(batch: DataFrame, expectations: DataFrame, min_domain_share: float = 0.0) -> DataFrame:
    """Compare a batch with saved expectations.

    Kinds: missing_column, type_change, unexpected_null, out_of_domain. The expectation
    table is one row per column (small, broadcast); the batch is scanned once for NULL
    counts and once, unpivoted, for out-of-domain values via a broadcast anti join on
    the exploded domains.
    """
    spark = batch.sparkSession
    types = {f.name: f.dataType.simpleString() for f in batch.schema.fields}
    exp_rows = expectations.select("column_name", "data_type", "nullable", F.isnotnull("domain").alias("bounded")).collect()
    n_batch = F.count("*")
    findings = []
    present = [r for r in exp_rows if r.column_name in types]
    for r in exp_rows:
        if r.column_name not in types:
            findings.append((r.column_name, "missing_column"))
        elif types[r.column_name] != r.data_type:
            findings.append((r.column_name, "type_change"))
    schema_rows = spark.createDataFrame(findings, "column_name string, kind string").select(
        "column_name", "kind", F.lit(0).cast("bigint").alias("n_rows")
    )
    checked = [r.column_name for r in present if r.bounded]
    null_targets = [r.column_name for r in present if r.nullable is False]
    stats = batch.agg(n_batch.alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in null_targets])
    null_rows = stats.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.lit("unexpected_null").alias("kind"), F.col(c).alias("n_rows"))
                  for c in null_targets]
            )
            if null_targets
            else F.array().cast("array<struct<column_name:string,kind:string,n_rows:bigint>>")
        ).alias("r")
    ).select("r.*").where(F.col("n_rows") > 0)
    domains = (
        expectations.where(F.col("column_name").isin(checked))
        .select("column_name", F.explode("domain").alias("value"))
    )
    with_domain = _long(batch, checked)
    outside = with_domain.join(F.broadcast(domains), ["column_name", "value"], "left_anti")
    nonnull = with_domain.groupBy("column_name").agg(F.count("*").alias("_nn"))
    ood = (
        outside.groupBy("column_name").agg(F.count("*").alias("n_rows"))
        .join(nonnull, "column_name")
        .where(F.col("n_rows") / F.col("_nn") > min_domain_share)
        .select("column_name", F.lit("out_of_domain").alias("kind"), "n_rows")
    )
    total = batch.agg(F.count("*")).scalar()
    found = reduce(DataFrame.unionByName, [schema_rows, null_rows, ood])
    return found.select(
        "column_name", "kind", F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") / total).alias("share"),
    )
