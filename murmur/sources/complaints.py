"""The complaint table: declared schemas, the checked scan, CSV round trip, year-range fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.sources.tables import COMPLAINTS, spread, table_path

# The 22 raw columns, in stored order, with their declared types.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("complaint_id", T.LongType()),
    ("date_received", T.DateType()),
    ("date_resolved", T.DateType()),
    ("time_resolved_in_days", T.LongType()),
    ("complaint", T.StringType()),
    ("complaint_hindi", T.StringType()),
    ("product", T.StringType()),
    ("department", T.StringType()),
    ("sub_product", T.StringType()),
    ("issue", T.StringType()),
    ("sub_issue", T.StringType()),
    ("company", T.StringType()),
    ("state", T.StringType()),
    ("zipcode", T.StringType()),
    ("company_response_consumer", T.StringType()),
    ("consumer_consent_provided", T.StringType()),
    ("submitted_via", T.StringType()),
    ("date_sent_to_company", T.StringType()),
    ("timely_response", T.StringType()),
    ("consumer_disputed", T.StringType()),
    ("tags", T.StringType()),
    ("company_response_public", T.StringType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])

# The two nearly empty columns dropped when the table is conformed.
SPARSE_COLUMNS = ["tags", "company_response_public"]

# Conformed (profiled) column order: the raw columns minus the sparse ones.
CONFORMED_COLUMNS = [n for n, _ in RAW_COLUMNS if n not in SPARSE_COLUMNS]


class SchemaMismatch(ValueError):
    """The stored table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, declared: T.StructType) -> None:
    """Fail before any output when a declared column is missing or mistyped."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in stored]
    mistyped = [
        f"{f.name}: stored {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}"
        for f in declared.fields
        if f.name in stored and stored[f.name] != f.dataType
    ]
    if missing or mistyped:
        raise SchemaMismatch(f"missing columns {missing}; mistyped {mistyped}")


def scan_complaints(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw complaint table with its declared 22-column schema.

    The stored schema is checked first (the Parquet footer only, no data is read), so a
    missing or mistyped column fails the job before any output. Extra stored columns
    are pruned away; values are returned exactly as stored.
    """
    df = spark.read.parquet(path)
    check_schema(df, RAW_SCHEMA)
    return df.select(*[n for n, _ in RAW_COLUMNS])


def read_complaints(spark: SparkSession, root: str) -> DataFrame:
    """The checked raw table, spread over the cores when it is stored in few splits."""
    return spread(scan_complaints(spark, table_path(root, COMPLAINTS)))


# CSV settings that keep quoted multi-line text, quotes, CR, tabs and edge spaces
# unchanged. NULL is written as the conventional \N marker, so it stays apart from the
# empty string (written as ""); a text that begins with a backslash gets another one.
CSV_NULL = "\\N"
_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL,
}


def _change_texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
                       for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder."""
    marked = _change_texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    marked.write.mode(mode).options(**_CSV_COMMON).option("quoteAll", "true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read a headed CSV folder with a declared schema (no inference); bad rows fail the read."""
    rows = (
        spark.read.schema(schema).options(**_CSV_COMMON)
        .option("multiLine", "true").option("mode", "FAILFAST")
        .csv(path)
    )
    return _change_texts(rows, lambda c: F.when(c.startswith("\\"), F.substr(c, F.lit(2))).otherwise(c))


def scan_year_interval(
    df: DataFrame,
    start_year: int = 2018,
    end_year: int = 2020,
    label: str = "product",
    limit: int | None = None,
) -> DataFrame:
    """Complaint texts and one label for complaints received within a year range.

    Both years are inclusive. The year filter is written as a date range so it is pushed
    into the Parquet scan. With ``limit``, the first rows by complaint id are returned
    (a top-k, which Spark runs as a per-partition top-k and a final merge).
    """
    if label not in ("product", "department"):
        raise ValueError("label must be 'product' or 'department'")
    start = F.lit(f"{start_year:04d}-01-01").cast("date")
    end = F.lit(f"{end_year:04d}-12-31").cast("date")
    out = df.where(F.col("date_received").between(start, end)).select(
        "complaint_id",
        F.col("complaint").alias("complaint_english"),
        "complaint_hindi",
        label,
    )
    if limit is not None:
        out = out.orderBy("complaint_id").limit(limit)
    return out
