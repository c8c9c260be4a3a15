"""Schema conformance and statistics jobs over the complaint table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators import profile as p
from murmur.operators import quality as q
from murmur.session import scratch_path
from murmur.sources import complaints as src


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_complaints(spark, data_dir)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.conform_schema(_raw(spark, data_dir))


CONFORMED_SQL = """
SELECT complaint_id, date_received::TIMESTAMP AS date_received, date_resolved::TIMESTAMP AS date_resolved,
       CASE WHEN time_resolved_in_days BETWEEN -32768 AND 32767 THEN time_resolved_in_days::SMALLINT END AS time_resolved_in_days,
       complaint, complaint_hindi, product, department, sub_product, issue, sub_issue, company, state, zipcode,
       company_response_consumer, consumer_consent_provided, submitted_via,
       CASE WHEN regexp_full_match(date_sent_to_company, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(date_sent_to_company, '%Y-%m-%d') END AS date_sent_to_company,
       timely_response, consumer_disputed
FROM complaints_raw
"""


def length_outliers(spark: SparkSession, data_dir: str, max_length: int = p.MAX_LENGTH) -> DataFrame:
    return p.length_outliers(_raw(spark, data_dir), max_length)


LENGTH_OUTLIERS_SQL = """
WITH t AS (SELECT count(*) AS n_rows, count_if(length(complaint) > 6000) AS n_out FROM complaints_raw)
SELECT complaint_id, length(complaint)::INT AS complaint_length, n_out AS n_outliers, n_out * 100.0 / n_rows AS pct_outliers
FROM complaints_raw, t WHERE length(complaint) > 6000
"""


def drop_length_outliers(spark: SparkSession, data_dir: str, max_length: int = p.MAX_LENGTH) -> DataFrame:
    return p.drop_length_outliers(_raw(spark, data_dir), max_length).select("complaint_id", "complaint")


SHORT_ENOUGH_SQL = "SELECT complaint_id, complaint FROM complaints_raw WHERE length(complaint) <= 6000"


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.category_distribution(_raw(spark, data_dir))


_DIST_CTE = """
WITH long AS (
  SELECT 'product' AS column_name, product AS value FROM complaints_raw
  UNION ALL SELECT 'department', department FROM complaints_raw
  UNION ALL SELECT 'issue', issue FROM complaints_raw),
dist AS (
  SELECT column_name, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
  FROM long GROUP BY column_name, value)
"""

CATEGORY_SHARES_SQL = _DIST_CTE + "SELECT column_name, value, n, share FROM dist"


def minority_classes(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    return p.minority_classes(_raw(spark, data_dir), threshold)


MINORITY_SQL = _DIST_CTE + "SELECT column_name, value, n, share FROM dist WHERE share < 0.01"


def yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.yearly_stats(_raw(spark, data_dir))


_YEARLY_CTE = """
WITH y AS (
  SELECT year(date_received)::INT AS year, count(complaint_id) AS n_complaints,
         (count(DISTINCT product) + CASE WHEN count_if(product IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT AS n_products,
         (count(DISTINCT issue) + CASE WHEN count_if(issue IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT AS n_issues
  FROM complaints_raw WHERE date_received IS NOT NULL GROUP BY 1),
yoy AS (
  SELECT year,
         n_complaints / lag(n_complaints) OVER (ORDER BY year) - 1 AS volume_change,
         n_products / lag(n_products) OVER (ORDER BY year) - 1 AS product_change,
         n_issues / lag(n_issues) OVER (ORDER BY year) - 1 AS issue_change
  FROM y)
"""

YEARLY_SQL = _YEARLY_CTE + "SELECT year, n_complaints, n_products, n_issues FROM y"


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.year_over_year(_raw(spark, data_dir))


YOY_SQL = _YEARLY_CTE + "SELECT year, volume_change, product_change, issue_change FROM yoy"


def significant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.significant_changes(_raw(spark, data_dir))


SIGNIFICANT_SQL = _YEARLY_CTE + """
SELECT year, volume_change, product_change, issue_change FROM yoy
WHERE abs(volume_change) > 0.5 OR abs(product_change) > 0.3 OR abs(issue_change) > 0.3
"""


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.duplicate_texts(_raw(spark, data_dir))


REPEATED_TEXTS_SQL = """
SELECT complaint, count(*) AS complaint_count FROM complaints_raw GROUP BY complaint HAVING count(*) > 1
"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.duplicate_rows(_raw(spark, data_dir)).select("complaint_id", "complaint", "product")


REPEATED_TEXT_ROWS_SQL = """
SELECT complaint_id, complaint, product FROM complaints_raw
WHERE complaint IN (SELECT complaint FROM complaints_raw WHERE complaint IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
"""


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.summary_report(_raw(spark, data_dir))


SUMMARY_SQL = """
SELECT count(*) AS n_rows, 22 AS n_columns, min(date_received) AS first_received, max(date_received) AS last_received,
       count_if(date_resolved < date_received) AS n_resolved_before_received
FROM complaints_raw
"""


def top_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return p.top_categories(_raw(spark, data_dir), k)


TOP_CATEGORIES_SQL = """
WITH long AS (
  SELECT 'product' AS column_name, product AS value FROM complaints_raw
  UNION ALL SELECT 'issue', issue FROM complaints_raw),
c AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY ALL),
r AS (SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS share,
             row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS rank FROM c)
SELECT column_name, rank::INT AS rank, value, n, share FROM r WHERE rank <= 5
"""


def column_profile(spark: SparkSession, data_dir: str, null_threshold: float = 0.99) -> DataFrame:
    return p.column_profile(_raw(spark, data_dir), null_threshold)


def _profile_sql() -> str:
    parts = []
    for name, dtype in src.RAW_COLUMNS:
        if dtype.simpleString() == "date":
            lo, hi = f"strftime(min({name}), '%Y-%m-%d')", f"strftime(max({name}), '%Y-%m-%d')"
        else:
            lo, hi = f"min({name})::VARCHAR", f"max({name})::VARCHAR"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS n_rows, 1 - count({name}) / count(*) AS null_share, "
            f"count(DISTINCT {name}) AS n_distinct, {lo} AS min_value, {hi} AS max_value, "
            f"1 - count({name}) / count(*) >= 0.99 AS nearly_empty FROM complaints_raw"
        )
    return "\nUNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()


def infer_expectations(spark: SparkSession, data_dir: str, max_domain: int = 50, out_dir: str | None = None) -> DataFrame:
    """Learn expectations from the whole table and save them as a frozen table."""
    exp = p.infer_expectations(_raw(spark, data_dir), max_domain)
    path = out_dir or scratch_path(spark, "expectations")
    exp.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _expectations_sql() -> str:
    parts = []
    for name, dtype in src.RAW_COLUMNS:
        text = f"strftime({name}, '%Y-%m-%d')" if dtype.simpleString() == "date" else f"{name}::VARCHAR"
        parts.append(
            f"SELECT '{name}' AS column_name, '{dtype.simpleString()}' AS data_type, count_if({name} IS NULL) > 0 AS nullable, "
            f"CASE WHEN count(DISTINCT {text}) <= 50 THEN list_sort(coalesce(list(DISTINCT {text}) FILTER (WHERE {text} IS NOT NULL), [])) END AS domain "
            f"FROM complaints_raw"
        )
    return "\nUNION ALL ".join(parts)


EXPECTATIONS_SQL = _expectations_sql()


def detect_anomalies(spark: SparkSession, data_dir: str, min_domain_share: float = 0.0,
                     split_date: str = "2020-01-01", max_domain: int = 50) -> DataFrame:
    """Expectations learned on rows received before ``split_date``; the batch is the rest."""
    raw = _raw(spark, data_dir)
    cut = F.lit(split_date).cast("date")
    reference = raw.where(F.col("date_received") < cut)
    batch = raw.where(F.col("date_received") >= cut)
    path = scratch_path(spark, "expectations")
    p.infer_expectations(reference, max_domain).write.parquet(path)
    exp = spark.read.parquet(path)
    return p.detect_anomalies(batch, exp, min_domain_share)


def profile_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Validated rows -> conformed, NULL sub-issue defaulted, over-long or missing texts
    dropped. Writes the profiled table and the statistics reports, returns the table."""
    out = out_dir or scratch_path(spark, "profiled")
    q.validate_rows(_raw(spark, data_dir), as_of).write.mode("overwrite").parquet(f"{out}/validated")
    conformed = p.conform_schema(spark.read.parquet(f"{out}/validated"))
    rows = p.drop_length_outliers(q.fill_defaults(conformed, tags=False, sub_issue=True))
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    profiled = spark.read.parquet(f"{out}/rows")
    reports = f"{out}/reports"
    # Reports that others derive from are written first and read back.
    _write_all({
        f"{reports}/yearly_stats": p.yearly_stats(profiled),
        f"{reports}/category_distribution": p.category_distribution(profiled),
        f"{reports}/duplicate_texts": p.duplicate_texts(profiled),
    })
    yoy = p.changes_from_stats(spark.read.parquet(f"{reports}/yearly_stats"))
    shares = spark.read.parquet(f"{reports}/category_distribution")
    repeated = spark.read.parquet(f"{reports}/duplicate_texts").where(F.col("complaint").isNotNull())
    derived = {
        "length_outliers": p.length_outliers(conformed),
        "minority_classes": shares.where(F.col("share") < 0.01),
        "year_over_year": yoy,
        "significant_changes": p.sharp_changes(yoy),
        "duplicate_rows": profiled.join(repeated.select("complaint"), "complaint", "left_semi").select(
            "complaint_id", "complaint", "product"),
    }
    _write_all({f"{reports}/{name}": report for name, report in derived.items()})
    return profiled


def _write_all(outputs: dict[str, DataFrame], workers: int = 4) -> None:
    """Write independent report tables as concurrent Spark jobs (they share the cluster;
    each is small, so running them side by side hides per-job start-up)."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(df.write.mode("overwrite").parquet, path) for path, df in outputs.items()]
        for f in futures:
            f.result()


def profiled_rows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The profiled rows as a lazy plan, without writing anything."""
    validated = q.validate_rows(_raw(spark, data_dir), as_of)
    return p.drop_length_outliers(q.fill_defaults(p.conform_schema(validated), tags=False, sub_issue=True))
