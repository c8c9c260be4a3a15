"""Validation jobs over the raw complaint table.

Each job takes a session and the folder holding the input tables, and returns a lazy
DataFrame. Constants ending in ``_SQL`` state the same result in plain SQL over views
named after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.operators import quality as q
from murmur.session import scratch_path
from murmur.sources import complaints as src
from murmur.sources.tables import COMPLAINTS, table_path


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_complaints(spark, data_dir)


def scan_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table with its declared schema, checked before any row is returned."""
    return src.scan_complaints(spark, table_path(data_dir, COMPLAINTS))


SCAN_COMPLAINTS_SQL = """
SELECT complaint_id, date_received, date_resolved, time_resolved_in_days, complaint, complaint_hindi,
       product, department, sub_product, issue, sub_issue, company, state, zipcode,
       company_response_consumer, consumer_consent_provided, submitted_via, date_sent_to_company,
       timely_response, consumer_disputed, tags, company_response_public
FROM complaints_raw
"""


def scan_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round trip through a headed, quoted, multi-line CSV folder and read it back."""
    path = out_dir or scratch_path(spark, "complaints-csv")
    src.write_csv(_raw(spark, data_dir), path)
    return src.read_csv(spark, path)


SCAN_CSV_SQL = SCAN_COMPLAINTS_SQL


def scan_year_interval(spark: SparkSession, data_dir: str, start_year: int = 2018, end_year: int = 2020,
                       label: str = "product", limit: int | None = None) -> DataFrame:
    return src.scan_year_interval(_raw(spark, data_dir), start_year, end_year, label, limit)


YEAR_INTERVAL_SQL = """
SELECT complaint_id, complaint AS complaint_english, complaint_hindi, product
FROM complaints_raw WHERE year(date_received) BETWEEN 2018 AND 2020
"""


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.fill_defaults(_raw(spark, data_dir)).select("complaint_id", "tags", "sub_issue", "state")


FILL_DEFAULTS_SQL = """
SELECT complaint_id, coalesce(tags, 'None') AS tags, coalesce(sub_issue, 'NA') AS sub_issue, state
FROM complaints_raw
"""


def drop_invalid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.drop_invalid_ids(_raw(spark, data_dir)).select("complaint_id", "date_received", "company")


POSITIVE_IDS_SQL = "SELECT complaint_id, date_received, company FROM complaints_raw WHERE complaint_id > 0"


def dedupe_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.dedupe_by_id(_raw(spark, data_dir)).select(
        "complaint_id", "company_response_consumer", "date_resolved", "time_resolved_in_days"
    )


def clamp_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.clamp_durations(_raw(spark, data_dir)).select("complaint_id", "time_resolved_in_days")


CLAMPED_DURATIONS_SQL = """
SELECT complaint_id, CASE WHEN time_resolved_in_days < 0 THEN 0 ELSE time_resolved_in_days END AS time_resolved_in_days
FROM complaints_raw
"""


def parse_dates(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    return q.parse_dates(_raw(spark, data_dir), strict=strict).select("complaint_id", "date_sent_to_company")


def drop_future_dates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return q.drop_future_dates(_raw(spark, data_dir), as_of).select("complaint_id", "date_received")


NOT_FUTURE_SQL = """
SELECT complaint_id, date_received FROM complaints_raw
WHERE NOT coalesce(date_received > current_date, false)
"""


def drop_inverted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.drop_inverted_dates(_raw(spark, data_dir)).select("complaint_id", "date_received", "date_resolved")


NOT_INVERTED_SQL = """
SELECT complaint_id, date_received, date_resolved FROM complaints_raw
WHERE NOT coalesce(date_resolved < date_received, false)
"""


def text_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.text_quality_counts(_raw(spark, data_dir))


# Unicode whitespace spelled out for RE2, whose \s is ASCII only.
_WS_RE2 = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

TEXT_QUALITY_SQL = f"""
SELECT count_if(regexp_replace(complaint, '{_WS_RE2}+', '', 'g') = '') AS n_blank,
       count_if(length(complaint) < 10) AS n_short,
       count_if(length(complaint) > 5000) AS n_long,
       count_if(regexp_matches(complaint, '[^\\x00-\\x7F]')) AS n_non_ascii
FROM complaints_raw
"""


def truncate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.truncate_text(_raw(spark, data_dir)).select("complaint_id", "complaint", "complaint_hindi")


TRUNCATED_TEXT_SQL = """
SELECT complaint_id, substring(complaint, 1, 5000) AS complaint, complaint_hindi FROM complaints_raw
"""


def check_sent_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_sent_date(_raw(spark, data_dir))


EARLY_SENDS_SQL = """
WITH p AS (
  SELECT complaint_id, date_received,
         CASE WHEN regexp_full_match(date_sent_to_company, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date_sent_to_company, '%Y-%m-%d')::DATE END AS sent
  FROM complaints_raw)
SELECT complaint_id, date_received, sent AS date_sent_to_company FROM p WHERE sent < date_received
"""


def check_dispute_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_dispute_conflict(_raw(spark, data_dir))


DISPUTE_CONFLICT_SQL = """
SELECT complaint_id, consumer_disputed, company_response_consumer FROM complaints_raw
WHERE consumer_disputed = 'Yes' AND company_response_consumer = 'In progress'
"""


def check_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_zipcode(_raw(spark, data_dir))


BAD_ZIPCODE_SQL = """
SELECT complaint_id, zipcode FROM complaints_raw
WHERE zipcode IS NOT NULL AND NOT regexp_full_match(zipcode, '[0-9]{5}(-[0-9]{4})?')
"""


def enforce_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.enforce_enum(_raw(spark, data_dir)).select("complaint_id", "timely_response", "consumer_disputed")


ENUMS_SQL = """
SELECT complaint_id,
       CASE WHEN timely_response IN ('Yes', 'No') THEN timely_response END AS timely_response,
       CASE WHEN consumer_disputed IN ('Yes', 'No', 'N/A') THEN consumer_disputed END AS consumer_disputed
FROM complaints_raw
"""


def check_required_sub_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_required_sub_issue(_raw(spark, data_dir))


MISSING_SUB_ISSUE_SQL = """
SELECT complaint_id, issue, sub_issue FROM complaints_raw
WHERE issue IN ('Fraud or scam', 'Closing an account') AND (sub_issue IS NULL OR sub_issue = '')
"""


def validate_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """The ordered quality rules. Writes the validated rows and the per-rule report under
    ``out_dir`` and returns the validated rows as written."""
    raw = _raw(spark, data_dir)
    out = out_dir or scratch_path(spark, "validated")
    q.violation_report(raw, as_of).coalesce(1).write.mode("overwrite").parquet(f"{out}/report")
    q.validate_rows(raw, as_of).write.mode("overwrite").parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")
