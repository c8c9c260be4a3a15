"""Data-quality rules for the raw complaint table.

Repair rules return the repaired rows; report rules return the offending rows (the input
is never changed). A drop rule removes a row only when its violation is true, so a NULL
never decides a row's fate and no row depends on other rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import code_point_length, has_non_ascii, is_blank

DEFAULT_ENUMS = {
    "timely_response": ["Yes", "No"],
    "consumer_disputed": ["Yes", "No", "N/A"],
}
REQUIRED_SUB_ISSUE = ["Fraud or scam", "Closing an account"]
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ZIP_PATTERN = r"^[0-9]{5}(-[0-9]{4})?\z"
MAX_TEXT_CHARS = 5000


def _as_of(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def _true(c: Column) -> Column:
    """A condition that is false when NULL."""
    return F.coalesce(c, F.lit(False))


# ---- repairs --------------------------------------------------------------------------

def fill_defaults(df: DataFrame, tags: bool = True, sub_issue: bool = True) -> DataFrame:
    """NULL tags becomes 'None' and NULL sub_issue becomes 'NA'; state is left alone."""
    fills = {}
    if tags and "tags" in df.columns:
        fills["tags"] = "None"
    if sub_issue and "sub_issue" in df.columns:
        fills["sub_issue"] = "NA"
    return df.na.fill(fills) if fills else df


def drop_invalid_ids(df: DataFrame, id_col: str = "complaint_id") -> DataFrame:
    """Keep rows whose id is positive; a NULL id is kept (its violation is unknown)."""
    return df.where(~_true(F.col(id_col) <= 0))


def dedupe_by_id(df: DataFrame, id_col: str = "complaint_id") -> DataFrame:
    """One whole row per id.

    The survivor is the smallest row (struct order over all columns), so the choice is
    deterministic and never mixes columns. It is a hash aggregation with map-side
    combine: a hot id with many copies collapses before the shuffle.
    """
    others = [c for c in df.columns if c != id_col]
    picked = df.groupBy(id_col).agg(F.min(F.struct(*others)).alias("_row"))
    return picked.select(id_col, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def clamp_durations(df: DataFrame, col: str = "time_resolved_in_days") -> DataFrame:
    """Negative durations become 0; NULL stays NULL."""
    c = F.col(col)
    return df.withColumn(col, F.when(c < 0, F.lit(0).cast(df.schema[col].dataType)).otherwise(c))


def parse_iso_date(c: Column) -> Column:
    """A date when the text is exactly YYYY-MM-DD and a valid calendar date, else NULL."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_dates(df: DataFrame, col: str = "date_sent_to_company", strict: bool = True) -> DataFrame:
    """Parse the sent date. With ``strict``, the job fails on the first non-NULL value that
    doesn't parse; otherwise such values become NULL."""
    parsed = parse_iso_date(F.col(col))
    if strict:
        message = F.concat(F.lit(f"{col} holds no date: "), F.col(col))
        parsed = F.when(F.col(col).isNotNull() & parsed.isNull(), F.raise_error(message).cast("date")).otherwise(parsed)
    return df.withColumn(col, parsed)


def drop_future_dates(df: DataFrame, as_of=None, col: str = "date_received") -> DataFrame:
    """Drop rows received after ``as_of`` (default today); NULL dates stay."""
    return df.where(~_true(F.col(col) > _as_of(as_of)))


def drop_inverted_dates(df: DataFrame, received: str = "date_received", resolved: str = "date_resolved") -> DataFrame:
    """Drop rows resolved before they were received; a NULL date keeps the row."""
    return df.where(~_true(F.col(resolved) < F.col(received)))


def truncate_text(df: DataFrame, col: str = "complaint", max_chars: int = MAX_TEXT_CHARS) -> DataFrame:
    """Cut the English text to its first ``max_chars`` code points; the Hindi text stays whole."""
    return df.withColumn(col, F.substring(F.col(col).cast("string"), 1, max_chars))


def enforce_enum(df: DataFrame, allowed: dict[str, list[str]] | None = None) -> DataFrame:
    """Values outside a column's allowed set become NULL; absent columns are skipped."""
    allowed = DEFAULT_ENUMS if allowed is None else allowed
    for name, values in allowed.items():
        if name in df.columns:
            df = df.withColumn(name, F.when(F.col(name).isin(values), F.col(name)))
    return df


# ---- reports ---------------------------------------------------------------------------

def text_quality_counts(df: DataFrame, col: str = "complaint") -> DataFrame:
    """One row of overlapping counts: blank, shorter than 10, longer than 5,000, non-ASCII."""
    c = F.col(col)
    n = code_point_length(c)
    return df.agg(
        F.count_if(_true(is_blank(c))).alias("n_blank"),
        F.count_if(_true(n < 10)).alias("n_short"),
        F.count_if(_true(n > MAX_TEXT_CHARS)).alias("n_long"),
        F.count_if(_true(has_non_ascii(c))).alias("n_non_ascii"),
    )


def sent_before_received(df: DataFrame) -> Column:
    return parse_iso_date(F.col("date_sent_to_company")) < F.col("date_received")


def check_sent_date(df: DataFrame) -> DataFrame:
    """Rows sent to the company before they were received (unparseable sends are skipped)."""
    sent = parse_iso_date(F.col("date_sent_to_company"))
    return df.where(_true(sent < F.col("date_received"))).select(
        "complaint_id", "date_received", sent.alias("date_sent_to_company")
    )


def dispute_conflict(df: DataFrame) -> Column:
    return (F.col("consumer_disputed") == "Yes") & (F.col("company_response_consumer") == "In progress")


def check_dispute_conflict(df: DataFrame) -> DataFrame:
    """Rows disputed while the response is still in progress (exact, case-sensitive)."""
    return df.where(_true(dispute_conflict(df))).select(
        "complaint_id", "consumer_disputed", "company_response_consumer"
    )


def bad_zipcode(df: DataFrame) -> Column:
    return ~F.col("zipcode").rlike(ZIP_PATTERN)


def check_zipcode(df: DataFrame) -> DataFrame:
    """Non-NULL ZIP codes that are not 5 digits with an optional -4 digits."""
    return df.where(_true(bad_zipcode(df))).select("complaint_id", "zipcode")


def missing_sub_issue(df: DataFrame, required_issues: list[str] | None = None) -> Column:
    req = REQUIRED_SUB_ISSUE if required_issues is None else required_issues
    return F.col("issue").isin(req) & (F.col("sub_issue").isNull() | (F.col("sub_issue") == ""))


def check_required_sub_issue(df: DataFrame, required_issues: list[str] | None = None) -> DataFrame:
    """Rows whose issue needs a sub-issue but have NULL or exactly '' (blank counts as present)."""
    return df.where(_true(missing_sub_issue(df, required_issues))).select("complaint_id", "issue", "sub_issue")


# ---- the ordered rule chain ------------------------------------------------------------

RULES = [
    "fill_tags",
    "drop_invalid_ids",
    "dedupe_by_id",
    "clamp_durations",
    "parse_dates",
    "drop_future_dates",
    "drop_inverted_dates",
    "truncate_text",
    "enforce_enum",
]


def validate_rows(df: DataFrame, as_of=None) -> DataFrame:
    """The quality rules in order, as one lazy plan (one shuffle, for the id dedupe)."""
    out = fill_defaults(df, tags=True, sub_issue=False)
    out = drop_invalid_ids(out)
    out = dedupe_by_id(out)
    out = clamp_durations(out)
    out = parse_dates(out, strict=False)
    out = drop_future_dates(out, as_of)
    out = drop_inverted_dates(out)
    out = truncate_text(out)
    out = enforce_enum(out)
    return out


def violation_report(df: DataFrame, as_of=None) -> DataFrame:
    """(rule, violations) for every rule and check, from one pass over the raw rows.

    Violations are counted on the raw input, so the counts do not depend on rule order;
    the id dedupe counts the rows beyond the first of each id.
    """
    enum_viol = F.lit(False)
    for name, values in DEFAULT_ENUMS.items():
        enum_viol = enum_viol | _true(F.col(name).isNotNull() & ~F.col(name).isin(values))
    sent = F.col("date_sent_to_company")
    n = code_point_length(F.col("complaint"))
    row = df.agg(
        F.count_if(F.col("tags").isNull()).alias("fill_tags"),
        F.count_if(_true(F.col("complaint_id") <= 0)).alias("drop_invalid_ids"),
        (F.count("complaint_id") - F.count_distinct("complaint_id")
         + F.greatest(F.count_if(F.col("complaint_id").isNull()) - 1, F.lit(0))).alias("dedupe_by_id"),
        F.count_if(_true(F.col("time_resolved_in_days") < 0)).alias("clamp_durations"),
        F.count_if(sent.isNotNull() & parse_iso_date(sent).isNull()).alias("parse_dates"),
        F.count_if(_true(F.col("date_received") > _as_of(as_of))).alias("drop_future_dates"),
        F.count_if(_true(F.col("date_resolved") < F.col("date_received"))).alias("drop_inverted_dates"),
        F.count_if(_true(n > MAX_TEXT_CHARS)).alias("truncate_text"),
        F.count_if(enum_viol).alias("enforce_enum"),
        F.count_if(_true(is_blank(F.col("complaint")))).alias("text_blank"),
        F.count_if(_true(n < 10)).alias("text_short"),
        F.count_if(_true(has_non_ascii(F.col("complaint")))).alias("text_non_ascii"),
        F.count_if(_true(sent_before_received(df))).alias("check_sent_date"),
        F.count_if(_true(dispute_conflict(df))).alias("check_dispute_conflict"),
        F.count_if(_true(bad_zipcode(df))).alias("check_zipcode"),
        F.count_if(_true(missing_sub_issue(df))).alias("check_required_sub_issue"),
    )
    names = row.columns
    stacked = ", ".join(f"'{c}', `{c}`" for c in names)
    return row.selectExpr(f"stack({len(names)}, {stacked}) as (rule, violations)").withColumn(
        "violations", F.col("violations").cast("bigint")
    )
