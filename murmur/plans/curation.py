"""Curation jobs: filters, language detection, cleaning, masking and the daily curation run."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.pii import mask_pii as mask_pii_column
from murmur.functions.pii import mask_pronouns as mask_pronouns_column
from murmur.functions.text import scrub_redactions as scrub_column
from murmur.operators import cleaning as c
from murmur.operators import feature_table
from murmur.operators import masking as m
from murmur.operators import profile as p
from murmur.operators import quality as q
from murmur.operators.privacy import audit
from murmur.operators.translation import MAX_TOKENS, translate
from murmur.plans.profiling import profile_stage, profiled_rows
from murmur.session import scratch_path
from murmur.sources import complaints as src
from murmur.sources.complaints import CONFORMED_COLUMNS
from murmur.sources.tables import GLOSSARY, LEXICON, read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_complaints(spark, data_dir)


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.load_lexicon(read_table(spark, data_dir, LEXICON))


def filter_word_count(spark: SparkSession, data_dir: str, min_words: int = c.MIN_WORDS) -> DataFrame:
    return c.filter_word_count(_raw(spark, data_dir), min_words).select("complaint_id", "complaint", "complaint_hindi")


WORDY_SQL = """
SELECT complaint_id, complaint, complaint_hindi FROM complaints_raw
WHERE len(string_split(complaint, ' ')) > 5 AND len(string_split(complaint_hindi, ' ')) > 5
"""


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.filter_date_range(_raw(spark, data_dir)).select("complaint_id", "date_received")


IN_WINDOW_SQL = """
SELECT complaint_id, date_received FROM complaints_raw
WHERE date_received BETWEEN DATE '2015-03-19' AND DATE '2024-07-28'
"""


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.with_languages(_raw(spark, data_dir)).select("complaint_id", "complaint_language", "hindi_language")


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.filter_language(_raw(spark, data_dir)).select("complaint_id", "complaint")


def curate_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of detected languages, the complaints whose English or Hindi column isn't in its own language."""
    coded = c.with_languages(_raw(spark, data_dir).select("complaint_id", "complaint", "complaint_hindi"))
    codes = [F.coalesce(name, F.lit("UND")).alias(name) for name in ("complaint_language", "hindi_language")]
    return coded.select("complaint_id", *codes).where("complaint_language != 'EN' or hindi_language != 'HI'").groupBy(
        "complaint_language", "hindi_language").agg(F.count_distinct("complaint_id").alias("complaints"))


def join_branches(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Word-and-date branch joined with the Devanagari-text branch on the id."""
    profiled = profiled_rows(spark, data_dir, as_of)
    left = c.filter_date_range(c.filter_word_count(profiled)).drop("date_resolved", "complaint_hindi")
    right = profiled.where(c.has_devanagari("complaint_hindi")).select("complaint_id", "date_resolved", "complaint_hindi")
    return c.join_branches(left, right, columns=CONFORMED_COLUMNS)


def dedupe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.dedupe_text(c.lower_text(_raw(spark, data_dir))).select("product", "complaint", "complaint_id")


DEDUPED_TEXT_SQL = """
SELECT product, lower(complaint) AS complaint, min(complaint_id) AS complaint_id
FROM complaints_raw GROUP BY product, lower(complaint)
"""


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.drop_null_keys(_raw(spark, data_dir)).select("complaint_id", "product", "department", "complaint")


KEYED_SQL = """
SELECT complaint_id, product, department, complaint FROM complaints_raw
WHERE product IS NOT NULL AND department IS NOT NULL AND complaint IS NOT NULL
"""


def scrub_redactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.scrub_texts(_raw(spark, data_dir)).select("complaint_id", "complaint", "complaint_hindi")


def clean_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Profiled rows -> lower-case, one row per (product, text), NULL keys dropped, scrubbed.
    Writes the cleaned table and returns it."""
    out = out_dir or scratch_path(spark, "cleaned")
    c.clean_stage(profiled_rows(spark, data_dir, as_of)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.standardize_labels(_raw(spark, data_dir)).select("complaint_id", "product", "department")


_SYNONYM_CASE = """CASE lower(product)
    WHEN 'credit reporting' THEN 'credit / debt management & repair services'
    WHEN 'credit reporting or other personal consumer reports' THEN 'credit / debt management & repair services'
    WHEN 'credit reporting, credit repair services, or other personal consumer reports' THEN 'credit / debt management & repair services'
    WHEN 'debt or credit management' THEN 'credit / debt management & repair services'
    WHEN 'debt collection' THEN 'credit / debt management & repair services'
    WHEN 'money transfer, virtual currency, or money service' THEN 'money transfers'
    WHEN 'bank account or service' THEN 'checking or savings account'
    WHEN 'payday loan, title loan, or personal loan' THEN 'payday loan'
    WHEN 'payday loan, title loan, personal loan, or advance loan' THEN 'payday loan'
    WHEN 'credit card' THEN 'credit / prepaid card services'
    WHEN 'credit card or prepaid card' THEN 'credit / prepaid card services'
    WHEN 'prepaid card' THEN 'credit / prepaid card services'
    WHEN 'vehicle loan or lease' THEN 'vehicle loan'
    ELSE lower(product) END"""

STANDARD_LABELS_SQL = f"""
SELECT complaint_id, {_SYNONYM_CASE} AS product, lower(department) AS department
FROM complaints_raw WHERE product IS NOT NULL AND lower(product) <> 'other financial service'
"""


def slice_rows(spark: SparkSession, data_dir: str, offset: int = 0, n: int = 1000) -> DataFrame:
    return c.slice_rows(_raw(spark, data_dir).select("complaint_id", "complaint"), offset, n)


def mask_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch personal-data masking of the raw English texts."""
    return _raw(spark, data_dir).select("complaint_id", mask_pii_column("complaint").alias("complaint"))


def mask_pronouns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("complaint_id", mask_pronouns_column("complaint").alias("complaint"))


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lexicon(spark, data_dir)


LEXICON_SQL = """
SELECT DISTINCT language, w AS word FROM (
  SELECT language, regexp_replace(word, '^\\s+|\\s+$', '', 'g') AS w FROM lexicon_words)
WHERE language IS NOT NULL AND w IS NOT NULL AND w <> ''
"""


def mask_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir).select("complaint_id", "complaint", "complaint_hindi")
    return m.mask_lexicon(raw, _lexicon(spark, data_dir))


def mask_lexicon_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir).select("complaint_id", "complaint")
    return m.mask_lexicon_fuzzy(raw, _lexicon(spark, data_dir)).select("complaint_id", "masked_text")


def process_hindi(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir).select("complaint_id", "complaint_hindi")
    return m.process_hindi(raw, _lexicon(spark, data_dir)).select("complaint_id", "processed_text")


def curate_rows(raw: DataFrame, lexicon: DataFrame, as_of=None) -> DataFrame:
    """The curation dataflow as one lazy plan.

    validate -> conform -> default sub-issue -> length filter -> word, date and language
    filters (one conjunctive filter; the ids are unique after validation, so this equals
    re-joining two filtered branches) -> clean -> mask personal data -> mask profanity ->
    standardise labels. Two shuffles: the id dedupe and the (product, text) dedupe.
    """
    validated = q.validate_rows(raw, as_of)
    profiled = p.drop_length_outliers(q.fill_defaults(p.conform_schema(validated), tags=False, sub_issue=True))
    return curate_profiled(profiled, lexicon)


def curate_profiled(profiled: DataFrame, lexicon: DataFrame, mask_first: bool = False,
                    columns: tuple[str, ...] = ("complaint",)) -> DataFrame:
    """The curation steps after profiling: word, date and language filters, cleaning,
    personal-data and profanity masking, label standardisation.

    Personal data is masked in ``columns``. Cleaning removes the punctuation that e-mail
    addresses, dates and numbers are known by; with ``mask_first`` they are masked before."""
    filtered = c.filter_language(c.filter_date_range(c.filter_word_count(profiled)))
    if mask_first:
        masked = c.clean_stage(filtered, columns)
    else:
        masked = c.clean_stage(filtered).withColumns({name: mask_pii_column(name) for name in columns})
    abuse_free = m.mask_lexicon(masked, lexicon)
    return c.standardize_labels(abuse_free)


def curate_complaints(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=None,
                      publish_to: str | None = None, partition_by_year: bool = False, mask_first: bool = False,
                      columns: tuple[str, ...] = ("complaint",)) -> DataFrame:
    """The daily curation job.

    Writes, under ``out_dir``: the quality report, the validated and profiled tables with
    the profile reports, and the curated table (replacing any previous one). Each stage
    reads the table the previous stage wrote, so no stage is computed twice and a lost
    executor only repeats the current stage. With ``publish_to`` the curated rows are
    also appended to that feature table. With ``partition_by_year`` the curated table is
    laid out in one folder per year received, so year-range readers prune folders.
    ``mask_first`` and ``columns`` say when and where personal data is masked (see
    ``curate_profiled``). Returns the curated table as written.
    """
    out = out_dir or scratch_path(spark, "curated")
    raw = _raw(spark, data_dir)
    report = q.violation_report(raw, as_of).coalesce(1).write.mode("overwrite")
    # The quality report is independent of the profile stage; its job runs alongside.
    with ThreadPoolExecutor(max_workers=1) as pool:
        pending = pool.submit(report.parquet, f"{out}/quality_report")
        profiled = profile_stage(spark, data_dir, out_dir=f"{out}/profile", as_of=as_of)
        pending.result()
    curated = curate_profiled(profiled, _lexicon(spark, data_dir), mask_first, columns)
    if partition_by_year:
        # Every task writes its own files per year, so a year holding most rows is still
        # written by all tasks.
        (curated.withColumn("year", F.year("date_received"))
         .write.mode("overwrite").partitionBy("year").parquet(f"{out}/curated"))
        curated = spark.read.parquet(f"{out}/curated").drop("year")
    else:
        curated.write.mode("overwrite").parquet(f"{out}/curated")
        curated = spark.read.parquet(f"{out}/curated")
    if publish_to:
        publish(curated, publish_to, dry_run=False)
    return curated


def privacy_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Curate with personal data masked in both texts before the scrub, write that table under ``out_dir``,
    and count the complaints that hold personal data and those whose curated texts still show it."""
    texts = ("complaint", "complaint_hindi")
    curated = curate_complaints(spark, data_dir, out_dir or scratch_path(spark, "masked"), as_of, mask_first=True, columns=texts)
    return audit(_raw(spark, data_dir).select("complaint_id", *texts), curated, {
        "complaint": ["complaint", "abuse_free_complaint"], "complaint_hindi": ["complaint_hindi", "abuse_free_complaint_hindi"]})


def publish(curated: DataFrame, path: str | None, dry_run: bool = True) -> DataFrame:
    """Rename to entity_id / feature_timestamp and append unless ``dry_run``."""
    rows = curated.withColumnsRenamed({"complaint_id": "entity_id", "date_received": "feature_timestamp"})
    if not dry_run:
        if not path:
            raise ValueError("a feature table path is required unless dry_run")
        rows.write.mode("append").parquet(path)
    return rows


def publish_features(spark: SparkSession, data_dir: str, dry_run: bool = True, feature_table: str | None = None,
                     as_of=None) -> DataFrame:
    curated = curate_rows(_raw(spark, data_dir), _lexicon(spark, data_dir), as_of)
    if not dry_run and feature_table is None:
        feature_table = scratch_path(spark, "features")
    return publish(curated, feature_table, dry_run)


def sync_features(spark: SparkSession, data_dir: str, feature_table_path: str, dry_run: bool = False, as_of=None) -> DataFrame:
    """Bring the feature table in line with today's curated complaints, and return the entities that were added,
    changed or removed. ``read_features`` gives the table as it stands."""
    return feature_table.sync_features(publish_features(spark, data_dir, as_of=as_of), feature_table_path, dry_run)


def curated_count(spark: SparkSession, data_dir: str, as_of=None) -> int:
    return curate_rows(_raw(spark, data_dir), _lexicon(spark, data_dir), as_of).count()


def log_training_run(spark: SparkSession, record_count: int, run_time, log_path: str) -> DataFrame:
    """Append one row to the training-runs log and return it."""
    row = spark.range(1).select(F.lit(run_time).cast("timestamp").alias("last_training_timestamp"),
                                F.lit(record_count).cast("bigint").alias("record_count"))
    row.write.mode("append").parquet(log_path)
    return row


def append_training_run(spark: SparkSession, data_dir: str, run_time=None, log_path: str | None = None,
                        as_of=None) -> DataFrame:
    """Append (run time, curated row count) to the training-runs log; returns the new row."""
    return log_training_run(spark, curated_count(spark, data_dir, as_of), run_time or dt.datetime.now(),
                            log_path or scratch_path(spark, "training-runs"))


def curated_yearly_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, distinct complaints per year received and standardised product (no quality
    rules): word and date filters, the clean-stage dedupe and NULL drop, label mapping."""
    raw = _raw(spark, data_dir)
    rows = c.filter_date_range(c.filter_word_count(raw)).select(
        "complaint_id", "date_received", "product", "department", "complaint"
    )
    kept = c.drop_null_keys(c.dedupe_text(c.lower_text(rows)))
    labelled = c.standardize_labels(kept.withColumn("complaint", scrub_column("complaint")))
    return labelled.groupBy(F.year("date_received").alias("year"), "product").agg(F.count("*").alias("n_complaints"))


YEARLY_PRODUCT_COUNTS_SQL = f"""
WITH f AS (
  SELECT complaint_id, date_received, product, department, lower(complaint) AS lc FROM complaints_raw
  WHERE len(string_split(complaint, ' ')) > 5 AND len(string_split(complaint_hindi, ' ')) > 5
    AND date_received BETWEEN DATE '2015-03-19' AND DATE '2024-07-28'),
d AS (SELECT *, row_number() OVER (PARTITION BY product, lc ORDER BY complaint_id, department NULLS FIRST) AS rn FROM f),
k AS (SELECT * FROM d WHERE rn = 1 AND product IS NOT NULL AND department IS NOT NULL AND lc IS NOT NULL
        AND lower(product) <> 'other financial service')
SELECT year(date_received)::INT AS year, {_SYNONYM_CASE} AS product, count(*) AS n_complaints FROM k GROUP BY ALL
"""


def translate_text(spark: SparkSession, data_dir: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Hindi translation of every English complaint text, from the glossary."""
    raw = _raw(spark, data_dir).select("complaint_id", "complaint")
    return translate(raw, read_table(spark, data_dir, GLOSSARY), max_tokens=max_tokens).select("complaint_id", "complaint_translated")
