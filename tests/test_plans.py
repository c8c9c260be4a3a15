"""Plan shape: curation runs without Python workers, filters reach the scan, and no
window runs unpartitioned over raw rows."""

from __future__ import annotations

import re

from murmur.operators import masking as m
from murmur.plans import curation, training, validation
from murmur.sources import complaints as src
from murmur.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_has_no_python_udf(spark, sf001):
    lexicon = m.load_lexicon(read_table(spark, sf001, "lexicon_words"))
    plan = _plan(curation.curate_rows(src.read_complaints(spark, sf001), lexicon))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_date_filter_is_pushed_to_the_scan(spark, sf001):
    df = curation.filter_date_range(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(date_received", text)
    scan = validation.scan_year_interval(spark, sf001)
    assert "date_received" in _plan(scan) and "sub_issue" not in _plan(scan)


def test_windows_over_rows_are_partitioned(spark, sf001):
    for df in (training.stratified_split(spark, sf001), training.undersample(spark, sf001, min_count=5),
               curation.curated_yearly_product_counts(spark, sf001)):
        for spec in re.findall(r"Window \[[^\n]*", _plan(df)):
            partition = re.search(r"\], \[([^\]]*)\], \[", spec)
            assert partition is None or partition.group(1).strip() != "", spec


def test_spread_adds_no_shuffle_to_well_split_inputs(spark, tmp_dir):
    from murmur.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    spark.range(0, 10_000, numPartitions=cores * 2).write.parquet(f"{tmp_dir}/many")
    many = spark.read.parquet(f"{tmp_dir}/many")
    assert "Exchange" not in _plan(spread(many))
    spark.range(0, 10).coalesce(1).write.parquet(f"{tmp_dir}/one")
    one = spark.read.parquet(f"{tmp_dir}/one")
    assert "RoundRobinPartitioning" in _plan(spread(one))
