"""Streams equal their batch definitions, also across a stop and a restart from the
checkpoint. The tables are split into several files (in arrival order) to drive the
streams in more than one micro-batch."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from murmur.sources.tables import read_table
from murmur.streaming import jobs, outcomes


def _split_files(src: str, out_dir: str, order: str, parts: int) -> list[str]:
    table = pq.read_table(src).sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _move_in(paths, source_dir):
    for p in paths:
        os.link(p, os.path.join(source_dir, os.path.basename(p)))


def test_outcome_counts_stream_restart_equals_batch(spark, sf001, tmp_dir):
    staging, source, out = f"{tmp_dir}/staging", f"{tmp_dir}/source", f"{tmp_dir}/out"
    os.makedirs(staging)
    os.makedirs(source)
    files = _split_files(os.path.join(sf001, "intake_events.parquet"), staging, "logged_at", 4)
    _move_in(files[:2], source)
    outcomes.outcome_counts_stream(spark, source, out, f"{out}/_ck", max_files_per_trigger=1)
    _move_in(files[2:], source)
    outcomes.outcome_counts_stream(spark, source, out, f"{out}/_ck", max_files_per_trigger=1)
    got = sorted(map(tuple, outcomes.read_outcome_counts(spark, out).collect()))
    events = read_table(spark, sf001, "intake_events")
    want = sorted(map(tuple, outcomes.outcome_counts_batch(events).collect()))
    assert got == want


def _as_folders(src: str, out_dir: str, **order: str) -> str:
    """The tables of ``src``, those in ``order`` stored as folders of three files."""
    for name in os.listdir(src):
        if name.removesuffix(".parquet") not in order:
            os.symlink(os.path.join(src, name), os.path.join(out_dir, name))
    for name, column in order.items():
        os.makedirs(f"{out_dir}/{name}.parquet")
        _split_files(f"{src}/{name}.parquet", f"{out_dir}/{name}.parquet", column, 3)
    return out_dir


def test_outcome_counts_of_a_folder(spark, sf001, tmp_dir):
    folders = _as_folders(sf001, tmp_dir, intake_events="logged_at")
    got, want = (sorted(map(tuple, jobs.outcome_counts(spark, root).collect())) for root in (folders, sf001))
    assert got == want and got


def test_retrain_signal_stream_of_a_folder(spark, sf001, tmp_dir):
    row = jobs.retrain_signal_stream(spark, _as_folders(sf001, tmp_dir, drift_log="entity_id")).first()
    assert row.n_drift_records == read_table(spark, sf001, "drift_log").count() > 0


def test_retrain_signal_stream_restart(spark, sf001, tmp_dir):
    staging, source, out = f"{tmp_dir}/staging", f"{tmp_dir}/source", f"{tmp_dir}/out"
    os.makedirs(staging)
    os.makedirs(source)
    files = _split_files(os.path.join(sf001, "drift_log.parquet"), staging, "entity_id", 3)
    _move_in(files[:1], source)
    outcomes.retrain_signal_stream(spark, source, out, f"{out}/_ck")
    _move_in(files[1:], source)
    outcomes.retrain_signal_stream(spark, source, out, f"{out}/_ck")
    row = outcomes.read_retrain_signal(spark, out).first()
    total = read_table(spark, sf001, "drift_log").count()
    assert row.n_drift_records == total and row.retrain == (total >= 6)


def test_route_stream_of_a_folder(spark, data_root, tmp_dir):
    folders = _as_folders(os.path.join(data_root, "sf0.001"), tmp_dir, intake_requests="received_at")
    ids = [r.request_id for r in jobs.route_stream(spark, folders).select("request_id").collect()]
    assert sorted(ids) == sorted(r.request_id for r in read_table(spark, folders, "intake_requests").select("request_id").distinct().collect())
