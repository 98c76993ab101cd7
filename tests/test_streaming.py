"""Streaming jobs end equal to the batch jobs whatever the arrival order,
batch size and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from signalyard.operators import scoring
from signalyard.plans import marts
from signalyard.sources import tables
from signalyard.sources.storage import TableStore
from signalyard.streaming import jobs
from tests.compare import spark_rows


def _land(df, folder, pieces):
    """Append ``df`` to ``folder`` in ``pieces`` slices by a hash, newest ids first."""
    keyed = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(pieces)))
    for p in range(pieces):
        keyed.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)


def test_clean_and_daily_streams_any_order_with_restart(spark, sf_small, scratch_dir):
    raw = tables.raw_customers(spark, sf_small)
    arrivals = os.path.join(scratch_dir, "arrivals")
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    half = raw.where(F.pmod(F.xxhash64("source_file", "line_no"), F.lit(2)) == 0)
    rest = raw.where(F.pmod(F.xxhash64("source_file", "line_no"), F.lit(2)) == 1)
    _land(rest, arrivals, 2)
    jobs.stream_daily_signups(spark, arrivals, store, os.path.join(scratch_dir, "cp"))
    _land(half, arrivals, 3)
    jobs.stream_daily_signups(spark, arrivals, store, os.path.join(scratch_dir, "cp"))
    jobs.stream_daily_signups(spark, arrivals, store, os.path.join(scratch_dir, "cp"))
    assert spark_rows(jobs.streamed_clean(store)) == spark_rows(marts.clean_customers(raw))
    assert spark_rows(jobs.streamed_daily(store)) == spark_rows(marts.daily_signups(marts.clean_customers(raw)))


def test_daily_stream_stores_customers_once_and_resumes_between_its_tables(spark, sf_small, scratch_dir, monkeypatch):
    raw = tables.raw_customers(spark, sf_small)
    arrivals = os.path.join(scratch_dir, "arrivals")
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    _land(raw, arrivals, 2)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(store, "replace", stop)
        with pytest.raises(Exception, match="stopped"):
            jobs.stream_daily_signups(spark, arrivals, store, os.path.join(scratch_dir, "cp"))
    # The clean table has the batch, so the days are counted from it and not from a second copy.
    assert len(store.committed_versions(jobs.CLEAN)) == 1
    jobs.stream_daily_signups(spark, arrivals, store, os.path.join(scratch_dir, "cp"))
    assert len(store.committed_versions(jobs.CLEAN)) == 2
    assert spark_rows(jobs.streamed_daily(store)) == spark_rows(marts.daily_signups(marts.clean_customers(raw)))


def test_alert_stream_with_late_snapshots(spark, sf_small, scratch_dir):
    history = tables.quality_daily(spark, sf_small).where(F.col("feed_name") == "shop_000_0000")
    thresholds = tables.alert_thresholds(spark, sf_small)
    arrivals = os.path.join(scratch_dir, "arrivals")
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    # Later dates land first, then the earlier ones: every date is late.
    cut = history.agg(F.percentile_approx(F.unix_date("run_date"), 0.5)).first()[0]
    history.where(F.unix_date("run_date") > cut).coalesce(1).write.mode("append").parquet(arrivals)
    jobs.stream_alert_scoring(spark, arrivals, thresholds, store, os.path.join(scratch_dir, "cp"), "2025-01-01 00:00:00")
    history.where(F.unix_date("run_date") <= cut).coalesce(1).write.mode("append").parquet(arrivals)
    jobs.stream_alert_scoring(spark, arrivals, thresholds, store, os.path.join(scratch_dir, "cp"), "2025-01-01 00:00:00")
    expected = scoring.score_current(history, thresholds, "2025-01-01 00:00:00")
    assert spark_rows(jobs.streamed_alerts(store)) == spark_rows(expected)


def test_profile_stream(spark, sf_small, scratch_dir):
    raw = tables.raw_customers(spark, sf_small)
    arrivals = os.path.join(scratch_dir, "arrivals")
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    _land(raw, arrivals, 3)
    jobs.stream_raw_profile(spark, arrivals, store, os.path.join(scratch_dir, "cp"))
    got = {r["load_date"]: r["rows"] for r in jobs.streamed_profile(store).collect()}
    assert sum(got.values()) == raw.count()
