"""Every record and history report on a few rows, with results worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.functions import timestamp_literal
from signalyard.plans import alerting, customers, history, marts
from signalyard.sources.storage import TableStore
from signalyard.streaming import jobs
from tests.test_fixtures import NOW

FIRST, SECOND, THIRD = "2024-02-01 00:00:00", "2024-02-27 00:00:00", "2024-03-11 00:00:00"
WIDE_BLANK = "\u3000"
RAW = [
    ("customer_id", "email", "created_at", "a.csv", 1, FIRST),
    # One second before February in Tokyo, and its first second.
    ("7", " Ann@X.com ", "2024-01-31 14:59:59", "a.csv", 2, FIRST),
    ("7", "ann@x.com", "2024-01-31 14:59:59", "a.csv", 3, FIRST),
    ("8", "ann@x.com", "2024-01-31 15:00:00", "a.csv", 4, FIRST),
    ("8", "ann@x.com", "2024-01-31 15:00:00", "a.csv", 4, FIRST),
    (" 8 ", "", "2024-02-01 00:00:00", "a.csv", 5, FIRST),
    ("8", None, "oops", "a.csv", 6, FIRST),
    (None, "z@", "2024-02-02 00:00:00", "a.csv", 7, FIRST),
    (None, None, None, "a.csv", 8, FIRST),
    (WIDE_BLANK, "q@x.com", "", "a.csv", 9, FIRST),
    ("7", "bob@y.org", "2024-02-10 00:00:00", "b.csv", 1, SECOND),
    ("7", "ann@x.com", "2024-02-20 00:00:00", "b.csv", 2, SECOND),
    ("7", "bob@y.org", "2024-02-10 00:00:00", "b.csv", 1, THIRD),
]
JAN31, FEB1 = "2024-01-31 14:59:59", "2024-01-31 15:00:00"


def _utc(column):
    return F.date_format(F.to_utc_timestamp(column, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")


def _rows(df):
    """Rows with times as UTC text and dates as text, in some fixed order."""
    texts = {"timestamp": _utc, "date": lambda c: F.col(c).cast("string")}
    return sorted((tuple(r) for r in df.select(*[texts.get(t, F.col)(c) for c, t in df.dtypes]).collect()), key=repr)


@pytest.fixture(scope="module")
def raw(spark):
    rows = spark.createDataFrame(RAW, "customer_id string, email string, created_at string, source_file string, line_no long, t string")
    loaded = F.to_timestamp(F.concat("t", F.lit(" +0000")), "yyyy-MM-dd HH:mm:ss xx")
    return rows.withColumn("loaded_at", loaded).select(*schemas.RAW_CUSTOMERS.names).cache()


def test_changes_since_a_load(raw):
    old = marts.clean_customers(raw.where(F.col("loaded_at") < timestamp_literal(SECOND)))
    new = marts.clean_customers(raw)
    restated = customers.restated_daily(marts.daily_signups(old), marts.daily_signups(new))
    assert _rows(restated) == [("2024-01-31", 1, 0, -1), ("2024-02-20", 0, 1, 1)]
    # The customer without an id is unchanged and gives no row.
    assert _rows(customers.clean_changes(old.where("customer_id <=> '8' IS FALSE"), new)) == [
        ("7", "update", "ann@x.com", "ann@x.com", JAN31, "2024-02-20 00:00:00"),
        ("8", "insert", None, "ann@x.com", None, FEB1),
    ]


def test_profile_of_a_stream_counts_each_kind(spark, raw, scratch_dir):
    arrivals = os.path.join(scratch_dir, "arrivals")
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    for part in ("line_no <= 3", "line_no > 3"):
        raw.where(part).write.mode("append").parquet(arrivals)
        jobs.stream_raw_profile(spark, arrivals, store, os.path.join(scratch_dir, "progress"))
    assert _rows(jobs.streamed_profile(store)) == [("2024-02-01", 10, 1, 3, 4), ("2024-02-27", 2, 0, 0, 0), ("2024-03-11", 1, 0, 0, 0)]


def test_estimates_stay_within_their_error(spark):
    # 20,000 customers with one to three records each, loaded up to 1,000 hours later.
    n = 40_000
    lag = F.pmod(F.xxhash64("id"), F.lit(3_600_000))
    rows = spark.range(n).select(
        (F.col("id") % 20_000).cast("string").alias("customer_id"), F.lit("2024-01-05 00:00:00").alias("created_at"),
        F.timestamp_seconds(F.unix_timestamp(timestamp_literal("2024-01-05 00:00:00")) + lag).alias("loaded_at"), (lag / 3600).alias("lag"),
    ).cache()
    (month,) = customers.approx_distinct_monthly(rows).collect()
    assert abs(month.distinct_customers - 20_000) <= 0.05 * 20_000
    by_month = {}
    for r in rows.select(F.trunc(F.to_date(_utc("loaded_at")), "month").alias("m"), "lag").collect():
        by_month.setdefault(r.m, []).append(r.lag)
    found = customers.arrival_lag_quantiles(rows).collect()
    assert {r.load_month for r in found} == set(by_month) and len(by_month) == 2
    for r in found:
        lags = np.array(by_month[r.load_month])
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert abs((lags <= value).mean() - share) <= 0.01


# Reports over snapshots and alerts ------------------------------------------------


def _day(day, month=6):
    return dt.date(2024, month, day)


def test_gaps_lie_between_snapshots(spark):
    dates = [("a", _day(1)), ("a", _day(2)), ("a", _day(5)), ("a", _day(9)), ("b", _day(3))]
    rows = spark.createDataFrame(dates, "feed_name string, run_date date")
    assert _rows(history.history_gaps(rows)) == [("a", "2024-06-03", "2024-06-04", 2), ("a", "2024-06-06", "2024-06-08", 3)]


def test_metrics_become_rows_and_keep_nulls(spark):
    values = {c: i for i, c in enumerate(schemas.SNAPSHOT_COUNTS)} | {"raw_duplicate_customer_id_rows": None}
    row = spark.createDataFrame([("f", _day(1), *values.values(), *[True] * 4)], schemas.QUALITY_DAILY)
    del values["raw_duplicate_customer_id_keys"]
    assert _rows(history.quality_metrics_long(row)) == sorted((("f", "2024-06-01", m, v) for m, v in values.items()), key=repr)


def test_streaks_end_at_gaps_and_unknown_verdicts(spark):
    scored = [
        ("f", "m", _day(30), True, True, False), ("f", "m", _day(1, 7), True, False, True), ("f", "m", _day(2, 7), None, None, None),
        ("f", "m", _day(3, 7), True, True, False), ("f", "m", _day(5, 7), True, True, False), ("f", "m", _day(6, 7), False, False, False),
        ("g", "m", _day(4, 7), True, None, True), ("f", "n", _day(4, 7), True, True, False),
    ]
    rows = spark.createDataFrame(scored, "feed_name string, metric_name string, run_date date, is_anomaly boolean, is_spike boolean, is_drop boolean")
    assert _rows(history.anomaly_streaks(rows)) == [
        ("f", "m", "2024-06-30", "2024-07-01", 2, 1, 1), ("f", "m", "2024-07-03", "2024-07-03", 1, 1, 0),
        ("f", "m", "2024-07-05", "2024-07-05", 1, 1, 0), ("f", "n", "2024-07-04", "2024-07-04", 1, 1, 0),
        ("g", "m", "2024-07-04", "2024-07-04", 1, 0, 1),
    ]


def test_health_flags_by_date(spark):
    flags = [("a", 1, True, False, True, False), ("b", 1, False, False, False, False), ("c", 1, None, True, None, False), ("a", 2, False, False, False, True)]
    rows = spark.createDataFrame(
        [(f, _day(d), *v) for f, d, *v in flags], "feed_name string, run_date date, " + ", ".join(f"{c} boolean" for c in schemas.SNAPSHOT_FLAGS)
    )
    assert _rows(history.feeds_flagged_by_date(rows)) == [("2024-06-01", 3, 1, 1, 1, 0, 2), ("2024-06-02", 1, 0, 0, 0, 1, 1)]


def _alerts(spark):
    current = "v2_avg3d_thresholds"
    rows = [
        # feed, date, metric, spike, drop, anomaly, rule
        ("a", _day(1), "raw_row_count", True, False, True, current),
        ("a", _day(30), "raw_row_count", True, None, True, current),
        ("b", _day(30), "raw_row_count", None, None, None, current),
        ("b", _day(1, 7), "raw_row_count", False, True, True, current),
        ("b", _day(1), "raw_row_count", False, False, False, "v1.1"),
        ("b", _day(1), "Raw_row_count", False, False, False, "v1.1"),
        ("b", _day(1), "clean_row_count", False, True, True, None),
    ]
    columns = "feed_name string, run_date date, metric_name string, is_spike boolean, is_drop boolean, is_anomaly boolean, rule_version string"
    return spark.createDataFrame(rows, columns).withColumn("created_at", timestamp_literal(NOW))


def test_stored_verdicts_by_month(spark):
    june = "2024-06-01"
    assert _rows(history.alert_counts_by_month(_alerts(spark))) == sorted(
        [
            (june, "raw_row_count", "v2_avg3d_thresholds", 3, 2, 0, 2, 1, 1),
            ("2024-07-01", "raw_row_count", "v2_avg3d_thresholds", 1, 0, 1, 1, 0, 1),
            (june, "raw_row_count", "v1.1", 1, 0, 0, 0, 0, 0),
            (june, "Raw_row_count", "v1.1", 1, 0, 0, 0, 0, 0),
            (june, "clean_row_count", None, 1, 0, 1, 1, 0, 1),
        ],
        key=repr,
    )


def test_alerts_without_snapshot_or_rule(spark):
    snapshots = spark.createDataFrame([("a", _day(1)), ("b", _day(1)), ("b", _day(30)), ("a", _day(1, 7))], "feed_name string, run_date date")
    current = "v2_avg3d_thresholds"
    assert _rows(history.orphan_alerts(_alerts(spark), snapshots)) == [
        ("a", "2024-06-30", "raw_row_count", current, NOW), ("b", "2024-07-01", "raw_row_count", current, NOW),
    ]
    settings = spark.createDataFrame(
        [("raw_row_count", False), ("raw_row_count", True), ("clean_row_count", True), ("Raw_row_count", None)],
        "metric_name string, is_enabled boolean",
    )
    assert _rows(history.stale_alerts(_alerts(spark), settings)) == [
        ("b", "2024-06-01", "Raw_row_count", "v1.1", "not_enabled"),
        ("b", "2024-06-01", "clean_row_count", None, "other_rule"),
        ("b", "2024-06-01", "raw_row_count", "v1.1", "other_rule"),
    ]


def test_problems_of_the_thresholds(spark):
    rows = [
        ("raw_row_count", "row", 1, 0.1, True), ("raw_row_count", "Row", 1, -0.1, True),
        ("other", None, None, None, None), ("clean_row_count", "cumulative", 0, 0.0, False),
    ]
    settings = spark.createDataFrame(rows, "metric_name string, metric_type string, threshold_abs long, threshold_rate double, is_enabled boolean")
    assert _rows(history.threshold_config_issues(settings)) == [
        ("other", "abs_null", 1), ("other", "bad_type", 1), ("other", "enabled_null", 1), ("other", "rate_null", 1),
        ("other", "unknown_metric", 1), ("raw_row_count", "bad_type", 1), ("raw_row_count", "duplicate_name", 2),
        ("raw_row_count", "negative_limit", 1),
    ]


def test_two_configurations_side_by_side(spark):
    columns = "metric_name string, is_anomaly boolean"
    configured = spark.createDataFrame([("a", True), ("a", None), ("b", False)], columns)
    default = spark.createDataFrame([("a", True), ("a", True), ("c", True)], columns)
    assert _rows(alerting.threshold_what_if(configured, default)) == [("a", 2, 1, 2, 2), ("b", 1, 0, 0, 0), ("c", 0, 0, 1, 1)]
