"""Golden cases for cleaning, marts, the snapshot and the alert rules.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.operators import scoring
from signalyard.plans import alerting, marts, quality

D = dt.date
RAW3 = "customer_id string, email string, created_at string"
NOW = "2024-06-05 00:00:00"


def _raw(spark, rows):
    df = spark.createDataFrame(rows, RAW3)
    return df.select(
        "*",
        F.lit("f.csv").alias("source_file"),
        F.lit(1).cast("bigint").alias("line_no"),
        F.to_timestamp(F.lit("2024-06-01 00:00:00 +0000"), "yyyy-MM-dd HH:mm:ss xx").alias("loaded_at"),
    )


SAMPLE = [
    ("customer_id", "email", "created_at"),
    ("1", "test1@example.com", "2024-01-01 10:00:00"),
    ("2", None, "2024-01-02 11:00:00"),
    ("1", "test1_dup@example.com", "2024-01-01 10:00:00"),
]

DIRTY = [
    ("customer_id", "email", "created_at"),
    ("10", "a@x.com", "2024-01-10 00:00:00"),
    ("10", "b@x.com", "2024-03-05 01:00:00"),
    ("11", "c@x.com", "2024-01-31 14:59:59"),
    ("11", "k@x.com", "oops"),
    ("12", " D@X.COM ", "2024-01-31 15:00:00"),
    ("13", "e@x.com", "2024-01-31 00:00:00"),
    ("13", None, "2024-01-31 00:00:00"),
    ("14", "f@x.com", "2024-02-30 00:00:00"),
    ("15", "g@x.com", None),
    (None, "h@x.com", "2024-05-01 00:00:00"),
    (None, "i@x.com", "2024-05-02 00:00:00"),
    (" ", "j@x.com", "2024-05-02 00:00:00"),
]


def _clean(spark, rows):
    return {r["customer_id"]: (r["email"], r["created_at"]) for r in marts.clean_customers(_raw(spark, rows)).collect()}


def test_sample_clean_and_marts(spark):
    raw = _raw(spark, SAMPLE)
    clean = marts.clean_customers(raw)
    got = {r["customer_id"]: r["email"] for r in clean.collect()}
    assert got == {"1": "test1@example.com", "2": None}
    daily = marts.daily_signups(clean)
    assert sorted(tuple(r) for r in daily.collect()) == [(D(2024, 1, 1), 1), (D(2024, 1, 2), 1)]
    cum = marts.daily_cumulative(daily)
    assert [r["cumulative_customers"] for r in cum.orderBy("signup_date").collect()] == [1, 2]
    growth = marts.monthly_growth(marts.monthly_signups(daily)).collect()
    assert [tuple(r) for r in growth] == [(D(2024, 1, 1), 2, 2, None, None)]


@pytest.mark.parametrize("run_date,expected", [(D(2024, 3, 31), 2), (D(2024, 4, 1), 1), (D(2024, 4, 2), 0)])
def test_sample_ninety_day_sum(spark, run_date, expected):
    snap = quality.snapshot_from_raw(_raw(spark, SAMPLE), "f", run_date).first()
    assert snap["mart_daily_signups_sum_90d"] == expected


def test_dirty_clean(spark):
    got = _clean(spark, DIRTY)
    assert set(got) == {"10", "11", "12", "13", "14", None, " "}
    assert got["10"][0] == "b@x.com"
    assert got["11"][0] == "c@x.com"
    assert got["12"][0] == "d@x.com"
    assert got["13"][0] is None
    assert got["14"][1] is None
    assert got[None][0] == "i@x.com"


def test_dirty_marts(spark):
    clean = marts.clean_customers(_raw(spark, DIRTY))
    daily = marts.daily_signups(clean)
    assert sorted(tuple(r) for r in daily.collect()) == [
        (D(2024, 1, 31), 2), (D(2024, 2, 1), 1), (D(2024, 3, 5), 1), (D(2024, 5, 2), 2)
    ]
    cum = marts.daily_cumulative(daily).orderBy("signup_date").collect()
    assert len(cum) == 93 and cum[-1]["cumulative_customers"] == 6
    growth = [tuple(r) for r in marts.monthly_growth(marts.monthly_signups(daily)).orderBy("signup_month").collect()]
    assert growth == [
        (D(2024, 1, 1), 2, 2, None, None),
        (D(2024, 2, 1), 1, 3, 2, -0.5),
        (D(2024, 3, 1), 1, 4, 1, 0.0),
        (D(2024, 5, 1), 2, 6, 1, 1.0),
    ]


SNAP_COLS = list(schemas.SNAPSHOT_COUNTS) + list(schemas.SNAPSHOT_FLAGS)


@pytest.mark.parametrize(
    "rows,run_date,expected",
    [
        (SAMPLE, D(2024, 1, 3), [4, 2, 1, 0, 0, 1, 1, 2, 2, False, False, True, False]),
        (DIRTY, D(2024, 5, 1), [13, 7, 4, 1, 5, 3, 3, 4, 6, False, False, True, True]),
        ([], D(2024, 5, 1), [0, 0, 0, 0, 0, 0, None, 0, 0, True, True, False, False]),
    ],
)
def test_snapshots(spark, rows, run_date, expected):
    snap = quality.snapshot_from_raw(_raw(spark, rows), "f", run_date).collect()
    assert len(snap) == 1
    assert [snap[0][c] for c in SNAP_COLS] == expected


def test_empty_layers(spark):
    clean = marts.clean_customers(_raw(spark, []))
    daily = marts.daily_signups(clean)
    assert clean.count() == 0 and daily.count() == 0
    assert marts.daily_cumulative(daily).count() == 0
    assert marts.monthly_growth(marts.monthly_signups(daily)).count() == 0


# Four made-up snapshots scored on the last one.
HISTORY = {
    "raw_row_count": [1000, 1000, 1000, 1200],
    "clean_row_count": [1000, 1000, 1000, 900],
    "customer_id_empty_count": [0, 0, 0, 0],
    "raw_duplicate_customer_id_rows": [4, 4, 4, None],
    "raw_created_at_invalid_count": [0, 0, 0, 5],
    "clean_created_at_null_count": [6, 3, 3, 2],
    "mart_daily_signups_sum_90d": [100, 100, 130, 130],
    "mart_latest_cumulative": [500, 600, 700, 699],
}
T, Fa, N = True, False, None
EXPECTED = {
    # metric: (v1.1, v2_avg3d, current) as (spike, drop, anomaly)
    "raw_row_count": ((T, Fa, T), (T, Fa, T), (T, Fa, T)),
    "clean_row_count": ((Fa, T, T), (Fa, T, T), (Fa, Fa, Fa)),
    "customer_id_empty_count": ((N, N, N), (N, N, N), (Fa, Fa, Fa)),
    "raw_duplicate_customer_id_rows": ((N, N, N), (N, N, N), (N, N, N)),
    "raw_created_at_invalid_count": ((T, N, T), (T, N, T), (T, Fa, T)),
    "clean_created_at_null_count": ((Fa, Fa, Fa), (Fa, Fa, Fa), (Fa, T, T)),
    "mart_daily_signups_sum_90d": ((Fa, Fa, Fa), (T, Fa, T), (Fa, Fa, Fa)),
    "mart_latest_cumulative": ((Fa, T, T), (Fa, T, T), (Fa, T, T)),
}
DATES = [D(2024, 6, d) for d in (1, 2, 3, 4)]


def _history(spark, dates=DATES, values=HISTORY):
    rows = []
    for i, day in enumerate(DATES):
        if day not in dates:
            continue
        row = {"feed_name": "f", "run_date": day}
        for c in schemas.SNAPSHOT_COUNTS:
            row[c] = values.get(c, [0, 0, 0, 0])[i]
        for c in schemas.SNAPSHOT_FLAGS:
            row[c] = False
        rows.append(row)
    return spark.createDataFrame(rows, schemas.QUALITY_DAILY)


def _verdicts(df):
    return {r["metric_name"]: (r["is_spike"], r["is_drop"], r["is_anomaly"]) for r in df.collect()}


def _defaults(spark):
    return alerting.default_thresholds(spark, NOW)


def test_three_rules(spark):
    hist = _history(spark)
    rd = D(2024, 6, 4)
    v11 = _verdicts(scoring.score_day_over_day(hist, NOW, rd))
    avg = _verdicts(scoring.score_avg3d(hist, NOW, rd))
    cur = _verdicts(scoring.score_current(hist, _defaults(spark), NOW, rd))
    for metric, (e11, eavg, ecur) in EXPECTED.items():
        assert v11[metric] == e11, metric
        assert avg[metric] == eavg, metric
        assert cur[metric] == ecur, metric


def test_missing_middle_day(spark):
    hist = _history(spark, dates=[D(2024, 6, 1), D(2024, 6, 2), D(2024, 6, 4)])
    rd = D(2024, 6, 4)
    v11 = scoring.score_day_over_day(hist, NOW, rd).collect()
    assert all(r["is_spike"] is False and r["is_drop"] is False for r in v11)
    cur = {r["metric_name"]: r for r in scoring.score_current(hist, _defaults(spark), NOW, rd).collect()}
    assert cur["raw_row_count"]["prev_value"] == 1000
    assert cur["mart_latest_cumulative"]["avg_3d"] == 550.0


def test_no_snapshot_on_run_date(spark):
    hist = _history(spark, dates=DATES[:3])
    assert scoring.score_current(hist, _defaults(spark), NOW, D(2024, 6, 4)).count() == 0


def test_backtest_equals_single_dates(spark):
    hist = _history(spark, dates=[D(2024, 6, 1), D(2024, 6, 2), D(2024, 6, 4)])
    th = _defaults(spark)
    for score in (
        lambda rd: scoring.score_current(hist, th, NOW, rd),
        lambda rd: scoring.score_avg3d(hist, NOW, rd),
        lambda rd: scoring.score_day_over_day(hist, NOW, rd),
    ):
        every = sorted(tuple(r) for r in score(None).collect())
        single = sorted(tuple(r) for d in (1, 2, 4) for r in score(D(2024, 6, d)).collect())
        assert every == single


def test_duplicate_enabled_threshold_fails(spark):
    th = _defaults(spark)
    doubled = th.unionByName(th.where(F.col("metric_name") == "raw_row_count"))
    with pytest.raises(Exception, match="more than one enabled alert threshold row"):
        scoring.score_current(_history(spark), doubled, NOW, D(2024, 6, 4)).collect()


def test_seed_resets_defaults_and_keeps_others(spark):
    th = _defaults(spark)
    edited = th.withColumn(
        "threshold_abs", F.when(F.col("metric_name") == "raw_row_count", F.lit(1)).otherwise(F.col("threshold_abs"))
    )
    extra = spark.createDataFrame([("extra_metric", "row", 1, 0.1, True, None)], schemas.ALERT_THRESHOLDS)
    seeded = alerting.seed_thresholds(edited.unionByName(extra), _defaults(spark))
    rows = {r["metric_name"]: r for r in seeded.collect()}
    assert len(rows) == 9 and seeded.count() == 9
    assert rows["raw_row_count"]["threshold_abs"] == 500
    again = alerting.seed_thresholds(seeded, _defaults(spark))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, seeded.collect()))
