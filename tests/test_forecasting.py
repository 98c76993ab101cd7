"""Forecast and learned baselines on made-up series with a known pattern,
and a held-out check on the sign-up history."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.plans import forecasting, marts

WEEKLY = [5, 10, 10, 10, 10, 10, 5]  # Sunday .. Saturday, made up


def _series(spark, days=140, slope=0.05):
    start = dt.date(2024, 1, 7)  # a Sunday
    rows = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        rows.append((d, int(round(WEEKLY[(d.isoweekday() % 7)] * (1 + slope * i / 10)))))
    return spark.createDataFrame(rows, "signup_date date, new_customers bigint")


def test_forecast_follows_pattern(spark):
    full = _series(spark, 168)
    cutoff = dt.date(2024, 1, 7) + dt.timedelta(days=139)
    train = full.where(F.col("signup_date") <= cutoff)
    fc = forecasting.forecast_daily(train)
    rows = fc.collect()
    assert len(rows) == forecasting.FORECAST_DAYS
    assert rows and min(r["forecast_date"] for r in rows) == cutoff + dt.timedelta(days=1)
    actual = {r["signup_date"]: r["new_customers"] for r in full.collect()}
    errors = [abs(r["predicted_signups"] - actual[r["forecast_date"]]) for r in rows]
    naive = sum(actual[d] for d in actual if d <= cutoff and d > cutoff - dt.timedelta(days=28)) / 28
    naive_errors = [abs(naive - actual[r["forecast_date"]]) for r in rows]
    assert sum(errors) < 0.5 * sum(naive_errors)
    assert all(r["lower"] <= r["predicted_signups"] <= r["upper"] for r in rows)


def test_forecast_held_out_history(spark, sf_mid):
    daily = marts.daily_cumulative_from_dir(spark, sf_mid)
    last = daily.agg(F.max("signup_date")).first()[0]
    cutoff = last - dt.timedelta(days=forecasting.FORECAST_DAYS)
    fc = {r["forecast_date"]: r for r in forecasting.forecast_daily(daily.where(F.col("signup_date") <= cutoff)).collect()}
    actual = {r["signup_date"]: r["new_customers"] for r in daily.where(F.col("signup_date") > cutoff).collect()}
    inside = sum(1 for d, v in actual.items() if fc[d]["lower"] <= v <= fc[d]["upper"])
    assert inside >= 0.6 * len(actual)


def test_learned_baselines_recover_weekday_medians(spark):
    series = _series(spark, 84, slope=0.0).collect()
    rows = []
    for r in series:
        row = {"feed_name": "f", "run_date": r["signup_date"]}
        for c in schemas.SNAPSHOT_COUNTS:
            row[c] = r["new_customers"]
        for c in schemas.SNAPSHOT_FLAGS:
            row[c] = False
        rows.append(row)
    hist = spark.createDataFrame(rows, schemas.QUALITY_DAILY)
    out = forecasting.learned_baselines(hist).where(F.col("metric_name") == "raw_row_count").collect()
    assert len(out) == 7
    for r in out:
        assert r["median"] == WEEKLY[r["weekday"] - 1]
        assert r["mad"] == 0.0
        assert r["observations"] == 12
