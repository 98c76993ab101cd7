"""Thresholds in force, level shifts and the causes of alerts, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.operators import scoring
from signalyard.plans import alerting, quality
from signalyard.plans.alert_causes import alert_causes
from signalyard.plans.level_shifts import level_shifts
from signalyard.plans.quality_replay import history_as_loaded
from signalyard.plans.threshold_history import alerts_in_force, record_setting
from signalyard.sources.storage import TableStore

NOW = "2025-01-01 00:00:00"
FIRST = dt.date(2024, 3, 1)
LOG = "metric_name string, metric_type string, threshold_abs long, threshold_rate double, is_enabled boolean, updated_at timestamp"


def _history(spark, values, metric="raw_row_count", days=None):
    rows = [(FIRST + dt.timedelta(days=d), v) for d, v in zip(days or range(len(values)), values)]
    frame = spark.createDataFrame(rows, f"run_date date, {metric} long")
    others = {c: F.lit(0).cast("long") for c in schemas.SNAPSHOT_COUNTS if c != metric}
    flags = {c: F.lit(False) for c in schemas.SNAPSHOT_FLAGS}
    return frame.withColumns({"feed_name": F.lit("f"), **others, **flags}).select(*schemas.QUALITY_DAILY.names)


def _utc(spark, rows):
    """Log rows whose last value is the number of seconds since 1970."""
    frame = spark.createDataFrame(rows, LOG.replace("updated_at timestamp", "at long"))
    return frame.withColumn("updated_at", F.timestamp_seconds("at")).drop("at")


def _at(day, hour):
    return int(dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc).timestamp())


def test_each_date_has_the_settings_of_its_day(spark, scratch_dir):
    history = _history(spark, [1000, 1000, 1100, 1000, 1100, 1000, 1100])
    name = "raw_row_count"
    changes = [
        (name, "row", 50, 9.0, True, _at(2, 15)),  # 3 March in Tokyo
        (name, "row", 50, 9.0, True, _at(2, 15)),
        (name, "row", 50, 9.0, False, _at(5, 1)),
        (name, "row", 7, 9.0, True, _at(6, 1)),
        (name, "row", 90, 9.0, True, _at(6, 14)),
        ("unknown", "row", 1, 1.0, True, _at(1, 1)),
        ("unknown", "row", 2, 1.0, True, _at(1, 1)),
    ]
    found = alerts_in_force(history, _utc(spark, changes), NOW)
    limits = {r.run_date.day: r.threshold_abs for r in found.where(F.col("metric_name") == name).collect()}
    assert limits == {1: 500, 2: 500, 3: 50, 4: 50, 6: 90, 7: 90}
    assert found.where("metric_name = 'clean_row_count'").count() == 7
    # A later change leaves all earlier rows as they were.
    later = alerts_in_force(history, _utc(spark, changes + [(name, "row", 1, 0.0, True, _at(7, 0))]), NOW)
    before = F.col("run_date") < F.lit(dt.date(2024, 3, 7))
    assert sorted(map(tuple, found.where(before).collect()), key=repr) == sorted(map(tuple, later.where(before).collect()), key=repr)
    # Without changes all dates have the defaults.
    plain = scoring.score_current(history, alerting.default_thresholds(spark, NOW), NOW)
    assert sorted(map(tuple, alerts_in_force(history, _utc(spark, []), NOW).collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    unknown_time = _utc(spark, [(name, "row", 3, 1.0, True, None)])
    assert {r.threshold_abs for r in alerts_in_force(history, unknown_time, NOW).where(F.col("metric_name") == name).collect()} == {3}
    with pytest.raises(Exception, match="two settings at the same time"):
        alerts_in_force(history, _utc(spark, changes[:1] + [(name, "row", 51, 9.0, False, _at(2, 15))]), NOW).collect()
    store = TableStore(spark, scratch_dir)
    for _ in range(2):
        record_setting(store, _utc(spark, changes[:3]))
    assert store.read("alert_threshold_log").count() == 2


def test_a_ninth_metric_and_other_limits(spark):
    history = _history(spark, [10, 10, 10, 16], "raw_duplicate_customer_id_keys")
    metrics = (*schemas.SCORED_METRICS, "raw_duplicate_customer_id_keys")
    nine = _utc(spark, [("raw_duplicate_customer_id_keys", "error_or_kpi", 5, 9.0, True, 0)])
    found = scoring.score_current(history, nine, NOW, metrics=metrics).where("is_anomaly").collect()
    assert [(r.metric_name, r.run_date.day) for r in found] == [("raw_duplicate_customer_id_keys", 4)]
    for score in (scoring.score_avg3d, scoring.score_day_over_day):
        assert score(history, NOW, metrics=metrics).where("is_anomaly").count() == 1
        assert score(history, NOW, metrics=metrics, other_limits=(7, 1.0)).where("is_anomaly").count() == 0
        assert score(history, NOW, row_limits=(9, 0.1)).first().threshold_abs == 9


def _plain_shifts(days, values):
    found, run = [], []
    for i in range(7, len(values) - 6):
        before, after = sorted(values[i - 7 : i])[3], sorted(values[i : i + 7])[3]
        change, way = abs(after - before), "up" if after > before else "down"
        if change >= 500 and change * 5 >= before:
            if run and run[-1][0] == i - 1 and run[-1][2] == way:
                run.append((i, change, way, before, after))
            else:
                found.append(run)
                run = [(i, change, way, before, after)]
    tops = [max(r, key=lambda x: (x[1], -x[0])) for r in [*found, run] if r]
    return [(FIRST + dt.timedelta(days=days[i]), way, before, after) for i, _, way, before, after in tops]


def test_level_shifts(spark):
    spike = [1000] * 10 + [9000] + [1000] * 10
    assert level_shifts(_history(spark, spike)).count() == 0
    rng = random.Random(4)
    for _ in range(4):
        values, level = [], 1000
        for _ in range(150):
            level = rng.choice([1000, 1500, 3000, 4000]) if rng.random() < 0.08 else level
            values.append(level + rng.choice([0, 0, 0, 1, 7000]))
        days = sorted(rng.sample(range(400), len(values)))
        gaps = [None if rng.random() < 0.1 else v for v in values]
        kept = [(d, v) for d, v in zip(days, gaps) if v is not None]
        found = level_shifts(_history(spark, gaps, days=days)).drop("feed_name", "metric_name").collect()
        assert sorted(map(tuple, found)) == sorted(_plain_shifts(*map(list, zip(*kept))))


def _loaded(spark, rows):
    """Raw rows ``(customer_id, email, created_at, source_file, day of March)``."""
    frame = spark.createDataFrame(rows, "customer_id string, email string, created_at string, source_file string, day int")
    loaded = F.timestamp_seconds(F.lit(_at(1, 0)) + (F.col("day") - 1) * 86400)
    return frame.select("*", F.lit(1).cast("long").alias("line_no"), loaded.alias("loaded_at")).select(*schemas.RAW_CUSTOMERS.names)


def test_the_files_behind_an_alert_add_up(spark):
    time = "2024-01-01 00:00:00"
    rows = [(str(i), f"a@{'xy'[i % 2]}.com", time, f"f{day}", day) for day in range(1, 6) for i in range(500 if day == 1 else 10)]
    rows += [(f"n{i}", "a@bad.com", "oops", "broken", 6) for i in range(300)] + [("m", None, time, "other", 6), (None, "none", time, None, 6)] * 150
    thresholds = alerting.default_thresholds(spark, NOW)
    found = alert_causes(_loaded(spark, rows), thresholds, NOW).collect()
    totals = defaultdict(int)
    for r in found:
        totals[r.run_date.day, r.metric_name, r.dimension] += r.rows
    assert totals == {(6, m, d): n for m, n in (("raw_row_count", 600), ("raw_created_at_invalid_count", 300)) for d in ("source_file", "email_domain")}
    assert {(r.value, r.rows, r.share, r["rank"]) for r in found if r.metric_name == "raw_row_count" and r.dimension == "source_file"} == {
        ("broken", 300, 0.5, 1), ("other", 150, 0.25, 2), (None, 150, 0.25, 2)
    }
    assert {(r.value, r.rows) for r in found if r.metric_name == "raw_created_at_invalid_count" and r.dimension == "email_domain"} == {("bad.com", 300)}


def test_no_repeated_id_is_zero_surplus_rows(spark):
    time = "2024-01-01 00:00:00"
    rows = [(None, "a", time, "f", 1), (" ", "a", time, "f", 2), ("1", "a", time, "f", 3), ("2", "a", time, "f", 4), ("1", "a", time, "f", 5)]
    raw = _loaded(spark, rows)
    assert [r.raw_duplicate_customer_id_rows for r in history_as_loaded(raw, "f").orderBy("run_date").collect()] == [None, None, 0, 0, 1]
    for kept, expected in (("customer_id IN ('1', '2') AND source_file = 'f'", 1), ("customer_id = '2'", 0), ("customer_id = ' '", None), ("false", None)):
        assert quality.snapshot_from_raw(raw.where(kept), "f", "2024-03-09").first().raw_duplicate_customer_id_rows == expected
