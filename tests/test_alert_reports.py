"""Reports over snapshots and alerts, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.operators import scoring
from signalyard.operators.profiling import value_reached_by
from signalyard.plans import alerting, history
from signalyard.sources.storage import TableStore
from tests.test_fixtures import NOW, _defaults, _history


def _june(day):
    return dt.date(2024, 6, day)


def test_freshness_counts_days_since_the_last_snapshot(spark):
    rows = spark.createDataFrame([("a", _june(1)), ("a", _june(4)), ("b", _june(3)), ("c", _june(5))], "feed_name string, run_date date")
    got = sorted(map(tuple, history.snapshot_freshness(rows, _june(4)).collect()))
    assert got == [("a", _june(4), 0, False), ("b", _june(3), 1, True)]


def test_notifications_tell_changes_only(spark):
    verdicts = [
        ("rows", 1, True), ("rows", 2, True), ("rows", 3, None), ("rows", 7, False), ("rows", 8, True),
        ("ids", 1, False), ("ids", 7, True), ("Ids", 1, True),
    ]
    alerts = spark.createDataFrame(
        [("f", m, _june(d), v) for m, d, v in verdicts], "feed_name string, metric_name string, run_date date, is_anomaly boolean"
    )
    got = sorted(map(tuple, history.alert_notifications(alerts).collect()))
    assert got == [
        ("f", _june(1), ["Ids", "rows"], [], 2), ("f", _june(7), ["ids"], ["rows"], 2), ("f", _june(8), ["rows"], [], 3),
    ]


def test_precision_looks_one_to_three_days_ahead(spark):
    snapshots = _history(spark)
    flagged = snapshots.withColumn("alert_raw_zero", F.col("run_date") == F.lit(_june(4)))
    got = {(r.rule_version, r.flag): r for r in history.alert_precision(flagged, _defaults(spark)).collect()}
    assert len(got) == 15
    scored = {
        scoring.RULE_DAY_OVER_DAY: scoring.score_day_over_day(flagged, NOW),
        scoring.RULE_AVG3D: scoring.score_avg3d(flagged, NOW),
        scoring.RULE_CURRENT: scoring.score_current(flagged, _defaults(spark), NOW),
    }
    for rule, rows in scored.items():
        days = [r.run_date for r in rows.where("is_anomaly").collect()]
        for flag, days_flagged in (("alert_raw_zero", [_june(4)]), ("any", [_june(4)]), ("alert_clean_zero", [])):
            followed = sum(any(1 <= (f - d).days <= 3 for f in days_flagged) for d in days)
            assert (got[rule, flag].anomalies, got[rule, flag].followed) == (len(days), followed)
            assert got[rule, flag].precision == followed / len(days)
    nothing = history.alert_precision(flagged.limit(0), _defaults(spark)).collect()
    assert len(nothing) == 15 and all(r.anomalies == 0 and r.precision is None for r in nothing)


def test_rule_comparison_equals_separate_backtests(spark):
    snapshots, limits = _history(spark), _defaults(spark).where("metric_name <> 'raw_row_count'")
    verdicts = {}
    for rows in (
        scoring.score_day_over_day(snapshots, NOW), scoring.score_avg3d(snapshots, NOW), scoring.score_current(snapshots, limits, NOW)
    ):
        for r in rows.collect():
            verdicts.setdefault((r.feed_name, r.run_date, r.metric_name), []).append(r.is_anomaly)
    expected = {k: tuple(v) for k, v in verdicts.items() if len(v) == 3 and len(set(v)) > 1}
    assert {tuple(r[:3]): tuple(r[3:]) for r in alerting.rule_disagreements(snapshots, limits).collect()} == expected


def test_any_rule_can_be_stored_for_past_dates(spark, scratch_dir):
    store, snapshots, limits = TableStore(spark, scratch_dir), _history(spark), _defaults(spark)
    stored = lambda: store.read_history("quality_alerts", schemas.QUALITY_ALERTS)

    alerting.backfill_alerts_table(store, snapshots, limits, scoring.RULE_AVG3D, now=NOW)
    first = sorted(stored().collect(), key=repr)
    assert first == sorted(scoring.score_avg3d(snapshots, NOW).collect(), key=repr)
    alerting.backfill_alerts_table(store, snapshots, limits, scoring.RULE_AVG3D, now=NOW)
    assert sorted(stored().collect(), key=repr) == first

    # The day-over-day rule has no means, so those of replaced rows stay.
    alerting.backfill_alerts_table(store, snapshots, limits, scoring.RULE_DAY_OVER_DAY, _june(3), _june(3))
    rows = stored().collect()
    assert len(rows) == 32 and {r.run_date for r in rows if r.rule_version == scoring.RULE_DAY_OVER_DAY} == {_june(3)}
    means = {(r.run_date, r.metric_name): r.avg_3d for r in first}
    assert all(r.avg_3d == means[r.run_date, r.metric_name] for r in rows)


def test_value_reached_by_a_share_equals_counting(spark):
    rng = random.Random(5)
    values = {
        "ties": [1.0] * 300 + [7.0] * 3 + [9.0], "spread": [rng.expovariate(0.01) for _ in range(500)],
        "small": [rng.random() / 1000 for _ in range(99)], "one": [0.0], "exact": [5.0] + [2.0] * 99,
    }
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in [*vs, None]], "name string, value double")
    for percent in (1, 30):
        expected = {k: max(v for v in vs if 100 * sum(x >= v for x in vs) > percent * len(vs)) for k, vs in values.items()}
        assert dict(map(tuple, value_reached_by(rows, "name", "value", percent).collect())) == expected


def test_suggested_limits_flag_few_past_snapshots(spark):
    def snapshots(day):
        # Flat at 100 but for one jump to 160; ids are 0 throughout, so they have no rate.
        return ("f", dt.date(2024, 1, 1) + dt.timedelta(day), 160 if day == 250 else 100, 0)

    rows = spark.createDataFrame([snapshots(d) for d in range(404)], "feed_name string, run_date date, raw_row_count long, customer_id_empty_count long")
    rows = rows.select("*", *[F.lit(None).cast("long").alias(m) for m in schemas.SCORED_METRICS if m not in rows.columns])
    got = {r.metric_name: tuple(r)[1:] for r in history.suggested_thresholds(rows).collect()}
    # 403 rows have a mean: four may be flagged, and four differ (the jump and the three days after it).
    assert got == {"raw_row_count": (403, 1, 0.0), "customer_id_empty_count": (403, 1, None)}
    assert history.suggested_thresholds(rows.limit(0)).count() == 0
