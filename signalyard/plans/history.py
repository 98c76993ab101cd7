"""Reports over the quality history, the stored alerts and the threshold
configuration."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.functions import date_literal
from signalyard.operators import scoring
from signalyard.operators.profiling import value_reached_by
from signalyard.operators.series import day_number, runs_of_consecutive_dates
from signalyard.plans import alerting, defaults
from signalyard.sources import tables

VALID_TYPES = ("row", "error_or_kpi", "cumulative")


def quality_metrics_long(history: DataFrame) -> DataFrame:
    """One row per snapshot and scored metric, NULL values kept."""
    return scoring.metrics_long(history)


def metric_baselines(history: DataFrame) -> DataFrame:
    """Previous value (latest snapshot 1-3 days before), value exactly one day
    before, and mean of the non-NULL values 1-3 days before."""
    return scoring.with_baselines(history).select(
        "feed_name", "run_date", "metric_name", "metric_value", "prev_value", "prev_day_value", "avg_3d"
    )


def history_gaps(history: DataFrame) -> DataFrame:
    """Maximal runs of missing dates between each feed's first and last snapshot.

    Uses the next snapshot date per feed (a window over one feed's dates,
    bounded by the calendar), so no calendar is generated.
    """
    dates = history.select("feed_name", "run_date").distinct()
    w = F.lead("run_date").over(Window.partitionBy("feed_name").orderBy("run_date"))
    nxt = dates.withColumn("_next", w)
    gaps = nxt.where(F.datediff("_next", "run_date") > 1)
    return gaps.select(
        "feed_name",
        F.date_add("run_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "run_date") - 1).cast("bigint").alias("days"),
    )


def anomaly_streaks(scored: DataFrame) -> DataFrame:
    """Runs of consecutive dates flagged anomalous per feed and metric."""
    flagged = scored.where(F.col("is_anomaly")).select(
        "feed_name", "metric_name", "run_date", "is_spike", "is_drop"
    )
    labelled = runs_of_consecutive_dates(flagged, ["feed_name", "metric_name"], "run_date")
    return labelled.groupBy("feed_name", "metric_name", "_run").agg(
        F.min("run_date").alias("streak_start"),
        F.max("run_date").alias("streak_end"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("is_spike")).alias("spikes"),
        F.count_if(F.col("is_drop")).alias("drops"),
    ).drop("_run")


def alert_counts_by_month(alerts: DataFrame) -> DataFrame:
    """Stored verdicts per calendar month of run_date, metric and rule version."""
    return alerts.groupBy(
        F.trunc("run_date", "month").alias("month"), "metric_name", "rule_version"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_spike")).alias("spikes"),
        F.count_if(F.col("is_drop")).alias("drops"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.count_if(F.col("is_anomaly").isNull()).alias("unknown"),
        F.count_distinct(F.when(F.col("is_anomaly"), F.col("feed_name"))).alias("feeds"),
    )


def feeds_flagged_by_date(history: DataFrame) -> DataFrame:
    """Feeds reporting per run date and how many raised each health flag."""
    flags = [F.coalesce(F.col(c), F.lit(False)) for c in schemas.SNAPSHOT_FLAGS]
    any_flag = flags[0] | flags[1] | flags[2] | flags[3]
    return history.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("feeds"),
        F.count_if(flags[0]).alias("raw_zero"),
        F.count_if(flags[1]).alias("clean_zero"),
        F.count_if(flags[2]).alias("raw_invalid"),
        F.count_if(flags[3]).alias("clean_null"),
        F.count_if(any_flag).alias("any_flag"),
    )


def orphan_alerts(alerts: DataFrame, history: DataFrame) -> DataFrame:
    """Alert rows whose feed and run date have no snapshot."""
    snaps = history.select("feed_name", "run_date")
    return alerts.join(snaps, ["feed_name", "run_date"], "left_anti").select(
        "feed_name", "run_date", "metric_name", "rule_version", "created_at"
    )


def stale_alerts(alerts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Stored rows a current-rule run would not write again, with the first
    reason that applies: not_enabled, then other_rule.

    The enabled metric names are a small distinct set, joined by name.
    """
    enabled = (
        thresholds.where(F.col("is_enabled"))
        .select(F.col("metric_name").alias("_enabled_name"))
        .distinct()
        .withColumn("_enabled", F.lit(True))
    )
    joined = alerts.join(enabled, alerts["metric_name"] == enabled["_enabled_name"], "left")
    reason = F.when(F.col("_enabled").isNull(), F.lit("not_enabled")).when(
        ~F.col("rule_version").eqNullSafe(F.lit(scoring.RULE_CURRENT)), F.lit("other_rule")
    )
    return joined.select(
        "feed_name", "run_date", "metric_name", "rule_version", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def threshold_config_issues(thresholds: DataFrame) -> DataFrame:
    """Problems per metric name that would break or skew alerting."""
    per_name = thresholds.groupBy("metric_name").agg(F.count(F.lit(1)).alias("_copies"))
    rows = thresholds.join(per_name, "metric_name")
    checks = {
        "duplicate_name": F.col("_copies") >= 2,
        "unknown_metric": ~F.col("metric_name").isin(list(schemas.SCORED_METRICS)),
        "bad_type": F.col("metric_type").isNull() | ~F.col("metric_type").isin(list(VALID_TYPES)),
        "enabled_null": F.col("is_enabled").isNull(),
        "abs_null": F.col("threshold_abs").isNull(),
        "rate_null": F.col("threshold_rate").isNull(),
        "negative_limit": (F.col("threshold_abs") < 0) | (F.col("threshold_rate") < 0),
    }
    issues = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]))
    exploded = rows.select("metric_name", F.explode(issues).alias("issue"))
    return exploded.groupBy("metric_name", "issue").agg(F.count(F.lit(1)).alias("rows"))


def snapshot_freshness(history: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Per feed, its last snapshot up to ``as_of`` and whether the daily job is late:
    it records one snapshot per feed and date, so a day without one is a day late."""
    last = history.where(F.col("run_date") <= date_literal(as_of)).groupBy("feed_name").agg(
        F.max("run_date").alias("last_run_date")
    )
    days = F.datediff(date_literal(as_of), "last_run_date").cast("bigint")
    return last.withColumn("days_since", days).withColumn("is_late", F.col("days_since") >= 1)


def alert_notifications(alerts: DataFrame) -> DataFrame:
    """Per feed and date, the metrics that newly went wrong (``raised``) or recovered
    (``cleared``), and how many are open afterwards.

    Each metric's stored verdicts are followed by date, whatever their rule version;
    unknown ones are left out.  A problem that goes on gives no further row.  A feed
    has one row per metric and date, so both windows are as long as the calendar.
    """
    known = alerts.where(F.col("is_anomaly").isNotNull()).select("feed_name", "metric_name", "run_date", "is_anomaly")
    before = F.lag("is_anomaly", 1, False).over(Window.partitionBy("feed_name", "metric_name").orderBy("run_date"))
    changed = known.withColumn("_before", before).where(F.col("is_anomaly") != F.col("_before"))

    def names(condition: Column) -> Column:
        return F.array_sort(F.collect_list(F.when(condition, F.col("metric_name"))))

    by_date = changed.groupBy("feed_name", "run_date").agg(
        names(F.col("is_anomaly")).alias("raised"), names(~F.col("is_anomaly")).alias("cleared")
    )
    so_far = Window.partitionBy("feed_name").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    opened = F.sum(F.size("raised") - F.size("cleared")).over(so_far)
    return by_date.withColumn("open_metrics", opened.cast("bigint"))


def suggested_thresholds(history: DataFrame, percent: int = 1) -> DataFrame:
    """Per metric, the limits on the change from the three-day mean that flag at most
    ``percent`` per cent of all past snapshots: absolute ones from this value on,
    relative ones above it.  The running total has no such limits.

    ``snapshots`` counts the rows with a value and a mean; a mean of 0 has no rate.
    """
    compared = metric_baselines(history).where(
        (F.col("metric_name") != scoring.CUMULATIVE_METRIC) & F.col("metric_value").isNotNull() & F.col("avg_3d").isNotNull()
    )
    deviation = F.abs(F.col("metric_value") - F.col("avg_3d"))
    changes = compared.select(
        "metric_name", F.floor(deviation).alias("whole"), F.try_divide(deviation, F.abs("avg_3d")).alias("threshold_rate")
    )
    counted = changes.groupBy("metric_name").agg(F.count(F.lit(1)).alias("snapshots"))
    return (
        counted.join(value_reached_by(changes, "metric_name", "whole", percent), "metric_name")
        .join(value_reached_by(changes, "metric_name", "threshold_rate", percent), "metric_name", "left")
        .select("metric_name", "snapshots", (F.col("whole") + 1).cast("bigint").alias("threshold_abs"), "threshold_rate")
    )


# Days after an anomaly in which a health flag confirms it.
CONFIRMING_DAYS = 3


def alert_precision(history: DataFrame, thresholds: DataFrame) -> DataFrame:
    """How many of each rule's anomalies a health flag of the same feed follows
    within ``CONFIRMING_DAYS`` days, per flag and for any of them.

    The flags ahead are looked up on the snapshots, in the same ordering that gives
    the rules their baselines, so the history is shuffled once.
    """
    flags = [*schemas.SNAPSHOT_FLAGS, "any"]
    ahead = Window.partitionBy("feed_name").orderBy("_day").rangeBetween(1, CONFIRMING_DAYS)
    raised = {c: F.coalesce(F.col(c), F.lit(False)) for c in schemas.SNAPSHOT_FLAGS}
    raised["any"] = F.greatest(*raised.values())
    followed = history.withColumn("_day", day_number("run_date")).withColumns(
        {f"_{c}": F.coalesce(F.max(flag).over(ahead), F.lit(False)) for c, flag in raised.items()}
    )
    scored = scoring.anomalies_by_rule(followed, thresholds, [f"_{c}" for c in flags])
    rules = {
        scoring.RULE_DAY_OVER_DAY: F.col("v11_anomaly"),
        scoring.RULE_AVG3D: F.col("avg3d_anomaly"),
        scoring.RULE_CURRENT: F.col("current_anomaly"),
    }
    counts = [
        F.struct(
            F.lit(rule).alias("rule_version"),
            F.lit(flag).alias("flag"),
            F.count_if(anomaly).alias("anomalies"),
            F.count_if(anomaly & F.col(f"_{flag}")).alias("followed"),
        )
        for rule, anomaly in rules.items()
        for flag in flags
    ]
    return scored.agg(F.array(*counts).alias("_counts")).select(F.inline("_counts")).withColumn(
        "precision", F.try_divide(F.col("followed").cast("double"), F.col("anomalies").cast("double"))
    )


# Named queries -------------------------------------------------------------------


def quality_metrics_long_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_metrics_long(tables.quality_daily(spark, data_dir))


def metric_baselines_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_baselines(tables.quality_daily(spark, data_dir))


def quality_history_gaps_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_gaps(tables.quality_daily(spark, data_dir))


def anomaly_streaks_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_streaks(alerting.alerts_backtest_current_from_dir(spark, data_dir))


def alert_counts_by_month_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_counts_by_month(tables.quality_alerts(spark, data_dir))


def feeds_flagged_by_date_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds_flagged_by_date(tables.quality_daily(spark, data_dir))


def orphan_alert_rows_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_alerts(tables.quality_alerts(spark, data_dir), tables.quality_daily(spark, data_dir))


def stale_alert_rows_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_alerts(tables.quality_alerts(spark, data_dir), tables.alert_thresholds(spark, data_dir))


def threshold_config_check_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_config_issues(tables.alert_thresholds(spark, data_dir))


def feed_snapshot_freshness_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness of every feed as of the newest snapshot of all."""
    snapshots = tables.quality_daily(spark, data_dir)
    return snapshot_freshness(snapshots, defaults.latest_run_date(snapshots))


def alert_notifications_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_notifications(tables.quality_alerts(spark, data_dir))


def alert_precision_by_rule_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_precision(tables.quality_daily(spark, data_dir), tables.alert_thresholds(spark, data_dir))


def suggest_alert_thresholds_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limits that would have flagged one snapshot in a hundred."""
    return suggested_thresholds(tables.quality_daily(spark, data_dir))
