"""Alert scoring: wide snapshots to long metrics, baselines and verdicts.

Three rule versions share the same steps and differ only in the baseline,
the limits and how a zero baseline or NULL rate is read:

* ``v2_avg3d_thresholds`` (current): mean of the three previous days, limits
  per metric from the threshold table, zero baseline tested on the absolute
  limit only, NULL rate read as 0.
* ``v2_avg3d``: the same mean with fixed limits by metric class; a NULL rate
  stays NULL.
* ``v1.1``: the previous calendar day's value with fixed limits by class.

All rules score one run date or every date at once: the baselines come from
range frames measured in calendar days, so a date's window never reaches
further back than the single-date job would read.  The frames run over whole
snapshots, which become one row per metric only afterwards.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.functions import date_literal, timestamp_literal
from signalyard.operators.series import day_number

RULE_CURRENT = "v2_avg3d_thresholds"
RULE_AVG3D = "v2_avg3d"
RULE_DAY_OVER_DAY = "v1.1"

# Default limits (absolute, relative) of the archived rules: one pair for the two
# row counts, one for every other metric.  Stored rows record the first.
ROW_COUNT_METRICS = ("raw_row_count", "clean_row_count")
ROW_LIMITS = (50, 0.3)
OTHER_LIMITS = (5, 1.0)
Limits = tuple[int, float]
CUMULATIVE_METRIC = "mart_latest_cumulative"


def metrics_long(history: DataFrame, metrics: Sequence[str] = schemas.SCORED_METRICS) -> DataFrame:
    """One row per snapshot and metric: feed_name, run_date, metric_name, metric_value.

    NULL metric values are kept.
    """
    return history.unpivot(
        ["feed_name", "run_date"], [F.col(m).cast("bigint").alias(m) for m in metrics], "metric_name", "metric_value"
    )


def window_of(history: DataFrame, run_date: str | _dt.date | None, days_back: int) -> DataFrame:
    """Snapshots a single-date run reads: ``run_date - days_back .. run_date``.

    With ``run_date`` None every date is kept (backtests).
    """
    if run_date is None:
        return history
    rd = date_literal(run_date)
    return history.where(F.col("run_date").between(F.date_sub(rd, days_back), rd))


def on_run_date(df: DataFrame, run_date: str | _dt.date | None) -> DataFrame:
    if run_date is None:
        return df
    return df.where(F.col("run_date") == date_literal(run_date))


def with_baselines(
    history: DataFrame, carried: Sequence[str] = (), metrics: Sequence[str] = schemas.SCORED_METRICS
) -> DataFrame:
    """One row per snapshot and metric of ``metrics`` with the values it is compared to.

    ``prev_value`` is the value of the latest snapshot one to three days earlier,
    ``prev_day_value`` that of the day before (NULLs included), ``avg_3d`` the mean of
    the non-NULL values one to three days earlier.  ``carried`` columns of the
    snapshot are repeated on its rows.
    """
    series = Window.partitionBy("feed_name").orderBy("_day")
    recent = series.rangeBetween(-3, -1)
    counts = F.struct(*[F.col(m).cast("bigint").alias(m) for m in metrics])
    wide = history.withColumn("_day", day_number("run_date")).withColumns(
        {
            "_previous": F.last(counts).over(recent),
            "_day_before": F.last(counts).over(series.rangeBetween(-1, -1)),
            **{f"_mean_{m}": F.avg(m).over(recent) for m in metrics},
        }
    )
    rows = [
        F.struct(
            F.lit(m).alias("metric_name"),
            F.col(m).cast("bigint").alias("metric_value"),
            F.col("_previous")[m].alias("prev_value"),
            F.col("_day_before")[m].alias("prev_day_value"),
            F.col(f"_mean_{m}").alias("avg_3d"),
        )
        for m in metrics
    ]
    return wide.select("feed_name", "run_date", *carried, F.inline(F.array(*rows)))


def _change(base: Column) -> tuple[Column, Column]:
    """Difference of the metric's value to ``base`` and its ratio to ``base``,
    which is NULL for a ``base`` of 0 or NULL."""
    delta = F.col("metric_value") - base
    return delta, F.try_divide(delta.cast("double"), base.cast("double"))


def enabled_thresholds(thresholds: DataFrame, metrics: Sequence[str] = schemas.SCORED_METRICS) -> DataFrame:
    """Enabled configuration rows for the scored metrics, one per metric.

    At most ``len(metrics)`` rows, so it is safe to broadcast.  Two enabled
    rows for one metric fail the job when it runs, instead of silently
    fanning out the join.
    """
    enabled = thresholds.where(F.col("is_enabled") & F.col("metric_name").isin(list(metrics)))
    grouped = enabled.groupBy("metric_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("metric_type").alias("metric_type"),
        F.first("threshold_abs").alias("threshold_abs"),
        F.first("threshold_rate").alias("threshold_rate"),
    )
    guarded = F.when(
        F.col("_rows") > 1,
        F.raise_error(F.concat(F.lit("more than one enabled alert threshold row for metric "), F.col("metric_name"))),
    ).otherwise(F.col("metric_name"))
    return grouped.select(
        guarded.alias("metric_name"),
        "metric_type",
        F.col("threshold_abs").cast("bigint").alias("threshold_abs"),
        F.col("threshold_rate").cast("double").alias("threshold_rate"),
    )


def _fixed_verdict(base: Column, previous: Column, row_limits: Limits, other_limits: Limits) -> tuple[Column, Column]:
    """Spike and drop against ``base`` with one pair of limits for row counts and one
    for the rest; the running total only drops, against ``previous``."""
    is_row = F.col("metric_name").isin(list(ROW_COUNT_METRICS))
    abs_limit = F.when(is_row, F.lit(row_limits[0])).otherwise(F.lit(other_limits[0]))
    rate_limit = F.when(is_row, F.lit(row_limits[1])).otherwise(F.lit(other_limits[1]))
    cumulative = F.col("metric_name") == F.lit(CUMULATIVE_METRIC)
    delta, rate = _change(base)
    unknown = F.when(base.isNull(), F.lit(False))
    spike = unknown.when(cumulative, F.lit(False)).otherwise((delta >= abs_limit) | (rate >= rate_limit))
    drop = unknown.when(cumulative, F.col("metric_value") - previous < 0).otherwise(
        (-delta >= abs_limit) | (-rate >= rate_limit)
    )
    return spike, drop


def _day_over_day_verdict(row_limits: Limits = ROW_LIMITS, other_limits: Limits = OTHER_LIMITS) -> tuple[Column, Column]:
    return _fixed_verdict(F.col("prev_day_value"), F.col("prev_day_value"), row_limits, other_limits)


def _avg3d_verdict(row_limits: Limits = ROW_LIMITS, other_limits: Limits = OTHER_LIMITS) -> tuple[Column, Column]:
    return _fixed_verdict(F.col("avg_3d"), F.col("prev_value"), row_limits, other_limits)


def _configured_verdict() -> tuple[Column, Column]:
    """Spike and drop against the mean with the metric's own limits."""
    avg, abs_limit, rate_limit = F.col("avg_3d"), F.col("threshold_abs"), F.col("threshold_rate")
    cumulative = F.col("metric_type") == F.lit("cumulative")
    delta, rate = _change(avg)
    unknown = F.when(avg.isNull(), F.lit(False))

    def beyond(delta: Column, rate: Column) -> Column:
        far = delta >= abs_limit
        return F.when(avg == 0, far).otherwise(far | (F.coalesce(rate, F.lit(0.0)) >= rate_limit))

    spike = unknown.when(cumulative, F.lit(False)).otherwise(beyond(delta, rate))
    drop = unknown.when(cumulative, F.col("metric_value") - F.col("prev_value") < 0).otherwise(beyond(-delta, -rate))
    return spike, drop


def _alert_rows(df: DataFrame, verdict: tuple[Column, Column], rule: str, now) -> DataFrame:
    """Changes, verdict and audit columns of scored rows, in stored order."""
    spike, drop = verdict
    delta_value, change_rate = _change(F.col("prev_value"))
    delta_from_avg, rate_from_avg = _change(F.col("avg_3d"))
    return df.withColumns({"is_spike": spike, "is_drop": drop}).withColumns(
        {
            "delta_value": delta_value,
            "change_rate": change_rate,
            "delta_from_avg": delta_from_avg,
            "rate_from_avg": rate_from_avg,
            "is_anomaly": F.col("is_spike") | F.col("is_drop"),
            "rule_version": F.lit(rule),
            "created_at": timestamp_literal(now),
        }
    ).select(*schemas.QUALITY_ALERTS.names)


def _with_row_limits(df: DataFrame, row_limits: Limits) -> DataFrame:
    """The limits that the archived rules record on every row."""
    return df.withColumns(
        {"threshold_abs": F.lit(row_limits[0]).cast("bigint"), "threshold_rate": F.lit(row_limits[1]).cast("double")}
    )


def score_current(
    history: DataFrame, thresholds: DataFrame, now, run_date=None, metrics: Sequence[str] = schemas.SCORED_METRICS
) -> DataFrame:
    """Current rule: each enabled metric of ``metrics`` against its three-day mean with
    per-metric limits.  ``run_date`` None scores every snapshot date."""
    rows = on_run_date(with_baselines(window_of(history, run_date, 3), metrics=metrics), run_date)
    configured = rows.join(F.broadcast(enabled_thresholds(thresholds, metrics)), "metric_name")
    return _alert_rows(configured, _configured_verdict(), RULE_CURRENT, now)


def score_with_settings(
    history: DataFrame, settings: DataFrame, now, metrics: Sequence[str] = schemas.SCORED_METRICS
) -> DataFrame:
    """The current rule on every date, with ``settings`` that hold for one ``run_date``
    and ``metric_name`` each; metrics not enabled on a date are left out."""
    rows = with_baselines(history, metrics=metrics)
    enabled = settings.where("is_enabled").withColumns(
        {"threshold_abs": F.col("threshold_abs").cast("bigint"), "threshold_rate": F.col("threshold_rate").cast("double")}
    )
    return _alert_rows(rows.join(enabled, ["run_date", "metric_name"]), _configured_verdict(), RULE_CURRENT, now)


def score_avg3d(
    history: DataFrame, now, run_date=None, row_limits: Limits = ROW_LIMITS, other_limits: Limits = OTHER_LIMITS,
    metrics: Sequence[str] = schemas.SCORED_METRICS,
) -> DataFrame:
    """Archived rule v2_avg3d: every metric of ``metrics`` against the three-day mean,
    with one pair of limits for row counts and one for the rest."""
    rows = on_run_date(with_baselines(window_of(history, run_date, 3), metrics=metrics), run_date)
    return _alert_rows(_with_row_limits(rows, row_limits), _avg3d_verdict(row_limits, other_limits), RULE_AVG3D, now)


def score_day_over_day(
    history: DataFrame, now, run_date=None, row_limits: Limits = ROW_LIMITS, other_limits: Limits = OTHER_LIMITS,
    metrics: Sequence[str] = schemas.SCORED_METRICS,
) -> DataFrame:
    """Archived rule v1.1: every metric of ``metrics`` against the previous calendar
    day's snapshot, with the same kinds of limits; no mean columns."""
    rows = on_run_date(with_baselines(window_of(history, run_date, 1), metrics=metrics), run_date)
    rows = _with_row_limits(rows.withColumn("prev_value", F.col("prev_day_value")), row_limits)
    scored = _alert_rows(rows, _day_over_day_verdict(row_limits, other_limits), RULE_DAY_OVER_DAY, now)
    return scored.select(*schemas.DAY_OVER_DAY_COLUMNS)


def anomalies_by_rule(history: DataFrame, thresholds: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """``is_anomaly`` of all three rules side by side for every snapshot and metric,
    from one pass over the history.

    ``current_anomaly`` is NULL where ``is_configured`` is not TRUE, because the current
    rule does not score a metric without an enabled threshold.
    """
    limits = enabled_thresholds(thresholds).withColumn("is_configured", F.lit(True))
    rows = with_baselines(history, carried).join(F.broadcast(limits), "metric_name", "left")
    verdicts = {
        "v11_anomaly": _day_over_day_verdict(), "avg3d_anomaly": _avg3d_verdict(), "current_anomaly": _configured_verdict()
    }
    return rows.select(
        *schemas.ALERT_KEYS,
        *carried,
        "is_configured",
        *[
            (F.when(F.col("is_configured"), spike | drop) if name == "current_anomaly" else spike | drop).alias(name)
            for name, (spike, drop) in verdicts.items()
        ],
    )
