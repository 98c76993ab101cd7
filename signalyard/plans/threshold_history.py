"""Alerts scored with the thresholds that were in force on each date.

The thresholds are kept as a log: a changed setting is a further row, valid from
its ``updated_at`` on.  A date is scored with the latest setting of its local
calendar day or earlier, so changing a limit today leaves past verdicts as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.functions import local_date
from signalyard.operators import scoring
from signalyard.plans import alerting, defaults
from signalyard.plans.marts import TOKYO
from signalyard.sources import tables

SETTINGS = ("metric_type", "threshold_abs", "threshold_rate", "is_enabled")


def settings_in_force(
    dates: DataFrame, log: DataFrame, default: DataFrame, metrics: Sequence[str] = schemas.SCORED_METRICS, tz: str = TOKYO
) -> DataFrame:
    """``run_date``, ``metric_name`` and the settings valid then, one row per date of
    ``dates`` and metric of ``metrics`` that has any.

    ``default`` holds before a metric's first change.  A NULL ``updated_at`` is older
    than any time, repeated rows of ``log`` count once, and two different settings of
    one metric at the same time fail the job.  The result has a row per calendar day
    and metric, whatever the size of the history.
    """
    scored = F.col("metric_name").isin(list(metrics))
    changes = log.where(scored).select("metric_name", "updated_at", *SETTINGS).distinct()
    same_time = F.count(F.lit(1)).over(Window.partitionBy("metric_name", "updated_at"))
    # Carried to every later date of the metric, so that the check cannot be left out.
    clash = F.max("_same_time").over(Window.partitionBy("metric_name"))
    newest = Window.partitionBy("metric_name", "run_date").orderBy(F.col("updated_at").desc_nulls_last())
    valid_from = F.coalesce(local_date("updated_at", tz), F.lit("0001-01-02").cast("date"))
    by_day = (
        changes.withColumn("_same_time", same_time)
        .withColumns({"run_date": valid_from, "_clash": clash})
        .withColumn("_rank", F.row_number().over(newest))
        .where("_rank = 1")
        .unionByName(default.where(scored).withColumn("run_date", F.lit("0001-01-01").cast("date")), allowMissingColumns=True)
        .select("metric_name", "run_date", F.struct(*SETTINGS).alias("_set"), F.coalesce("_clash", F.lit(1)).alias("_clash"))
    )
    names = F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric_name")
    asked = dates.select("run_date").distinct().select("run_date", names)
    so_far = Window.partitionBy("metric_name").orderBy("run_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        by_day.unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
        .withColumns({"_set": F.last("_set", ignorenulls=True).over(so_far), "_clash": F.max("_clash").over(Window.partitionBy("metric_name"))})
        .where("_asked AND _set IS NOT NULL")
    )
    problem = F.concat(F.lit("two settings at the same time for metric "), F.col("metric_name"))
    name = F.when(F.col("_clash") > 1, F.raise_error(problem)).otherwise(F.col("metric_name"))
    return found.select("run_date", name.alias("metric_name"), "_set.*")


def alerts_in_force(history: DataFrame, log: DataFrame, now) -> DataFrame:
    """The current rule on every date of ``history`` with the settings of that date.  A
    metric that was not enabled on a date has no row for it."""
    default = alerting.default_thresholds(history.sparkSession, now)
    return scoring.score_with_settings(history, settings_in_force(history, log, default), now)


def record_setting(store, changed: DataFrame, name: str = "alert_threshold_log") -> int:
    """Add changed settings to the stored log; earlier ones stay.  Adding the same
    rows again changes nothing."""
    columns = schemas.ALERT_THRESHOLDS.names
    log = store.read(name, schemas.ALERT_THRESHOLDS)
    return store.replace(name, log.unionByName(changed.select(*columns)).distinct())


def alerts_thresholds_in_force_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """All past dates, with the threshold table read as the log of its changes."""
    return alerts_in_force(tables.quality_daily(spark, data_dir), tables.alert_thresholds(spark, data_dir), defaults.DEFAULT_NOW)
