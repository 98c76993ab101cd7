"""Lasting shifts in the level of a feed's quality metrics.

The three-day mean of the alert rules has forgotten a shift after three days.  Here
the median of a week before each snapshot is compared with the median of the week
that begins with it, which a single spike does not move.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.operators.scoring import CUMULATIVE_METRIC, metrics_long
from signalyard.plans.alerting import DEFAULT_THRESHOLDS
from signalyard.sources import tables

# Snapshots on either side.
WEEK = 7


def level_shifts(history: DataFrame, thresholds=DEFAULT_THRESHOLDS, week: int = WEEK) -> DataFrame:
    """One row per shift: ``feed_name``, ``metric_name``, ``shift_date``, ``direction``,
    ``before_value`` and ``after_value``.

    A snapshot is shifted if the medians of ``week`` (odd) snapshots before it and from it
    on differ by the metric's absolute limit and by its relative limit at least.
    Neighbours shifted in the same direction are one shift, dated by the greatest
    difference, the earliest if several.  NULL values are left out; the running
    total has no level.
    """
    limits = {name: (most, Decimal(str(rate))) for name, _, most, rate in thresholds if name != CUMULATIVE_METRIC}
    rows = metrics_long(history, tuple(limits)).where("metric_value IS NOT NULL")
    series = Window.partitionBy("feed_name", "metric_name").orderBy("run_date")

    def median(first: int, last: int) -> Column:
        values = F.array_sort(F.collect_list("metric_value").over(series.rowsBetween(first, last)))
        return F.when(F.size(values) == week, F.get(values, F.lit(week // 2)))

    levels = rows.withColumns(
        {"before_value": median(-week, -1), "after_value": median(0, week - 1), "_place": F.row_number().over(series)}
    )
    change = F.abs(F.col("after_value") - F.col("before_value"))
    enough = F.lit(False)
    for name, (most, rate) in limits.items():
        far = (change >= most) & (change >= F.lit(rate) * F.col("before_value"))
        enough = F.when(F.col("metric_name") == name, far).otherwise(enough)
    shifted = levels.where(enough).withColumns(
        {"direction": F.when(F.col("after_value") > F.col("before_value"), "up").otherwise("down"), "_change": change}
    )
    # Constant along neighbours of the same direction.
    together = F.col("_place") - F.row_number().over(Window.partitionBy("feed_name", "metric_name", "direction").orderBy("_place"))
    greatest = F.min_by(F.struct("run_date", "before_value", "after_value"), F.struct(-F.col("_change"), "run_date"))
    return (
        shifted.withColumn("_run", together)
        .groupBy("feed_name", "metric_name", "direction", "_run")
        .agg(greatest.alias("_top"))
        .select(
            "feed_name", "metric_name", F.col("_top.run_date").alias("shift_date"), "direction", "_top.before_value", "_top.after_value"
        )
    )


def metric_level_shifts_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_shifts(tables.quality_daily(spark, data_dir))
