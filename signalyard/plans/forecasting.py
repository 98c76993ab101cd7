"""Forecasts and learned baselines.

* Daily signups: a linear trend fitted to the whole gap-filled daily
  series, in which recent days weigh more, scaled by day-of-week factors,
  with an interval from the fit's residual spread.
* Quality metrics: per feed, metric and weekday, the median and the median
  absolute deviation of the history give an expected range that adapts to
  each series instead of a fixed threshold.

Both run on aggregates whose size is bounded by the calendar (days, feeds,
metrics, weekdays), never by the number of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import scoring
from signalyard.plans import marts
from signalyard.sources import tables
from signalyard.sources.storage import checkpoint_root

FORECAST_DAYS = 28
INTERVAL_Z = 1.96
# A day weighs half as much as one that is this many days younger.
HALF_LIFE_DAYS = 28

RANGE_WIDTH = 3.0
# Scale from MAD to a standard deviation for normally distributed values.
MAD_TO_SD = 1.4826


def forecast_daily(cumulative: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast ``days`` days after the last day of the gap-filled daily series.

    Columns: forecast_date, weekday (1 = Sunday), predicted_signups, lower,
    upper, fitted_from, fitted_to.
    """
    # The series is read by several small aggregates; it is bounded by the
    # calendar, so it is materialised once in the checkpoint folder.
    checkpoint_root(cumulative.sparkSession)
    days_only = cumulative.select("signup_date", F.col("new_customers").cast("double").alias("y")).checkpoint(eager=True)
    ends = days_only.agg(F.min("signup_date").alias("_from"), F.max("signup_date").alias("_last"))
    series = (
        days_only.join(F.broadcast(ends))
        .withColumn("t", F.datediff("signup_date", "_from").cast("double"))
        .withColumn("w", F.pow(F.lit(0.5), F.datediff("_last", "signup_date") / HALF_LIFE_DAYS))
    )
    w, t, y = F.col("w"), F.col("t"), F.col("y")
    mean_t, mean_y = F.sum(w * t) / F.sum(w), F.sum(w * y) / F.sum(w)
    slope = F.try_divide(F.sum(w * t * y) / F.sum(w) - mean_t * mean_y, F.sum(w * t * t) / F.sum(w) - mean_t * mean_t)
    fit = series.agg(
        (mean_y - slope * mean_t).alias("a"),
        slope.alias("b"),
        mean_y.alias("mean_y"),
        F.min("signup_date").alias("fitted_from"),
        F.max("signup_date").alias("fitted_to"),
    )
    overall = series.agg(mean_y.alias("_all"))
    factors = (
        series.groupBy(F.dayofweek("signup_date").alias("weekday"))
        .agg(mean_y.alias("_wd"))
        .join(F.broadcast(overall), how="inner")
        .select("weekday", F.when(F.col("_all") > 0, F.col("_wd") / F.col("_all")).otherwise(F.lit(1.0)).alias("factor"))
    )
    fitted = series.join(F.broadcast(fit), how="inner").join(
        F.broadcast(factors), F.dayofweek("signup_date") == F.col("weekday")
    )
    spread = fitted.agg(
        F.sqrt(F.sum(w * F.pow(F.col("y") - (F.coalesce("a", "mean_y") + F.coalesce("b", F.lit(0.0)) * F.col("t")) * F.col("factor"), 2)) / F.sum(w)).alias("rmse")
    )
    horizon = fit.join(F.broadcast(spread), how="inner").select(
        "*", F.explode(F.sequence(F.date_add("fitted_to", 1), F.date_add("fitted_to", days))).alias("forecast_date")
    )
    horizon = horizon.withColumn("t", F.datediff("forecast_date", "fitted_from").cast("double")).withColumn(
        "weekday", F.dayofweek("forecast_date")
    )
    out = horizon.join(F.broadcast(factors), "weekday", "left")
    trend = F.coalesce("a", "mean_y") + F.coalesce("b", F.lit(0.0)) * F.col("t")
    pred = F.greatest(F.lit(0.0), trend * F.coalesce("factor", F.lit(1.0)))
    half = F.lit(INTERVAL_Z) * F.coalesce("rmse", F.lit(0.0))
    return out.select(
        "forecast_date",
        "weekday",
        pred.alias("predicted_signups"),
        F.greatest(F.lit(0.0), pred - half).alias("lower"),
        (pred + half).alias("upper"),
        "fitted_from",
        "fitted_to",
    )


def learned_baselines(history: DataFrame, width: float = RANGE_WIDTH) -> DataFrame:
    """Expected range per feed, scored metric and weekday from the median and
    median absolute deviation of its history (NULL values ignored).

    Columns: feed_name, metric_name, weekday (1 = Sunday), observations,
    median, mad, lower, upper.
    """
    long = scoring.metrics_long(history).where(F.col("metric_value").isNotNull())
    keyed = long.withColumn("weekday", F.dayofweek("run_date")).withColumn("x", F.col("metric_value").cast("double"))
    keys = ["feed_name", "metric_name", "weekday"]
    medians = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observations"), F.percentile_approx("x", 0.5, 10_000).alias("median")
    )
    deviations = keyed.join(medians, keys).withColumn("_dev", F.abs(F.col("x") - F.col("median")))
    mad = deviations.groupBy(*keys).agg(F.percentile_approx("_dev", 0.5, 10_000).alias("mad"))
    out = medians.join(mad, keys)
    half = F.lit(width * MAD_TO_SD) * F.col("mad")
    return out.select(
        *keys,
        "observations",
        "median",
        "mad",
        F.greatest(F.lit(0.0), F.col("median") - half).alias("lower"),
        (F.col("median") + half).alias("upper"),
    )


def forecast_daily_signups_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_daily(marts.daily_cumulative_from_dir(spark, data_dir))


def learned_metric_baselines_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return learned_baselines(tables.quality_daily(spark, data_dir))
