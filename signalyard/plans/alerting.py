"""Alert configuration, the three alert rules, their backtests and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.functions import date_literal, timestamp_literal
from signalyard.operators import scoring
from signalyard.operators.merge import merge_rows, replace_rows
from signalyard.plans import defaults, quality
from signalyard.sources import tables

# Default alert thresholds: (metric_name, metric_type, threshold_abs, threshold_rate).
DEFAULT_THRESHOLDS = (
    ("raw_row_count", "row", 500, 0.2),
    ("clean_row_count", "row", 500, 0.2),
    ("customer_id_empty_count", "error_or_kpi", 10, 0.5),
    ("raw_duplicate_customer_id_rows", "error_or_kpi", 10, 0.5),
    ("raw_created_at_invalid_count", "error_or_kpi", 5, 0.5),
    ("clean_created_at_null_count", "error_or_kpi", 5, 0.5),
    ("mart_daily_signups_sum_90d", "error_or_kpi", 100, 0.3),
    ("mart_latest_cumulative", "cumulative", 0, 0.0),
)


def default_thresholds(spark: SparkSession, now) -> DataFrame:
    """The eight default rows, all enabled, stamped ``updated_at = now``."""
    rows = spark.createDataFrame(
        list(DEFAULT_THRESHOLDS), "metric_name string, metric_type string, threshold_abs bigint, threshold_rate double"
    )
    return rows.select(
        "*", F.lit(True).alias("is_enabled"), timestamp_literal(now).alias("updated_at")
    ).select(*schemas.ALERT_THRESHOLDS.names)


def seed_thresholds(existing: DataFrame, seeds: DataFrame) -> DataFrame:
    """Upsert the defaults: rows named like a default get its values in every
    column (manual edits are reset), missing defaults are inserted, other rows
    are kept.  Idempotent."""
    return merge_rows(existing, seeds, ["metric_name"])


def alerts_current(history: DataFrame, thresholds: DataFrame, run_date, now) -> DataFrame:
    return scoring.score_current(history, thresholds, now, run_date)


def alerts_avg3d(history: DataFrame, run_date, now) -> DataFrame:
    return scoring.score_avg3d(history, now, run_date)


def alerts_day_over_day(history: DataFrame, run_date, now) -> DataFrame:
    return scoring.score_day_over_day(history, now, run_date)


def upsert_alerts(alerts: DataFrame, source: DataFrame) -> DataFrame:
    """Replace alert rows matching the source on feed, date and metric, whatever
    their rule version; add the rest; keep everything else."""
    return replace_rows(alerts, source, schemas.ALERT_KEYS)


def upsert_alerts_partial(alerts: DataFrame, source: DataFrame) -> DataFrame:
    """Merge day-over-day rows: their thirteen columns overwrite matches (NULL
    included) while the stored mean columns are kept; inserts get NULL means."""
    update = [c for c in schemas.DAY_OVER_DAY_COLUMNS if c not in schemas.ALERT_KEYS]
    return merge_rows(alerts, source, schemas.ALERT_KEYS, update)


def rule_disagreements(history: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Keys scored by all three rules whose is_anomaly values are not all
    equal, NULL counting as a value of its own."""
    verdicts = ["v11_anomaly", "avg3d_anomaly", "current_anomaly"]
    v11, avg3d, current = map(F.col, verdicts)
    scored = scoring.anomalies_by_rule(history, thresholds).where("is_configured")
    return scored.where(~(v11.eqNullSafe(avg3d) & avg3d.eqNullSafe(current))).select(*schemas.ALERT_KEYS, *verdicts)


def rescore(history: DataFrame, thresholds: DataFrame, rule_version: str, now, first_date=None, last_date=None) -> DataFrame:
    """Alert rows of one rule version for every snapshot from ``first_date`` to
    ``last_date`` (None: no bound); earlier snapshots still serve as baselines."""
    if first_date is not None:
        history = history.where(F.col("run_date") >= F.date_sub(date_literal(first_date), 3))
    if last_date is not None:
        history = history.where(F.col("run_date") <= date_literal(last_date))
    if rule_version == scoring.RULE_CURRENT:
        scored = scoring.score_current(history, thresholds, now)
    elif rule_version == scoring.RULE_AVG3D:
        scored = scoring.score_avg3d(history, now)
    elif rule_version == scoring.RULE_DAY_OVER_DAY:
        scored = scoring.score_day_over_day(history, now)
    else:
        raise ValueError(f"unknown rule version {rule_version!r}")
    return scored if first_date is None else scored.where(F.col("run_date") >= date_literal(first_date))


def threshold_what_if(configured: DataFrame, default: DataFrame) -> DataFrame:
    """Rows scored and anomalies raised per metric under two configurations."""

    def summary(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("metric_name").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"), F.count_if(F.col("is_anomaly")).alias(f"{prefix}_anomalies")
        )

    joined = summary(configured, "configured").join(summary(default, "default"), "metric_name", "full_outer")
    cols = ["configured_rows", "configured_anomalies", "default_rows", "default_anomalies"]
    return joined.select("metric_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# Named queries -------------------------------------------------------------------


def seed_alert_thresholds_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return seed_thresholds(tables.alert_thresholds(spark, data_dir), default_thresholds(spark, defaults.DEFAULT_NOW))


def _history_and_date(spark: SparkSession, data_dir: str):
    history = tables.quality_daily(spark, data_dir)
    return history, defaults.latest_run_date(history)


def alerts_thresholds_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rule on the latest snapshot date."""
    history, run_date = _history_and_date(spark, data_dir)
    return alerts_current(history, tables.alert_thresholds(spark, data_dir), run_date, defaults.DEFAULT_NOW)


def alerts_avg3d_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    history, run_date = _history_and_date(spark, data_dir)
    return alerts_avg3d(history, run_date, defaults.DEFAULT_NOW)


def alerts_day_over_day_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    history, run_date = _history_and_date(spark, data_dir)
    return alerts_day_over_day(history, run_date, defaults.DEFAULT_NOW)


def alerts_backtest_current_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    history = tables.quality_daily(spark, data_dir)
    return scoring.score_current(history, tables.alert_thresholds(spark, data_dir), defaults.DEFAULT_NOW)


def alerts_backtest_avg3d_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_avg3d(tables.quality_daily(spark, data_dir), defaults.DEFAULT_NOW)


def alerts_backtest_day_over_day_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_day_over_day(tables.quality_daily(spark, data_dir), defaults.DEFAULT_NOW)


def rule_version_comparison_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_disagreements(tables.quality_daily(spark, data_dir), tables.alert_thresholds(spark, data_dir))


def threshold_backtest_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    history = tables.quality_daily(spark, data_dir)
    now = defaults.DEFAULT_NOW
    configured = scoring.score_current(history, tables.alert_thresholds(spark, data_dir), now)
    seeded = seed_thresholds(spark.createDataFrame([], schemas.ALERT_THRESHOLDS), default_thresholds(spark, now))
    return threshold_what_if(configured, scoring.score_current(history, seeded, now))


def upsert_quality_snapshot_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer feed's snapshot for its latest load date into the history."""
    raw = tables.raw_customers(spark, data_dir)
    snap = quality.snapshot_from_raw(raw, defaults.DEFAULT_FEED, defaults.latest_load_date(raw))
    return replace_rows(tables.quality_daily(spark, data_dir), snap, schemas.SNAPSHOT_KEYS)


def upsert_alerts_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    source = alerts_thresholds_from_dir(spark, data_dir)
    return upsert_alerts(tables.quality_alerts(spark, data_dir), source)


def upsert_alerts_partial_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    source = alerts_day_over_day_from_dir(spark, data_dir)
    return upsert_alerts_partial(tables.quality_alerts(spark, data_dir), source)


def backfill_alerts_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dates up to today scored again by the three-day-mean rule and merged
    into the stored alerts."""
    source = rescore(
        tables.quality_daily(spark, data_dir), tables.alert_thresholds(spark, data_dir), scoring.RULE_AVG3D,
        defaults.DEFAULT_NOW, last_date=defaults.today(spark),
    )
    return upsert_alerts(tables.quality_alerts(spark, data_dir), source)


# Jobs that write --------------------------------------------------------------------

THRESHOLDS_TABLE = "alert_thresholds"


def seed_thresholds_table(store, now, name: str = THRESHOLDS_TABLE) -> DataFrame:
    """Create the thresholds table if it is missing, upsert the defaults and
    write the result as a new version, so a failed write leaves the previous
    version current."""
    spark = store.spark
    store.ensure(name, schemas.ALERT_THRESHOLDS)
    existing = store.read(name, schemas.ALERT_THRESHOLDS)
    store.replace(name, seed_thresholds(existing, default_thresholds(spark, now)))
    return store.read(name, schemas.ALERT_THRESHOLDS)


def backfill_alerts_table(
    store, history: DataFrame, thresholds: DataFrame, rule_version: str, first_date=None, last_date=None, now=None,
    name: str = "quality_alerts",
) -> DataFrame:
    """Score past dates again under any of the three rule versions and merge the rows
    into the stored alerts; returns the merged rows of the scored dates.

    Without ``last_date`` it goes up to today in Asia/Tokyo, without ``now`` rows are
    stamped with the current time.  Only the touched months are written, each as a new
    version, so a run that stops can be started again.
    """
    last_date = last_date or defaults.today(store.spark)
    source = rescore(history, thresholds, rule_version, now or defaults.current_time(), first_date, last_date)
    partial = rule_version == scoring.RULE_DAY_OVER_DAY
    columns = [c for c in schemas.DAY_OVER_DAY_COLUMNS if c not in schemas.ALERT_KEYS] if partial else None
    return store.upsert_history(name, source, schemas.ALERT_KEYS, schemas.QUALITY_ALERTS, columns)
