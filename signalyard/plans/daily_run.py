"""The daily job for one feed and run date.

Steps, each safe to repeat: rebuild the clean layer and the four marts as
new table versions; seed the alert thresholds only if that table is
missing; upsert the quality snapshot into the dated history; score the
current alert rule for the feed and upsert its rows into the alerts table.
A rerun with the same inputs and parameters writes identical rows, and a run
stopped part way ends, when started again, in the same state as one run.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.operators import scoring
from signalyard.plans import alerting, defaults, marts, quality
from signalyard.sources import tables
from signalyard.sources.storage import TableStore, checkpoint_root

CLEAN = "clean_customers"
DAILY = "customer_daily_signups"
CUMULATIVE = "customer_daily_cumulative"
MONTHLY = "customer_monthly_signups"
GROWTH = "customer_monthly_growth"
THRESHOLDS = "alert_thresholds"
QUALITY = "customer_data_quality_daily"
ALERTS = "customer_data_quality_alerts_daily"


def rebuild_layers(raw: DataFrame, store: TableStore) -> None:
    """Write the clean customers and the four marts anew."""
    store.replace(CLEAN, marts.clean_customers(raw))
    store.replace(DAILY, marts.daily_signups(store.read(CLEAN)))
    daily = store.read(DAILY)
    store.replace(CUMULATIVE, marts.daily_cumulative(daily))
    store.replace(MONTHLY, marts.monthly_signups(daily))
    store.replace(GROWTH, marts.monthly_growth(store.read(MONTHLY)))


def thresholds_in_store(store: TableStore, now) -> DataFrame:
    """The alert thresholds, which are seeded only if there is no such table."""
    spark = store.spark
    if not store.exists(THRESHOLDS):
        seeds = alerting.default_thresholds(spark, now)
        store.replace(THRESHOLDS, alerting.seed_thresholds(spark.createDataFrame([], schemas.ALERT_THRESHOLDS), seeds))
    return store.read(THRESHOLDS, schemas.ALERT_THRESHOLDS)


def run_daily(raw: DataFrame, store: TableStore, feed_name: str, run_date, now) -> DataFrame:
    """Run the whole daily job; returns the alert rows scored for the feed."""
    rebuild_layers(raw, store)
    thresholds = thresholds_in_store(store, now)

    snapshot = quality.quality_snapshot(
        raw, store.read(CLEAN), store.read(DAILY), store.read(CUMULATIVE), feed_name, run_date
    )
    store.upsert_history(QUALITY, snapshot, schemas.SNAPSHOT_KEYS, schemas.QUALITY_DAILY)

    # The rule looks back a few days, so at most two months are read.
    day = _dt.date.fromisoformat(str(run_date)[:10])
    months = {f"{d:%Y-%m}" for d in (day, day - _dt.timedelta(days=7))}
    history = store.read_history(QUALITY, schemas.QUALITY_DAILY, months).where(F.col("feed_name") == feed_name)
    scored = scoring.score_current(history, thresholds, now, run_date).checkpoint(eager=True)
    store.upsert_history(ALERTS, scored, schemas.ALERT_KEYS, schemas.QUALITY_ALERTS)
    return scored


def import_tables(store: TableStore, thresholds: DataFrame, history: DataFrame, alerts: DataFrame) -> None:
    """Start a store from existing configuration, snapshot and alert tables."""
    store.replace(THRESHOLDS, thresholds)
    store.write_history(QUALITY, history, schemas.QUALITY_DAILY)
    store.write_history(ALERTS, alerts, schemas.QUALITY_ALERTS)


def new_store(spark: SparkSession, data_dir: str) -> TableStore:
    """A fresh store under the cluster's checkpoint folder that starts from the given
    thresholds, history and alerts."""
    store = TableStore(spark, f"{checkpoint_root(spark)}/signalyard-tables-{uuid.uuid4().hex}")
    import_tables(
        store,
        tables.alert_thresholds(spark, data_dir),
        tables.quality_daily(spark, data_dir),
        tables.quality_alerts(spark, data_dir),
    )
    return store


def daily_run_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily job for the customer feed on its latest load date."""
    store = new_store(spark, data_dir)
    raw = tables.raw_customers(spark, data_dir)
    return run_daily(raw, store, defaults.DEFAULT_FEED, defaults.latest_load_date(raw), defaults.DEFAULT_NOW)
