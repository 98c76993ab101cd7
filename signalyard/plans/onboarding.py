"""A new feed under monitoring, from its uploaded files alone.

A feed that joins late has no past snapshots, so the alert rules would have nothing to
compare its first days with.  This job rebuilds them from the load times of its lines and
scores them, as if the daily job had run since the first upload.

Each feed has its raw, clean and mart tables in a folder of its own; quality history,
alerts and thresholds are shared.  Every step replaces what an earlier run wrote, so a run
that stopped can be started again.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.operators import scoring
from signalyard.plans import daily_run, defaults, ingest
from signalyard.plans.quality_replay import record_history_as_loaded
from signalyard.sources import tables
from signalyard.sources.storage import TableStore


def feed_tables(store: TableStore, feed_name: str) -> TableStore:
    """The feed's own tables below a shared store."""
    return TableStore(store.spark, f"{store.root}/feeds/feed={quote(feed_name, safe='')}", store.buckets)


def onboard_feed(lines: DataFrame, store: TableStore, feed_name: str, now) -> DataFrame:
    """Load the feed's uploaded lines, rebuild its past snapshots and score all its dates
    by the current rule; returns its alert rows.

    Snapshots of the feed that the history already holds are replaced where a date was
    rebuilt and serve as baselines elsewhere.  Malformed lines go to the feed's quarantine.
    """
    thresholds = daily_run.thresholds_in_store(store, now)
    # Contradictory limits fail here, before anything is written; one row per metric.
    scoring.enabled_thresholds(thresholds).collect()

    own = feed_tables(store, feed_name)
    ingest.ingest(lines, own)
    raw = own.read("raw_customers")
    daily_run.rebuild_layers(raw, own)

    record_history_as_loaded(store, raw, feed_name, daily_run.QUALITY)
    history = store.read_history(daily_run.QUALITY, schemas.QUALITY_DAILY).where(F.col("feed_name") == feed_name)
    scored = scoring.score_current(history, thresholds, now).checkpoint(eager=True)
    store.upsert_history(daily_run.ALERTS, scored, schemas.ALERT_KEYS, schemas.QUALITY_ALERTS)
    return scored


def onboard_feed_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded lines as the new feed ``landing``, beside the feeds already monitored."""
    store = daily_run.new_store(spark, data_dir)
    return onboard_feed(tables.landing_lines(spark, data_dir), store, "landing", defaults.DEFAULT_NOW)
