"""Default parameters of the named queries.

The library functions take every parameter explicitly; the ``*_from_dir``
entry points fill them from here or derive them from the input with Spark
(for example "the latest snapshot date").
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions import local_date

# Feed name under which snapshots of the customer table are recorded.
DEFAULT_FEED = "customers"

# Logical run time stamped on alert and threshold rows by the named queries,
# so that reruns write identical rows.
DEFAULT_NOW = "2025-01-01 00:00:00"

# Days of history a backfill covers, ending at the latest load date.
BACKFILL_DAYS = 30

# Rows loaded within this many days of the latest load form the "new batch"
# of the change-capture and incremental queries.
RECENT_LOAD_DAYS = 90


def _scalar(df: DataFrame):
    return df.first()[0]


def today(spark: SparkSession, tz: str = "Asia/Tokyo") -> _dt.date:
    """The current local calendar date."""
    return _scalar(spark.range(1).select(local_date(F.current_timestamp(), tz)))


def current_time() -> str:
    """The current time as UTC text."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def latest_load_date(raw: DataFrame, tz: str = "Asia/Tokyo") -> _dt.date:
    """Local calendar date of the newest ``loaded_at``; today if there are no rows."""
    return _scalar(raw.agg(local_date(F.coalesce(F.max("loaded_at"), F.current_timestamp()), tz)))


def latest_run_date(history: DataFrame, tz: str = "Asia/Tokyo") -> _dt.date:
    """Newest ``run_date`` of a quality history; today if there are no rows."""
    return _scalar(history.agg(F.coalesce(F.max("run_date"), local_date(F.current_timestamp(), tz))))


def recent_load_cutoff(raw: DataFrame, days: int = RECENT_LOAD_DAYS) -> int:
    """Instant ``days`` days before the newest ``loaded_at`` (before now if there
    are no rows), in epoch microseconds (free of the Python process's time zone)."""
    newest = F.coalesce(F.max("loaded_at"), F.current_timestamp())
    return _scalar(raw.agg(F.unix_micros(newest - F.make_dt_interval(F.lit(days)))))
