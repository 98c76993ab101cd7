"""Schemas of the layer tables and the names of the monitored metrics."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_FIELDS = ("customer_id", "email", "created_at")

RAW_CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("email", StringType()),
    ("created_at", StringType()),
    ("source_file", StringType()),
    ("line_no", LongType()),
    ("loaded_at", TimestampType()),
)

LANDING_LINES = _schema(
    ("source_file", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
    ("loaded_at", TimestampType()),
)

CLEAN_CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("email", StringType()),
    ("created_at", TimestampType()),
)

ALERT_THRESHOLDS = _schema(
    ("metric_name", StringType()),
    ("metric_type", StringType()),
    ("threshold_abs", LongType()),
    ("threshold_rate", DoubleType()),
    ("is_enabled", BooleanType()),
    ("updated_at", TimestampType()),
)

# Snapshot metrics in stored order.  The first nine are counts, the last four
# are health flags that need no history.
SNAPSHOT_COUNTS = (
    "raw_row_count",
    "clean_row_count",
    "raw_created_at_invalid_count",
    "clean_created_at_null_count",
    "customer_id_empty_count",
    "raw_duplicate_customer_id_keys",
    "raw_duplicate_customer_id_rows",
    "mart_daily_signups_sum_90d",
    "mart_latest_cumulative",
)
SNAPSHOT_FLAGS = (
    "alert_raw_zero",
    "alert_clean_zero",
    "alert_raw_created_at_invalid",
    "alert_clean_created_at_null",
)

QUALITY_DAILY = _schema(
    ("feed_name", StringType()),
    ("run_date", DateType()),
    *[(c, LongType()) for c in SNAPSHOT_COUNTS],
    *[(c, BooleanType()) for c in SNAPSHOT_FLAGS],
)

# The eight metrics the alert rules score, in scoring order.
SCORED_METRICS = (
    "raw_row_count",
    "clean_row_count",
    "customer_id_empty_count",
    "raw_duplicate_customer_id_rows",
    "raw_created_at_invalid_count",
    "clean_created_at_null_count",
    "mart_daily_signups_sum_90d",
    "mart_latest_cumulative",
)

QUALITY_ALERTS = _schema(
    ("feed_name", StringType()),
    ("run_date", DateType()),
    ("metric_name", StringType()),
    ("metric_value", LongType()),
    ("prev_value", LongType()),
    ("avg_3d", DoubleType()),
    ("delta_from_avg", DoubleType()),
    ("rate_from_avg", DoubleType()),
    ("delta_value", LongType()),
    ("change_rate", DoubleType()),
    ("is_spike", BooleanType()),
    ("is_drop", BooleanType()),
    ("is_anomaly", BooleanType()),
    ("rule_version", StringType()),
    ("threshold_abs", LongType()),
    ("threshold_rate", DoubleType()),
    ("created_at", TimestampType()),
)

# Columns written by the day-over-day rule; it has no mean columns.
DAY_OVER_DAY_COLUMNS = tuple(
    c for c in QUALITY_ALERTS.names if c not in ("avg_3d", "delta_from_avg", "rate_from_avg")
)

# Columns the alert rules key on.
ALERT_KEYS = ("feed_name", "run_date", "metric_name")
SNAPSHOT_KEYS = ("feed_name", "run_date")

# Raw rows as landed from CSV lines, in landing order of columns.
LANDED_ROWS = _schema(
    ("source_file", StringType()),
    ("line_no", LongType()),
    ("loaded_at", TimestampType()),
    ("customer_id", StringType()),
    ("email", StringType()),
    ("created_at", StringType()),
)

QUARANTINED_LINES = _schema(
    ("source_file", StringType()),
    ("line_no", LongType()),
    ("loaded_at", TimestampType()),
    ("line", StringType()),
    ("reason", StringType()),
)

DAILY_SIGNUPS = _schema(("signup_date", DateType()), ("new_customers", LongType()))

RAW_PROFILE = _schema(
    ("load_date", DateType()),
    ("rows", LongType()),
    ("header_rows", LongType()),
    ("blank_id_rows", LongType()),
    ("invalid_time_rows", LongType()),
)
