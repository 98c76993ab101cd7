"""Daily data-quality snapshot across the raw, clean and mart layers.

One row per feed and run date with nine counts and four health flags.  Only
``mart_daily_signups_sum_90d`` depends on the run date; every other column
describes the tables as they are when the snapshot is taken.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.functions import date_literal, is_blank, parse_utc_time
from signalyard.operators.profiling import duplicate_profile, profile_counts, side_by_side
from signalyard.plans import defaults, marts
from signalyard.sources import tables

SUM_WINDOW_DAYS = 90


def raw_profile(raw: DataFrame) -> DataFrame:
    """Raw metrics in one pass: rows, blank ids, invalid times, duplicate ids."""
    counts = profile_counts(
        raw,
        {
            "_raw_blank_ids": is_blank("customer_id"),
            "raw_created_at_invalid_count": parse_utc_time("created_at").isNull(),
        },
        row_count="raw_row_count",
    )
    dupes = duplicate_profile(
        raw.where(~is_blank("customer_id")),
        "customer_id",
        "raw_duplicate_customer_id_keys",
        "raw_duplicate_customer_id_rows",
    )
    return side_by_side([counts, dupes])


def clean_profile(clean: DataFrame) -> DataFrame:
    return profile_counts(
        clean,
        {"_clean_blank_ids": is_blank("customer_id"), "clean_created_at_null_count": F.col("created_at").isNull()},
        row_count="clean_row_count",
    )


def mart_profile(daily: DataFrame, cumulative: DataFrame, run_date) -> DataFrame:
    """Signups dated ``run_date - 90`` or later (future days included) and the
    largest running total, both 0 when the marts are empty."""
    since = F.date_sub(date_literal(run_date), SUM_WINDOW_DAYS)
    recent = daily.where(F.col("signup_date") >= since).agg(
        F.coalesce(F.sum("new_customers"), F.lit(0)).cast("bigint").alias("mart_daily_signups_sum_90d")
    )
    latest = cumulative.agg(
        F.coalesce(F.max("cumulative_customers"), F.lit(0)).cast("bigint").alias("mart_latest_cumulative")
    )
    return side_by_side([recent, latest])


def with_health_flags(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        *[F.col(c) for c in ("feed_name", "run_date", *schemas.SNAPSHOT_COUNTS)],
        (F.col("raw_row_count") == 0).alias("alert_raw_zero"),
        (F.col("clean_row_count") == 0).alias("alert_clean_zero"),
        (F.col("raw_created_at_invalid_count") > 0).alias("alert_raw_created_at_invalid"),
        (F.col("clean_created_at_null_count") > 0).alias("alert_clean_created_at_null"),
    )


def quality_snapshot(
    raw: DataFrame,
    clean: DataFrame,
    daily: DataFrame,
    cumulative: DataFrame,
    feed_name: str,
    run_date: str | _dt.date,
) -> DataFrame:
    """The snapshot row; always exactly one row, even for empty inputs.

    Blank ids are counted in raw and in clean and added together; header
    lines count as raw rows with an invalid time.
    """
    combined = side_by_side([raw_profile(raw), clean_profile(clean), mart_profile(daily, cumulative, run_date)])
    snap = combined.select(
        F.lit(feed_name).alias("feed_name"),
        date_literal(run_date).alias("run_date"),
        "*",
    ).withColumn(
        "customer_id_empty_count", (F.col("_raw_blank_ids") + F.col("_clean_blank_ids")).cast("bigint")
    )
    return with_health_flags(snap)


def snapshot_from_raw(raw: DataFrame, feed_name: str, run_date) -> DataFrame:
    """Snapshot over raw rows, deriving clean and the daily marts on the way."""
    clean = marts.clean_customers(raw)
    daily = marts.daily_signups(clean)
    cumulative = marts.daily_cumulative(daily)
    return quality_snapshot(raw, clean, daily, cumulative, feed_name, run_date)


def backfill_snapshots(raw: DataFrame, feed_name: str, first_date, last_date) -> DataFrame:
    """Snapshots for every date from ``first_date`` to ``last_date``.

    The date-independent columns are computed once.  The 90-day sum of a
    date D is the final running total minus the running total on D - 91,
    looked up with an equi-join on the gap-filled cumulative mart, so no
    range join is needed and the raw table is scanned as often as for a
    single date.
    """
    clean = marts.clean_customers(raw)
    daily = marts.daily_signups(clean)
    cumulative = marts.daily_cumulative(daily)
    fixed = side_by_side(
        [
            raw_profile(raw),
            clean_profile(clean),
            cumulative.agg(
                F.coalesce(F.max("cumulative_customers"), F.lit(0)).cast("bigint").alias("mart_latest_cumulative"),
                F.min("signup_date").alias("_first_day"),
                F.max("signup_date").alias("_last_day"),
            ),
        ]
    )
    dates = fixed.select(
        "*", F.explode(F.sequence(date_literal(first_date), date_literal(last_date))).alias("run_date")
    ).withColumn("_cut", F.date_sub(F.col("run_date"), SUM_WINDOW_DAYS + 1))
    running = cumulative.select(F.col("signup_date").alias("_cut"), F.col("cumulative_customers").alias("_before"))
    looked_up = dates.join(running, "_cut", "left")
    before = (
        F.when(F.col("_first_day").isNull() | (F.col("_cut") < F.col("_first_day")), F.lit(0))
        .when(F.col("_cut") > F.col("_last_day"), F.col("mart_latest_cumulative"))
        .otherwise(F.col("_before"))
    )
    snap = (
        looked_up.withColumn("mart_daily_signups_sum_90d", (F.col("mart_latest_cumulative") - before).cast("bigint"))
        .withColumn("feed_name", F.lit(feed_name))
        .withColumn("customer_id_empty_count", (F.col("_raw_blank_ids") + F.col("_clean_blank_ids")).cast("bigint"))
    )
    return with_health_flags(snap)


# Named queries -------------------------------------------------------------------


def quality_snapshot_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of the customer feed on the day of its latest load."""
    raw = tables.raw_customers(spark, data_dir)
    return snapshot_from_raw(raw, defaults.DEFAULT_FEED, defaults.latest_load_date(raw))


def backfill_quality_snapshots_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots for the thirty days ending on the latest load date."""
    raw = tables.raw_customers(spark, data_dir)
    last = defaults.latest_load_date(raw)
    first = last - _dt.timedelta(days=defaults.BACKFILL_DAYS - 1)
    return backfill_snapshots(raw, defaults.DEFAULT_FEED, first, last)


# Jobs that write --------------------------------------------------------------------

HISTORY_TABLE = "customer_data_quality_daily"


def record_snapshots(store, snapshots: DataFrame, name: str = HISTORY_TABLE) -> DataFrame:
    """Upsert snapshot rows into the dated quality history by feed and date;
    other dates and feeds are left untouched."""
    return store.upsert_history(name, snapshots, schemas.SNAPSHOT_KEYS, schemas.QUALITY_DAILY)
