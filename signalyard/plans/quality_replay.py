"""The quality history as the daily job would have recorded it.

A snapshot covers the rows loaded by its date.  Instead of taking one per date, each
customer's rows are reduced to one per load date, and every one of these is turned
into what it adds to or takes from the metrics on that date.  Running totals of
the daily sums are then all snapshots at once, from a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.functions import is_blank, local_date, parse_utc_time
from signalyard.plans import defaults
from signalyard.plans.marts import TOKYO
from signalyard.plans.quality import SUM_WINDOW_DAYS, with_health_flags
from signalyard.sources import tables


def history_as_loaded(raw: DataFrame, feed_name: str, tz: str = TOKYO) -> DataFrame:
    """One snapshot per local date from the first to the last ``loaded_at``; no rows for
    an empty table."""
    time = parse_utc_time("created_at")
    is_record = F.coalesce(F.col("created_at") != "created_at", F.lit(False))
    loaded = raw.select("customer_id", local_date("loaded_at", tz).alias("run_date"), time.alias("_t"), is_record.alias("_record"))
    # At most one row per customer and load date from here on.
    daily = loaded.groupBy("customer_id", "run_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("_t").isNull()).alias("_invalid"),
        F.count_if("_record").alias("_records"),
        F.max("_t").alias("_t"),
    )
    before = Window.partitionBy("customer_id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    known = daily.withColumns(
        {
            "_rows_before": F.coalesce(F.sum("_rows").over(before), F.lit(0)),
            "_records_before": F.coalesce(F.sum("_records").over(before), F.lit(0)),
            "_t_before": F.max("_t").over(before),
            "_blank": is_blank("customer_id"),
        }
    ).withColumns({"_t_now": F.greatest("_t_before", "_t"), "_records_now": F.col("_records_before") + F.col("_records")})

    def one_if(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("bigint")

    now, was = F.col("_t_now"), F.col("_t_before")
    new_customer = one_if((F.col("_records_before") == 0) & (F.col("_records") > 0))
    repeats = F.when(F.col("_blank"), F.lit(0)).otherwise(F.col("_rows") - one_if(F.col("_rows_before") == 0))
    repeated_now = ~F.col("_blank") & (F.col("_rows_before") < 2) & (F.col("_rows_before") + F.col("_rows") >= 2)
    # A sign-up counts until it is this many days old, or until its customer moves on.
    moved = ~now.eqNullSafe(was)

    def expiry(t: Column) -> Column:
        return F.date_add(local_date(t, tz), SUM_WINDOW_DAYS + 1)

    gained = one_if(moved & (F.col("run_date") < expiry(now)))
    lost = one_if(moved & (F.col("run_date") < expiry(was)))
    changes = {
        "raw_row_count": F.col("_rows"),
        "clean_row_count": new_customer,
        "raw_created_at_invalid_count": F.col("_invalid"),
        "clean_created_at_null_count": one_if((F.col("_records_now") > 0) & now.isNull())
        - one_if((F.col("_records_before") > 0) & was.isNull()),
        "customer_id_empty_count": F.when(F.col("_blank"), F.col("_rows") + new_customer).otherwise(0),
        "raw_duplicate_customer_id_keys": one_if(repeated_now),
        "raw_duplicate_customer_id_rows": repeats,
        "mart_daily_signups_sum_90d": gained - lost,
        "mart_latest_cumulative": one_if(now.isNotNull()) - one_if(was.isNotNull()),
        "_named_rows": F.when(F.col("_blank"), F.lit(0)).otherwise(F.col("_rows")),
    }
    counts = tuple(changes)

    def event(date: Column, values: dict[str, Column]) -> Column:
        return F.struct(
            date.alias("run_date"), *[values.get(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
        )

    events = F.array(
        event(F.col("run_date"), changes),
        event(F.when(gained > 0, expiry(now)), {"mart_daily_signups_sum_90d": -gained}),
        event(F.when(lost > 0, expiry(was)), {"mart_daily_signups_sum_90d": lost}),
    )
    totals = (
        known.select(F.inline(events)).where(F.col("run_date").isNotNull())
        .groupBy("run_date").agg(*[F.sum(c).alias(c) for c in counts])
    )
    # One row per date at most, so windows over all of them are small.
    by_date = Window.orderBy("run_date")
    last_load = F.max(F.when(F.col("raw_row_count") > 0, F.col("run_date"))).over(Window.partitionBy())
    until = F.coalesce(F.date_sub(F.lead("run_date").over(by_date), 1), F.col("run_date"))
    running = totals.select(
        F.col("run_date").alias("_from"), F.least(until, last_load).alias("_until"), *[F.sum(c).over(by_date).alias(c) for c in counts]
    ).where("_from <= _until")
    snapshots = running.select(
        F.lit(feed_name).alias("feed_name"), F.explode(F.sequence("_from", "_until")).alias("run_date"), *counts
    )
    # As in a single snapshot, there is no count of repeats before the first id.
    return with_health_flags(
        snapshots.withColumn(
            "raw_duplicate_customer_id_rows",
            F.when(F.col("_named_rows") > 0, F.col("raw_duplicate_customer_id_rows")),
        )
    )


def record_history_as_loaded(store, raw: DataFrame, feed_name: str, name: str = "quality_daily") -> DataFrame:
    """Merge the rebuilt snapshots into the stored history, other feeds untouched."""
    return store.upsert_history(name, history_as_loaded(raw, feed_name), schemas.SNAPSHOT_KEYS, schemas.QUALITY_DAILY)


def quality_history_as_loaded_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_as_loaded(tables.raw_customers(spark, data_dir), defaults.DEFAULT_FEED)
