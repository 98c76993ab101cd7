"""Streaming jobs.  Every ``stream_*`` function runs until the files present
in the source folder are processed (``availableNow``) and can be started
again with the same checkpoint to pick up files that arrived since.

A batch that Spark repeats after a stop is not written to a table that has it
already, and nothing that a reader may be using is ever changed."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard import schemas
from signalyard.functions import is_blank, is_valid_time, local_date
from signalyard.functions.times import utc_date
from signalyard.operators import scoring
from signalyard.operators.merge import replace_rows
from signalyard.plans import ingest, marts
from signalyard.plans.incremental import merge_increment
from signalyard.sources.storage import TableStore

RAW = "raw_customers"
QUARANTINE = "quarantine_lines"
CLEAN = "streamed_customers"
DAILY = "streamed_daily_signups"
PROFILE = "raw_profile"
HISTORY = "quality_daily"
ALERTS = "quality_alerts"

PROFILE_COLUMNS = tuple(schemas.RAW_PROFILE.names)


def arrivals(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files landing in ``folder``, oldest first, as a stream."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_batches(
    stream: DataFrame, handle: Callable[[DataFrame, str], None], checkpoint: str, output_mode: str = "append"
) -> None:
    """Process everything available now, one ``handle`` call per micro-batch with a name
    that no batch of another checkpoint has."""
    stream_name = hashlib.md5(checkpoint.encode()).hexdigest()[:12]
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch, number: handle(batch, f"{stream_name}-{number}"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Landing ---------------------------------------------------------------------------


def stream_ingest_landing(
    spark: SparkSession, lines_folder: str, store: TableStore, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Parse arriving CSV lines; append records to the raw table and
    malformed lines to the quarantine."""

    def handle(lines: DataFrame, batch: str) -> None:
        store.append(RAW, ingest.landing_records(lines), schemas.LANDED_ROWS, batch)
        store.append(QUARANTINE, ingest.malformed_lines(lines), schemas.QUARANTINED_LINES, batch)

    run_batches(arrivals(spark, lines_folder, schemas.LANDING_LINES, files_per_batch), handle, checkpoint)


def ingested_rows(store: TableStore) -> DataFrame:
    return store.read_appended(RAW, schemas.LANDED_ROWS)


def quarantined_lines(store: TableStore) -> DataFrame:
    return store.read_appended(QUARANTINE, schemas.QUARANTINED_LINES)


# Clean layer and daily signups ----------------------------------------------------


def stream_clean_customers(
    spark: SparkSession, raw_folder: str, store: TableStore, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Merge each batch of raw rows into the clean table, of which only the buckets of
    the batch's customers are read and written."""

    def handle(rows: DataFrame, batch: str) -> None:
        store.update_keyed(CLEAN, rows, lambda state: merge_increment(state, rows), schemas.CLEAN_CUSTOMERS, batch=batch)

    run_batches(arrivals(spark, raw_folder, schemas.RAW_CUSTOMERS, files_per_batch), handle, checkpoint)


def streamed_clean(store: TableStore) -> DataFrame:
    return store.read_keyed(CLEAN, schemas.CLEAN_CUSTOMERS)


def stream_daily_signups(
    spark: SparkSession,
    raw_folder: str,
    store: TableStore,
    checkpoint: str,
    files_per_batch: int = 1,
    tz: str = marts.TOKYO,
) -> None:
    """Keep daily signup counts current, along with the clean table.  Each batch moves the
    customers it touches from the day of their previous clean record to the day of
    their new one, and days that fall to zero disappear."""

    def per_day(customers: DataFrame, sign: int) -> DataFrame:
        dated = customers.where(F.col("created_at").isNotNull())
        return dated.groupBy(local_date("created_at", tz).alias("signup_date")).agg((F.count(F.lit(1)) * sign).alias("_delta"))

    def handle(rows: DataFrame, batch: str) -> None:
        store.update_keyed(CLEAN, rows, lambda state: merge_increment(state, rows), schemas.CLEAN_CUSTOMERS, batch=batch)
        if store.has_batch(DAILY, batch):
            return
        # The clean table keeps its versions, so the change can be counted after a stop as well,
        # and from the stored times alone.
        before, after = store.keyed_change(CLEAN, schemas.CLEAN_CUSTOMERS, batch)
        delta = per_day(after, 1).unionByName(per_day(before, -1)).groupBy("signup_date").agg(F.sum("_delta").alias("_delta"))
        count = F.coalesce("new_customers", F.lit(0)) + F.coalesce("_delta", F.lit(0))
        daily = store.read(DAILY, schemas.DAILY_SIGNUPS).join(delta, "signup_date", "full_outer")
        store.replace(DAILY, daily.select("signup_date", count.cast("bigint").alias("new_customers")).where("new_customers <> 0"), batch)

    run_batches(arrivals(spark, raw_folder, schemas.RAW_CUSTOMERS, files_per_batch), handle, checkpoint)


def streamed_daily(store: TableStore) -> DataFrame:
    return store.read(DAILY, schemas.DAILY_SIGNUPS)


# Raw profile ----------------------------------------------------------------------


def stream_raw_profile(
    spark: SparkSession, raw_folder: str, store: TableStore, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Running counters per UTC load date, kept by Spark's streaming
    aggregation state; each batch's updated dates are upserted."""
    raw = arrivals(spark, raw_folder, schemas.RAW_CUSTOMERS, files_per_batch)
    header = (F.col("customer_id") == "customer_id") & (F.col("email") == "email") & (F.col("created_at") == "created_at")
    counters = raw.groupBy(utc_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(header, F.lit(False))).alias("header_rows"),
        F.count_if(is_blank("customer_id")).alias("blank_id_rows"),
        F.count_if(~is_valid_time("created_at")).alias("invalid_time_rows"),
    )

    def handle(counts: DataFrame, batch: str) -> None:
        previous = store.read(PROFILE, schemas.RAW_PROFILE)
        store.replace(PROFILE, replace_rows(previous, counts.select(*PROFILE_COLUMNS), ["load_date"]), batch)

    run_batches(counters, handle, checkpoint, output_mode="update")


def streamed_profile(store: TableStore) -> DataFrame:
    return store.read(PROFILE, schemas.RAW_PROFILE)


# Alert scoring --------------------------------------------------------------------


def stream_alert_scoring(
    spark: SparkSession,
    snapshots_folder: str,
    thresholds: DataFrame,
    store: TableStore,
    checkpoint: str,
    now,
    files_per_batch: int = 1,
) -> None:
    """Score the current rule as snapshots arrive, late ones included.

    A snapshot dated D changes the scores of D to D + 3 of its feed; those
    are rescored from the history slice D - 3 .. D + 3 and upserted.
    """

    def handle(snapshots: DataFrame, batch: str) -> None:
        store.upsert_history(HISTORY, snapshots, schemas.SNAPSHOT_KEYS, schemas.QUALITY_DAILY)
        arrived = snapshots.select("feed_name", "run_date")

        def around(first: int, last: int) -> DataFrame:
            days = F.sequence(F.date_add("run_date", first), F.date_add("run_date", last))
            return arrived.select("feed_name", F.explode(days).alias("run_date")).distinct()

        # As many as the calendar has between the arrived dates.
        months = [r[0] for r in around(-3, 3).select(F.date_format("run_date", "yyyy-MM")).distinct().collect()]
        history = store.read_history(HISTORY, schemas.QUALITY_DAILY, months)
        window = history.join(around(-3, 3), ["feed_name", "run_date"], "left_semi")
        rescored = scoring.score_current(window, thresholds, now).join(around(0, 3), ["feed_name", "run_date"], "left_semi")
        store.upsert_history(ALERTS, rescored, schemas.ALERT_KEYS, schemas.QUALITY_ALERTS)

    run_batches(arrivals(spark, snapshots_folder, schemas.QUALITY_DAILY, files_per_batch), handle, checkpoint)


def streamed_alerts(store: TableStore) -> DataFrame:
    return store.read_history(ALERTS, schemas.QUALITY_ALERTS)
