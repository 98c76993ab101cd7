"""Incremental maintenance of the clean layer.

The stored clean row of a customer competes with its newly loaded records
under the clean ordering (latest time, NULL times last, then smallest email,
NULL first).  The stored row is
the winner among older records, so the result equals a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.functions import timestamp_literal
from signalyard.operators.cleaning import customer_order, latest_per_key, normalized_records
from signalyard.plans import defaults, marts
from signalyard.sources import tables
from signalyard.sources.storage import TableStore

WATERMARK = "clean_watermark"
CLEAN = "incremental_customers"


def merge_increment(state: DataFrame, new_raw: DataFrame) -> DataFrame:
    """The clean table after merging ``new_raw`` into ``state``.  Idempotent:
    merging the same rows again changes nothing.

    ``state`` has one row per customer, so the rows of untouched customers stay as
    they are, and one shuffle does for all.  Rows are sorted by a hash of the id first,
    as numbers compare faster than texts."""
    records = normalized_records(new_raw)
    return latest_per_key(state.unionByName(records), [F.xxhash64("customer_id"), "customer_id"], customer_order())


def run_incremental_clean(store: TableStore, raw: DataFrame, clean_name: str = CLEAN) -> int | None:
    """Merge the rows loaded since the stored watermark into the stored clean
    table, of which only the buckets of their customers are read and written, then
    record the highest ``loaded_at`` processed.  Returns the new watermark (epoch
    microseconds).

    Rows loaded exactly at the watermark are merged again, since more of them may
    have arrived after the last run.

    A stop between the two writes is harmless: the next run merges the same
    rows again, which changes nothing.
    """
    spark = store.spark
    mark = None
    if store.exists(WATERMARK):
        mark = store.read(WATERMARK).first()[0]
    new_raw = raw if mark is None else raw.where(F.col("loaded_at") >= timestamp_literal(int(mark)))
    new_raw = new_raw.checkpoint(eager=True)
    highest = new_raw.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    if highest is None:
        return mark
    store.update_keyed(clean_name, new_raw, lambda state: merge_increment(state, new_raw), schemas.CLEAN_CUSTOMERS)
    store.replace(WATERMARK, spark.createDataFrame([(int(highest),)], "loaded_at_micros bigint"))
    return highest


def stored_clean(store: TableStore, clean_name: str = CLEAN) -> DataFrame:
    return store.read_keyed(clean_name, schemas.CLEAN_CUSTOMERS)


def incremental_clean_merge_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """State: clean over rows loaded before the last ninety days of loads;
    batch: the rows loaded since."""
    raw = tables.raw_customers(spark, data_dir)
    cutoff = timestamp_literal(defaults.recent_load_cutoff(raw))
    state = marts.clean_customers(raw.where(F.col("loaded_at") < cutoff))
    return merge_increment(state, raw.where(F.col("loaded_at") >= cutoff))
