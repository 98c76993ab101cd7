"""How many customers are active, and how long they stay.

Distinct customers of any date range come from stored sketches.  Days are summed up in
aligned blocks of 1, 2, 4, ... days, so a range is the union of a few blocks, and the
raw rows are read once, however many ranges are asked for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.functions import is_blank, local_date, local_month, parse_utc_time
from signalyard.plans.marts import TOKYO
from signalyard.sources import tables
from signalyard.sources.storage import TableStore, checkpoint_root

# 2 ** 14 registers: a relative standard error of about 0.8 per cent.
SKETCH_BITS = 14
# Blocks of up to 2 ** 14 days, 45 years.
LEVELS = 15
ROLLING_DAYS = (7, 30, 365)


def _records(raw: DataFrame) -> DataFrame:
    """Rows with a valid time and an id, with the time as ``_t``."""
    timed = raw.where(~is_blank("customer_id")).select("customer_id", parse_utc_time("created_at").alias("_t"))
    return timed.where(F.col("_t").isNotNull())


def activity_summaries(raw: DataFrame, tz: str = TOKYO) -> DataFrame:
    """``level``, ``block`` and the ``sketch`` of the customers with records on the days
    ``block * 2**level`` to ``(block + 1) * 2**level - 1``, counted from 1970.

    There are twice as many rows as days with records, of at most 16 KB each.
    """
    days = _records(raw).groupBy(F.unix_date(local_date("_t", tz)).alias("_day")).agg(
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("_one")
    )
    blocks = F.array(*[F.struct(F.lit(k).alias("level"), F.floor(F.col("_day") / (1 << k)).cast("int").alias("block")) for k in range(LEVELS)])
    return days.select("_one", F.inline(blocks)).groupBy("level", "block").agg(F.hll_union_agg("_one").alias("sketch"))


def distinct_customers(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (``first_day``, ``last_day`` and other columns, all together unique) with
    ``customers``, the estimated number of distinct customers; ranges without records
    are left out."""
    begin, end = F.unix_date("first_day"), F.unix_date("last_day")
    needed = []
    for k in range(LEVELS):
        # The first and the last whole block of a level, unless a larger block holds them.
        first = F.ceil(begin / (1 << k)).cast("int")
        last = (F.floor((end + 1) / (1 << k)) - 1).cast("int")
        needed.append(F.when((first <= last) & (F.pmod(first, F.lit(2)) == 1), F.struct(F.lit(k).alias("level"), first.alias("block"))))
        needed.append(F.when((first <= last) & (F.pmod(last, F.lit(2)) == 0), F.struct(F.lit(k).alias("level"), last.alias("block"))))
    parts = ranges.select("*", F.inline(F.array_compact(F.array(*needed))))
    united = parts.join(summaries, ["level", "block"]).groupBy(*ranges.columns)
    return united.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("customers"))


def rolling_customers(summaries: DataFrame, lengths=ROLLING_DAYS) -> DataFrame:
    """``day`` and ``customers_<n>d`` for every day with records: distinct customers of
    the last ``n`` days, the day itself included."""
    days = summaries.where("level = 0").select(F.date_from_unix_date("block").alias("last_day"))
    length = F.explode(F.array(*[F.lit(n) for n in lengths])).alias("length")
    ranges = days.select("last_day", length).withColumn("first_day", F.date_sub("last_day", F.col("length") - 1))
    found = distinct_customers(summaries, ranges)
    columns = [F.max(F.when(F.col("length") == n, F.col("customers"))).alias(f"customers_{n}d") for n in lengths]
    return found.groupBy(F.col("last_day").alias("day")).agg(*columns)


def cohorts_monthly(raw: DataFrame, tz: str = TOKYO) -> DataFrame:
    """Per month of customers' first records and each month in which any of them has
    records: ``cohort_size``, ``active_customers`` and ``retention``."""
    # A customer has at most one entry per calendar month.
    months = _records(raw).groupBy("customer_id").agg(F.collect_set(local_month("_t", tz)).alias("_months"))
    active = (
        months.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("active_month"))
        .groupBy("cohort_month", "active_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    own = F.when(F.col("cohort_month") == F.col("active_month"), F.col("active_customers"))
    size = F.max(own).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "active_month", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    )


def store_summaries(store: TableStore, raw: DataFrame, name: str = "customer_activity") -> DataFrame:
    """Write the summaries as the table's next version and read them back."""
    store.replace(name, activity_summaries(raw))
    return store.read(name)


def approx_active_customers_rolling_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, f"{checkpoint_root(spark)}/activity-{uuid.uuid4()}")
    return rolling_customers(store_summaries(store, tables.raw_customers(spark, data_dir)))


def customer_cohorts_monthly_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts_monthly(tables.raw_customers(spark, data_dir))
