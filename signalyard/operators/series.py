"""Time-series operators over DATE-grained tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, bucket: Column, name: str, count_name: str) -> DataFrame:
    """Rows per bucket value, with NULL buckets dropped."""
    return (
        df.select(bucket.alias(name))
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Every calendar date from the minimum to the maximum of ``date_col``.

    An empty input (NULL bounds) yields no rows.  The bounds come from one
    global aggregate, so the spine is as long as the date range, never as
    large as the input.
    """
    bounds = df.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return bounds.select(F.explode(F.sequence("_lo", "_hi")).alias(date_col))


def fill_date_gaps(df: DataFrame, date_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Add the missing dates between the first and last date, values 0."""
    spine = date_spine(df, date_col)
    filled = spine.join(df, date_col, "left")
    return filled.select(
        date_col, *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in value_cols]
    )


def running_total(df: DataFrame, order_col: str, value_col: str, name: str) -> DataFrame:
    """Cumulative sum in ``order_col`` order (order values are unique).

    The window has no partition, so it runs in one task; callers apply it to
    series with one row per day or month, whose size is bounded by the
    calendar, not by the data.
    """
    w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value_col).over(w).cast("bigint"))


def period_growth(df: DataFrame, order_col: str, value_col: str, prev_name: str, rate_name: str) -> DataFrame:
    """Previous row's value and ``(value - prev) / prev``, NULL when prev is NULL or 0."""
    w = Window.orderBy(order_col)
    prev = F.lag(value_col).over(w)
    return df.withColumn(prev_name, prev).withColumn(
        rate_name, F.try_divide((F.col(value_col) - F.col(prev_name)).cast("double"), F.col(prev_name).cast("double"))
    )


def day_number(date_col: str) -> Column:
    """Days since 1970-01-01, for range frames measured in calendar days."""
    return F.unix_date(F.col(date_col))


def runs_of_consecutive_dates(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Label maximal runs of consecutive calendar dates per key.

    Adds ``_run``: the date minus its rank within the key, constant along a
    run of consecutive dates (the gaps-and-islands technique).
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    return df.withColumn("_run", F.date_sub(F.col(date_col), F.row_number().over(w).cast("int")))
