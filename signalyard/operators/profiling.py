"""Profiling aggregates: one-pass counts and duplicate-key profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def profile_counts(df: DataFrame, checks: Mapping[str, Column], row_count: str | None = None) -> DataFrame:
    """One row: the row count (optional) and the number of rows passing each
    check, all from a single aggregate so the input is scanned once."""
    aggs = []
    if row_count is not None:
        aggs.append(F.count(F.lit(1)).alias(row_count))
    aggs += [F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in checks.items()]
    return df.agg(*aggs)


def duplicate_profile(df: DataFrame, key: str, keys_name: str, rows_name: str) -> DataFrame:
    """Number of keys occurring more than once, and the surplus rows beyond the
    first of every key: 0 when none repeats, NULL when there are no rows.

    Counting per key is a hash aggregate with map-side partial counts, so a
    hot key costs one partial row per task before the shuffle.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.count_if(F.col("_n") > 1).alias(keys_name),
        F.sum(F.col("_n") - 1).cast("bigint").alias(rows_name),
    )


def side_by_side(frames: Sequence[DataFrame]) -> DataFrame:
    """Put several one-row frames with distinct columns into one row.

    Stacks them and folds with a single global aggregate, instead of a
    cartesian product.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    columns = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def value_reached_by(rows: DataFrame, key: str, value: str, percent: int) -> DataFrame:
    """``key`` and ``value``: per key, the largest value that more than ``percent``
    per cent of its rows are equal to or above.  Exact; values must not be negative,
    and rows with a NULL one are left out.

    Rows are counted per value, then per range of values.  Only the range in which
    the answer lies is put in order, so no task sorts all values of a key.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.withColumn("_range", F.floor(F.log2(F.col(value) + 1) * 1024))
    downwards = Window.partitionBy(key).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    enough = F.col("_total") * percent
    ranges = (
        counts.groupBy(key, "_range")
        .agg(F.sum("_rows").alias("_inside"))
        .withColumns(
            {"_above": F.coalesce(F.sum("_inside").over(downwards), F.lit(0)), "_total": F.sum("_inside").over(Window.partitionBy(key))}
        )
        .where((F.col("_above") * 100 <= enough) & ((F.col("_above") + F.col("_inside")) * 100 > enough))
    )
    reached = F.col("_above") + F.sum("_rows").over(Window.partitionBy(key).orderBy(F.desc(value)))
    return (
        counts.join(ranges, [key, "_range"])
        .withColumn("_reached", reached)
        .where(F.col("_reached") * 100 > enough)
        .groupBy(key)
        .agg(F.max(value).alias(value))
    )
