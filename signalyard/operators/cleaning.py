"""Cleaning operators: header removal, normalisation and latest-row-per-key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions import normalize_email, parse_utc_time


def drop_header_rows(df: DataFrame, column: str = "created_at") -> DataFrame:
    """Drop rows whose ``column`` equals its own name.

    The comparison is ``!=``, so rows with a NULL value are dropped as well;
    loaded CSV header lines arrive as data and carry the column names.
    """
    return df.where(F.col(column) != F.lit(column))


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    Written as ``row_number() == 1`` so that Catalyst inserts a partial
    window group limit before the shuffle: every map task forwards at most one
    row per key, which also defuses a hot key holding a large share of rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


# Latest time first (NULL times last), then the smallest normalised email,
# NULL first.  Rows still tied are identical, so the result is deterministic.
def customer_order() -> tuple[Column, Column]:
    return (F.col("created_at").desc_nulls_last(), F.col("email").asc_nulls_first())


def normalized_records(raw: DataFrame, *more: str) -> DataFrame:
    """Raw rows without header lines, with normalised email and parsed time, and ``more``
    columns as they are."""
    return drop_header_rows(raw, "created_at").select(
        "customer_id",
        normalize_email("email").alias("email"),
        parse_utc_time("created_at").alias("created_at"),
        *more,
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """One row per customer id, taken exactly as given, with its latest record.

    Ids are neither trimmed nor filtered: all NULL ids form one customer and
    ``"1"`` and ``" 1"`` are two.
    """
    return latest_per_key(normalized_records(raw), ["customer_id"], customer_order())
