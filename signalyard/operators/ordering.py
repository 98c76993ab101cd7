"""Previous and next rows within a key, without one task per key.

A window partitioned only by a customer id sends every row of a hot key
(a test account can hold a tenth of all rows) to a single task.  Here the
rows of a key are split into calendar buckets: neighbours inside a bucket
come from a window over ``(key, bucket)``, and the neighbour across a bucket
edge comes from a small per-bucket summary whose size is bounded by the
number of calendar days, not by the number of rows.

The key is carried as a non-NULL surrogate (``"v" || key``, or ``"n"`` for
NULL) so that NULL keys form one group under plain equi-joins, and the rows
keep one hash partitioning on ``(surrogate, bucket)`` through the windows,
the per-bucket aggregate and the join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def surrogate_key(key: str) -> Column:
    """Injective, never-NULL stand-in for a nullable text key."""
    return F.coalesce(F.concat(F.lit("v"), F.col(key)), F.lit("n"))


def key_of(surrogate: str) -> Column:
    """The key that a surrogate stands for."""
    return F.when(F.col(surrogate) != "n", F.substring(surrogate, 2, 2**31 - 1))


def bucketed(df: DataFrame, key: str, bucket: Column) -> DataFrame:
    """Add ``_k`` (surrogate key) and ``_bucket`` and hash-partition on both."""
    return df.withColumn("_k", surrogate_key(key)).withColumn("_bucket", bucket).repartition("_k", "_bucket")


def with_neighbours(rows: DataFrame, order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>``/``next_<c>`` for each ``carry`` column and the flags
    ``has_prev``/``has_next``, following ``order`` (ascending, NULL first)
    within ``_k``.  ``rows`` comes from :func:`bucketed`; order values must
    make the rows of a key distinct."""
    order, carry = list(order), list(carry)
    columns = rows.columns
    # The windows and the summary read the same shuffled rows.
    rows = rows.repartition("_k", "_bucket")
    inner = Window.partitionBy("_k", "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    out = rows.withColumn("_first_in_bucket", F.lag(F.lit(1)).over(inner).isNull()).withColumn(
        "_last_in_bucket", F.lead(F.lit(1)).over(inner).isNull()
    )
    for c in carry:
        out = out.withColumn(f"_lag_{c}", F.lag(c).over(inner)).withColumn(f"_lead_{c}", F.lead(c).over(inner))

    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"v_{c}") for c in carry])
    summary = rows.groupBy("_k", "_bucket").agg(F.min(packed).alias("_head"), F.max(packed).alias("_tail"))
    across = Window.partitionBy("_k").orderBy("_bucket")
    summary = summary.select(
        "_k",
        "_bucket",
        F.lag("_tail").over(across).alias("_prev_tail"),
        F.lead("_head").over(across).alias("_next_head"),
    )
    out = out.join(summary, ["_k", "_bucket"])
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_first_in_bucket"), F.col("_prev_tail").getField(f"v_{c}")).otherwise(F.col(f"_lag_{c}")),
        ).withColumn(
            f"next_{c}",
            F.when(F.col("_last_in_bucket"), F.col("_next_head").getField(f"v_{c}")).otherwise(F.col(f"_lead_{c}")),
        )
    out = out.withColumn("has_prev", ~F.col("_first_in_bucket") | F.col("_prev_tail").isNotNull()).withColumn(
        "has_next", ~F.col("_last_in_bucket") | F.col("_next_head").isNotNull()
    )
    return out.select(*columns, *[f"prev_{c}" for c in carry], *[f"next_{c}" for c in carry], "has_prev", "has_next")
