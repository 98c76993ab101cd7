"""Running sums inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_sum(rows: DataFrame, group: str, part: str, order: str, value: Column, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` up to and including the row, in
    the order of ``part`` and then ``order`` within ``group``.

    A group is summed part by part, so that no task needs to hold all its rows.
    Rows that are equal in ``part`` and ``order`` share the sum that includes all
    of them.  ``group`` and ``part`` must not be NULL.
    """
    # Without this, rows that are already dealt by group alone would stay so.
    rows = rows.repartition(group, part)
    parts = rows.groupBy(group, part).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col(group).alias("_of_group"), F.col(part).alias("_of_part"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")
    ).checkpoint()
    inside = F.sum(value).over(Window.partitionBy(group, part).orderBy(order))
    return (
        rows.join(offsets, (rows[group] == offsets["_of_group"]) & (rows[part] == offsets["_of_part"]))
        .withColumn(name, F.col("_offset") + inside)
        .drop("_of_group", "_of_part", "_offset")
    )
