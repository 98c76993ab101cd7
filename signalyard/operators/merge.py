"""Keyed merges with MERGE semantics, expressed as joins.

A matched target row is updated from the source, unmatched source rows are
inserted, and nothing is deleted.  NULL keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    ``update_columns`` (default: every non-key source column) are copied from
    the source on a match, NULL included; other target columns keep their
    stored values.  Inserted rows carry NULL in columns the source lacks.
    The result has the target's columns in the target's order.  Source keys
    must be unique, as in SQL MERGE.
    """
    keys = list(keys)
    if update_columns is None:
        update_columns = [c for c in source.columns if c not in keys]
    update_columns = list(update_columns)
    columns = target.columns

    src = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in update_columns], F.lit(True).alias("_matched"))
    joined = target.join(src, keys, "left")
    updated = joined.select(
        *[
            (
                F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
                if c in update_columns
                else F.col(c)
            )
            for c in columns
        ]
    )
    inserted = source.join(target.select(*keys), keys, "left_anti")
    inserted = inserted.select(
        *[
            (F.col(c) if c in source.columns else F.lit(None).cast(target.schema[c].dataType)).alias(c)
            for c in columns
        ]
    )
    return updated.unionByName(inserted)


def replace_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose keys appear in ``source`` and add the rest.

    Equal to :func:`merge_rows` with every column updated when target keys
    are unique; one anti join instead of two joins.
    """
    keys = list(keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))
