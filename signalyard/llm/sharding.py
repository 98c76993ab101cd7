"""Shards of near-equal size that keep equal texts together.

Texts are laid out in the order of their hash and cut into contiguous shards.
The hash order is summed in a fixed number of slices, so the cuts are searched
over a short list whatever the corpus holds; all copies of a text fall into one
slice.  The smallest capacity that still fits is found by binary search with a
greedy check, and the cuts are placed as evenly as that capacity allows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.prefix_sums import with_running_sum
from signalyard.sources.storage import checkpoint_root
from signalyard.sources.tables import table_path

SHARDS = 24
# Slices of the hash order; the list of their sizes is read by the driver.
SLICE_BITS = 16
# Rows numbered together by one task.
NUMBERED_ROWS = 100_000


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity with which ``sizes`` fit into ``shards`` contiguous runs."""
    ends = [0, *accumulate(sizes)]
    low, high = max([0, *sizes, -(-ends[-1] // shards)]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _furthest_starts(ends, shards, middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def _furthest_starts(ends: Sequence[int], shards: int, capacity: int) -> list[int]:
    """Greedy filling: where each next shard starts at the latest."""
    starts = [0]
    for _ in range(shards):
        starts.append(bisect_right(ends, ends[starts[-1]] + capacity) - 1)
    return starts


def shard_starts(sizes: Sequence[int], shards: int) -> list[int]:
    """First position of the second to the last shard, with the smallest
    capacity; each cut is the nearest to an even share that it allows."""
    ends = [0, *accumulate(sizes)]
    capacity = smallest_capacity(sizes, shards)
    earliest = [len(sizes)]
    for _ in range(shards):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    earliest.reverse()
    starts = [0]
    for k in range(1, shards):
        begin = ends[starts[-1]]
        share = begin + (ends[-1] - begin) / (shards - k + 1)
        cut = bisect_left(ends, share)
        if cut > starts[-1] and (cut == len(ends) or share - ends[cut - 1] < ends[cut] - share):
            cut -= 1
        latest = bisect_right(ends, begin + capacity) - 1
        starts.append(min(max(cut, earliest[k], starts[-1]), latest))
    return starts[1:]


def shard_documents(docs: DataFrame, shards: int, size: Column, carry: Sequence[str | Column] = ("doc_id",)) -> DataFrame:
    """One row per row of ``docs`` with the columns ``carry`` and its ``size``,
    ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    ``size`` is a whole number per row; NULL counts as 0.  Rows with equal
    ``text`` share a shard; a NULL text counts as an empty one.  Repeated rows
    keep a slot each.  ``carry`` may hold expressions, so that a text need not
    travel where only something derived from it is wanted.
    """
    in_slice = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 64 - SLICE_BITS)
    rows = docs.select(
        *carry, F.coalesce(size, F.lit(0)).cast("long").alias("size"), in_slice.cast("int").alias("_slice")
    ).checkpoint()
    totals = rows.groupBy("_slice").agg(F.sum("size"), F.count(F.lit(1))).collect()
    sizes = [0] * (1 << SLICE_BITS)
    for slice_, total, _ in totals:
        sizes[slice_] = total
    starts = shard_starts(sizes, shards)
    shard = sum(((F.col("_slice") >= start).cast("int") for start in starts), F.lit(0))
    parts = max(1, sum(n for *_, n in totals) // (shards * NUMBERED_ROWS))
    row = F.monotonically_increasing_id()
    numbered = rows.select("*", shard.alias("shard"), row.alias("_row")).withColumn("_part", F.pmod("_row", F.lit(parts)))
    return (
        with_running_sum(numbered, "shard", "_part", "_row", F.lit(1), "slot")
        .withColumn("slot", F.col("slot") - 1)
        .drop("_slice", "_row", "_part")
    )


def shard_documents_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal UTF-8 size, with eight bytes of
    framing for each record."""
    checkpoint_root(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    placed = shard_documents(
        docs, SHARDS, F.octet_length(text) + 8, ["doc_id", F.crc32(text.cast("binary")).alias("text_crc32")]
    )
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
