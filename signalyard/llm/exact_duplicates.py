"""Exact copies found through an index of live digests.

Every task keeps the digests of the texts it has met in an index: a cuckoo
filter of 16-bit marks in front of buckets that hold the whole digests.  A text
whose mark is missing is new without a look into the buckets; one that hits is
compared with the bucket's digests, so a shared mark never makes two texts equal.
When the index is full, its oldest digests are handed on and deleted, for which a
cuckoo filter, unlike a Bloom filter, leaves room again.  Memory therefore stays
bounded, and a text copied a million times leaves each task as a few rows.

The same index then merges what the tasks handed on, one bounded range of
digests at a time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.sources.storage import checkpoint_root
from signalyard.sources.tables import table_path

# Texts that a task's index holds at most, and rows merged together.
LIVE_DIGESTS = 50_000
MERGED_ROWS = 50_000
_SLOTS = 4
_MOST_MOVES = 200


class LiveDigests:
    """Digests with a value each, oldest first out."""

    def __init__(self, buckets: int = 256):
        self._ages: deque[tuple[bytes, object]] = deque()
        self._build(buckets)

    def _build(self, buckets: int) -> None:
        self._mask = buckets - 1
        while True:
            self._marks = [[] for _ in range(self._mask + 1)]
            self._stored = [[] for _ in range(self._mask + 1)]
            if all(self._put(item) for item in self._ages):
                return
            self._mask = 2 * self._mask + 1

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """Mark, first and second bucket; each bucket follows from the other and the mark."""
        code = int.from_bytes(digest[:8], "little")
        mark, home = code & 0xFFFF, (code >> 16) & self._mask
        return mark, home, self._partner(home, mark)

    def _partner(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark + 1) * 0x5BD1E995 & self._mask)

    def _put(self, item: tuple[bytes, object]) -> bool:
        mark, home, other = self._places(item[0])
        self._stored[home].append(item)
        bucket = home if len(self._marks[home]) <= len(self._marks[other]) else other
        for _ in range(_MOST_MOVES):
            self._marks[bucket].append(mark)
            if len(self._marks[bucket]) <= _SLOTS:
                return True
            # The bucket's oldest mark moves to its other bucket.
            mark = self._marks[bucket].pop(0)
            bucket = self._partner(bucket, mark)
        return False

    def get(self, digest: bytes) -> object | None:
        mark, home, other = self._places(digest)
        if mark in self._marks[home] or mark in self._marks[other]:
            for stored, value in self._stored[home]:
                if stored == digest:
                    return value
        return None

    def add(self, digest: bytes, value: object) -> None:
        """Add a digest that the index does not hold; double the filter if it overflows."""
        item = (digest, value)
        self._ages.append(item)
        if not self._put(item):
            self._build(2 * (self._mask + 1))

    def pop_oldest(self) -> tuple[bytes, object]:
        """Delete the digest that was added first and return it with its value."""
        item = self._ages.popleft()
        mark, home, other = self._places(item[0])
        self._marks[home if mark in self._marks[home] else other].remove(mark)
        self._stored[home].remove(item)
        return item

    def __len__(self) -> int:
        return len(self._ages)


def _text_groups(docs: DataFrame, live_rows: int) -> DataFrame:
    """``digest`` and ``ids`` (largest first, NULL last) of equal texts that one task met
    close to each other."""

    def batch_of(found: list[tuple[bytes, list]]) -> pa.RecordBatch:
        ids = [sorted(group, key=lambda i: (i is None, -(i or 0))) for _, group in found]
        return pa.record_batch(
            {"digest": pa.array([d for d, _ in found], pa.binary()), "ids": pa.array(ids, pa.list_(pa.int64()))}
        )

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        live, rows = LiveDigests(), 0
        for batch in batches:
            done = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                digest = sha256((text.as_py() or b"").lower()).digest()  # bytes lower A to Z only
                ids = live.get(digest)
                if ids is None:
                    live.add(digest, ids := [])
                ids.append(doc_id)
                rows += 1
                while rows > live_rows:
                    done.append(live.pop_oldest())
                    rows -= len(done[-1][1])
            yield batch_of(done)
        yield batch_of([live.pop_oldest() for _ in range(len(live))])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(collect, "digest binary, ids array<long>")


def _merged(table: pa.Table) -> pa.Table:
    """For each row the largest id and the size of its digest's group, and whether it
    is the row that holds this id."""
    index = LiveDigests()
    digests = table["digest"].to_pylist()
    for digest, largest, size, row in zip(digests, *(table[c].to_pylist() for c in ("largest", "size", "row"))):
        group = index.get(digest)
        if group is None:
            index.add(digest, group := [0, None, None])
        group[0] += size
        if group[2] is None or (largest is not None, largest or 0, -row) > (group[1] is not None, group[1] or 0, -group[2]):
            group[1:] = largest, row
    groups = [index.get(digest) for digest in digests]
    return pa.table(
        {
            "row": table["row"],
            "keep_id": pa.array([largest for _, largest, _ in groups], pa.int64()),
            "group_size": pa.array([size for size, *_ in groups], pa.int64()),
            "holds": pa.array([keeper == row for (_, _, keeper), row in zip(groups, table["row"].to_pylist())], pa.bool_()),
        }
    )


def exact_duplicates(docs: DataFrame, live_rows: int = LIVE_DIGESTS, merged_rows: int = MERGED_ROWS) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row of ``docs``.

    Texts are equal when they are identical after lower-casing A to Z; a NULL text
    counts as an empty one.  ``digest`` is the SHA-256 of the lower-cased text.  One
    row of each group of equal texts is ``kept``: that with the largest ``doc_id``,
    a single one of them if it is repeated.  A NULL id is smaller than any other;
    ``keep_id`` is NULL if the group has no other.  Only ``doc_id`` and ``text`` are read.
    """
    groups = _text_groups(docs, live_rows).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    ranges = max(1, -(-groups.count() // merged_rows))
    found = (
        groups.select("digest", F.get("ids", F.lit(0)).alias("largest"), F.size("ids").cast("long").alias("size"), "row")
        .groupBy(F.pmod(F.xxhash64("digest"), F.lit(ranges)))
        .applyInArrow(_merged, "row long, keep_id long, group_size long, holds boolean")
    )
    return groups.join(found, "row").select(
        F.posexplode("ids").alias("_place", "doc_id"), "keep_id", "group_size", "holds", "digest"
    ).select("doc_id", "keep_id", "group_size", (F.col("holds") & (F.col("_place") == 0)).alias("kept"), "digest")


def exact_duplicates_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    checkpoint_root(spark)
    found = exact_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
