"""Documents chosen because they read like a target text.

Words and pairs of words are hashed into buckets.  A bucket's gain is the
logarithm of how much more often the target uses it than the corpus does; the
gains of all buckets form one short array.  A document's weight is the mean gain
of its features.  With a Gumbel-distributed number added, which a hash of its id
supplies, the highest scores are a sample without replacement in proportion to
the weights' exponentials.

Scores are ranked by a radix sort over the cluster.  Rows hold their place in the
order so far.  Each pass counts the rows of every digit in every block of places;
running totals over digits, then over blocks, say where each of these groups
starts in the next order.  No task sees more than a block, and no row moves on
ties, so the passes go from the last digit of the key to the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.sources.storage import checkpoint_root
from signalyard.sources.tables import table_path

BUCKETS = 10_000
SHARE = 0.25
LEAST_WORDS = 20
SEED = 7
# A digit of the sorting key, and how many rows are ordered together.
DIGIT_BITS = 10
BLOCK_ROWS = 1 << 14
# Upper-case ASCII letters become lower-case, other ASCII than letters and digits a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
# Features hashed at once; bounds the memory of very long texts.
_SLICE_WORDS = 1 << 16


def feature_buckets(text: str | None, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """The buckets of all words and pairs of neighbouring words, in slices."""
    words = (text or "").encode().translate(_LETTERS).split()
    for start in range(0, len(words), _SLICE_WORDS):
        some = words[start : start + _SLICE_WORDS + 1]
        single = list(map(crc32, some))
        # The checksum of a pair continues that of its first word.
        pairs = map(crc32, map(b" ".__add__, some[1:]), single)
        yield np.array([*single[:_SLICE_WORDS], *pairs], np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for found in feature_buckets(text, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "features": total[used]})

    counted = texts.select("text").mapInPandas(count, "bucket long, features long")
    totals = np.zeros(buckets, np.int64)
    for bucket, features in counted.groupBy("bucket").agg(F.sum("features")).collect():  # at most one row per bucket
        totals[bucket] = features
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its
    share in the corpus, both with one feature added to every bucket."""
    added = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + added, int(target.sum()) + added
    ratios = [(t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def gumbel(doc_id: str | None, seed: int = SEED) -> int:
    """Thousandths of a Gumbel-distributed number that depends on the id alone."""
    code = int(sha256(f"{seed}:{doc_id or ''}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((code + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight`` and ``score`` of every row."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                features = gained = 0
                for found in feature_buckets(text, len(gains)):
                    features += len(found)
                    gained += int(gains[found].sum())
                weight = gained // features if features else 0
                rows.append((doc_id, features, weight, weight + gumbel(doc_id, seed)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_features", "weight", "score"])

    # As text, so that no id passes through a floating-point number.
    narrow = docs.select(F.col("doc_id").cast("string"), "text")
    return narrow.mapInPandas(score, "doc_id string, n_features long, weight long, score long").withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )


def _counting_pass(rows: DataFrame) -> DataFrame:
    """Give every row the ``_place`` to which its ``_digit`` moves it; rows with the same
    digit stay in the order of their places."""
    counts = rows.groupBy("_block", "_digit").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per value of a digit.
    totals = counts.groupBy("_digit").agg(F.sum("_rows").alias("_all"))
    smaller = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_digit", F.coalesce(F.sum("_all").over(smaller), F.lit(0)).alias("_start"))
    before = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_start") + F.coalesce(F.sum("_rows").over(before), F.lit(0))
    groups = counts.join(F.broadcast(starts), "_digit").select("_block", "_digit", first.alias("_first"))
    inside = F.row_number().over(Window.partitionBy("_block", "_digit").orderBy("_place"))
    return (
        rows.withColumn("_inside", inside)
        .join(groups, ["_block", "_digit"])
        .withColumn("_place", F.col("_first") + F.col("_inside") - 1)
        .drop("_block", "_digit", "_inside", "_first")
    )


def radix_ranks(rows: DataFrame, keys: Sequence[Column], name: str = "rank") -> DataFrame:
    """``rows`` with their place (from 1) in the order of ``keys``, whole numbers; NULL
    comes first.  Rows that are equal in all keys get places next to each other."""
    names = [f"_key{k}" for k in range(len(keys))]
    # At first a partition is a block, in the order in which its rows lie.
    placed = rows.withColumns({n: key.cast("long") for n, key in zip(names, keys)})
    placed = placed.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    block = F.shiftright("_place", 33)
    bounds = placed.agg(*[bound(n) for n in names for bound in (F.min, F.max)]).first()
    for k in reversed(range(len(keys))):
        low, high = bounds[2 * k] or 0, bounds[2 * k + 1] or 0
        # Without its sign bit's meaning, any long is in order from 0 on.
        wide = high - low >= 1 << 62
        key = F.col(names[k]).bitwiseXOR(F.lit(-(1 << 63))) if wide else F.col(names[k]) - low + 1
        key = F.coalesce(key, F.lit(0).cast("long"))
        for shift in range(0, 64 if wide else (high - low + 1).bit_length(), DIGIT_BITS):
            digit = F.shiftrightunsigned(key, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")
            placed = _counting_pass(placed.withColumns({"_block": block, "_digit": digit})).checkpoint()
            block = F.floor(F.col("_place") / BLOCK_ROWS)
    return placed.withColumn(name, F.col("_place") + 1).drop("_place", *names)


def resample(
    docs: DataFrame, target: DataFrame, share: float = SHARE, least_words: int = LEAST_WORDS, buckets: int = BUCKETS, seed: int = SEED
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``.

    Of the rows with at least ``least_words`` words, ``share`` (rounded down) are drawn,
    those with the highest scores; ties go to the smaller ``doc_id``.  They have ranks
    from 1 on, all others NULL.  A text without words (NULL, empty) has weight 0 and is
    never drawn unless ``least_words`` is 0.  Repeated rows count each; a NULL
    ``doc_id`` is smaller than any other.  Of both tables only these columns are read.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    rows = scored(docs, gains, seed).checkpoint()
    # n words have n - 1 pairs.
    enough = F.col("n_features") >= 2 * least_words - 1 if least_words else F.lit(True)
    ranked = radix_ranks(rows.where(enough), [-F.col("score"), F.col("doc_id")])
    drawn = math.floor(Fraction(str(share)) * ranked.count())
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    rest = rows.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).unionByName(rest)


def resample_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of the documents drawn for reading like the benchmark's texts."""
    checkpoint_root(spark)
    docs, target = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return resample(docs, target)
