"""SimHash near-duplicate groups by meet-in-the-middle ball hashing.

Two fingerprints that differ in ``2k`` or fewer bits meet when each of them
emits all variants with up to ``k`` flipped bits.  One bit more (``2k + 1``)
is met from one side: of that many bits, ``k + 1`` lie in the same half of the
fingerprint, so variants of one fingerprint with ``k + 1`` flipped bits of one half
meet the ``k``-variants of the other.  An odd number of differing bits means that
one of the two has an odd number of set bits; only that one emits them.
Whatever meets at a variant is therefore linked through one ``k``-variant's
owner, and a variant can only be reached by a bounded number of different
fingerprints, however many copies a text has.

Before that, a fingerprint without any near one is set aside: bits that differ
in at most ``r`` places leave ``8 - r`` whole bytes equal, so it must share such
a choice of bytes with another fingerprint to have a neighbour at all.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.operators.components import connected_components
from signalyard.sources.storage import checkpoint_root
from signalyard.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BITS = 3
# Hashes whose bits are counted at once; bounds the memory of very long texts.
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of the whole text: a bit is set when it is set
    in over half the shingle hashes.  Zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _BLOCK):
        stop = min(count, start + _BLOCK)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in range(start, stop)),
            "<u8",
            stop - start,
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``simhash`` (long) of every row of ``docs``."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprints("text").alias("simhash"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(bits: range, most: int) -> list[int]:
    return [_signed(sum(1 << b for b in chosen)) for n in range(most + 1) for chosen in combinations(bits, n)]


def _literals(masks: list[int]):
    return F.array(*[F.lit(m).cast("long") for m in masks])


def _with_possible_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """The fingerprints that equal another one in enough whole bytes."""
    kept_bytes = [
        _signed(sum(0xFF << (8 * b) for b in chosen)) for chosen in combinations(range(8), 8 - max_bits)
    ]
    keyed = prints.select("simhash", F.explode(_literals(kept_bytes)).alias("mask")).select(
        "simhash", "mask", F.col("simhash").bitwiseAND(F.col("mask")).alias("part")
    )
    shared = (
        keyed.groupBy("mask", "part")
        .agg(F.min("simhash").alias("_low"), F.max("simhash").alias("_high"))
        .where("_low < _high")
        .select("mask", "part")
        .checkpoint()
    )
    return keyed.join(shared, ["mask", "part"], "left_semi").select("simhash").distinct()


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(simhash, near)`` that join every two fingerprints of ``prints``
    (distinct) within ``max_bits`` directly or through a third one."""
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7")
    reach = max_bits // 2
    near = _flips(range(64), reach)
    far = []
    if max_bits % 2:
        for half in (range(32), range(32, 64)):
            far += [_signed(sum(1 << b for b in chosen)) for chosen in combinations(half, reach + 1)]
    is_odd = F.expr("bit_count(simhash) % 2 = 1")
    flips = F.when(is_odd, _literals(near + far)).otherwise(_literals(near))
    variants = _with_possible_neighbours(prints, max_bits).select("simhash", F.explode(flips).alias("flip"))
    by_variant = F.expr("simhash ^ flip")
    owner = F.min(F.when(F.expr(f"bit_count(flip) <= {reach}"), F.col("simhash")))
    # At most 1 + 64 + 2 * C(32, 2) fingerprints reach one variant with three bits.
    met = variants.select("simhash", "flip", by_variant.alias("variant")).select(
        "simhash", owner.over(Window.partitionBy("variant")).alias("near")
    )
    return met.where(f"near <> simhash AND bit_count(near ^ simhash) <= {max_bits}").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``simhash`` (long) and ``component_id`` for every row of
    ``docs``: the smallest ``doc_id`` that is reached over links of ``max_bits``
    or fewer differing bits.

    Texts without words (NULL and empty ones too) have fingerprint zero and are
    linked like any other.  Repeated rows stay repeated; a NULL ``doc_id`` gets
    the smallest non-NULL id of its group, or NULL if there is none.  Only
    ``doc_id`` and ``text`` are read.
    """
    rows = with_simhash(docs, shingle_words).checkpoint()
    prints = rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")).checkpoint()
    found = connected_components(fingerprint_links(prints.select("simhash"), max_bits), "simhash", "near")
    grouped = prints.join(found.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = grouped.join(smallest, "component").select("simhash", "component_id").checkpoint()
    return rows.join(of_print, "simhash").select("doc_id", "simhash", "component_id")


def near_duplicates_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    checkpoint_root(spark)
    groups = near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )
