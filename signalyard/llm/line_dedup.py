"""Removal of passages that an earlier document already has.

Texts are read as lines, which also end after a sentence.  Overlapping documents
are found through the hashes of lines that several documents share.  A later
document is compared with the first holder of each such line only, so a line
that very many documents share costs one comparison each.

The comparison is a patience diff: lines that occur once on their side and carry
some words are anchors, and the longest run of anchors in the same order on both
sides is the alignment.  Stretches of shared lines between aligned anchors are
common blocks; those with enough words are cut from the later document.  The rest
is aligned again until no such block is left, as passages may change places.

A passage may also repeat lines, or stand in an earlier document that is not the
first holder of its lines.  Its lines then do not follow each other in their first
holder.  Such passages are found by the hashes of their shortest parts with enough
words, each looked up among all documents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.sources.storage import checkpoint_root
from signalyard.sources.tables import table_path

MIN_BLOCK_WORDS = 20
MIN_ANCHOR_WORDS = 3
# Before the first word after a line break or after the end of a sentence.
LINE_STARTS = r"(?<=[\n.!?][ \n]{0,3})(?<=\s)(?=\S)"


def longest_rising(values: Sequence[int]) -> list[int]:
    """Positions of a longest strictly rising subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        below.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(value)
            piles.append(i)
        else:
            tops[pile], piles[pile] = value, i
    found, i = [], piles[-1] if piles else -1
    while i >= 0:
        found.append(i)
        i = below[i]
    return found[::-1]


def _lines_in_a_row(shared: Iterable[tuple[int, int, int, int]], min_words: int) -> list[int]:
    """Lines of the passages that stand line by line in one first holder."""
    found, run, total, expected = [], [], 0, None
    for line, holder, place, count in [*shared, (-1, 0, -1, 0)]:
        if (line, holder, place) != expected:
            if total >= min_words:
                found += run
            run, total = [], 0
        run.append(line)
        total += count
        expected = line + 1, holder, place + 1
    return found


def _aligned_blocks(shared: Sequence[tuple[int, int, int, int]], min_words: int) -> list[list[int]]:
    """The blocks of one alignment with each first holder."""
    aligned = set(_lines_in_a_row(shared, min_words))
    if len(aligned) < len(shared):
        times = Counter((holder, place) for _, holder, place, _ in shared)
        by_holder: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for line, holder, place, count in shared:
            if count >= MIN_ANCHOR_WORDS and times[holder, place] == 1:
                by_holder[holder].append((line, place))
        for anchors in by_holder.values():
            aligned.update(anchors[i][0] for i in longest_rising([place for _, place in anchors]))
    blocks: list[list[int]] = []
    last, waiting = None, 0  # words of shared lines since the last anchor
    for line, _, _, count in shared:
        if last is None or line != last + 1:
            blocks.append([-1, -1, 0])
            waiting = 0
        last = line
        if line in aligned:
            block = blocks[-1]
            if block[0] < 0:
                block[0], waiting = line, 0
            block[1], block[2], waiting = line, block[2] + waiting + count, 0
        else:
            waiting += count
    return [block for block in blocks if block[2] >= min_words]


def _rising_blocks(shared: Sequence[tuple[int, int, int, int]], min_words: int) -> list[list[int]]:
    """Blocks of neighbouring lines that stand in the same order in one first holder."""
    blocks: list[list[int]] = []
    last = (None, None, None)
    for line, holder, place, count in shared:
        if blocks and last[0] == line - 1 and last[1] == holder and last[2] < place:
            blocks[-1][1], blocks[-1][2] = line, blocks[-1][2] + count
        else:
            blocks.append([line, line, count])
        last = line, holder, place
    return [block for block in blocks if block[2] >= min_words]


def _without(shared: Sequence[tuple[int, int, int, int]], blocks: list[list[int]]) -> list[tuple[int, int, int, int]]:
    cut = {line for first, last, _ in blocks for line in range(first, last + 1)}
    return [entry for entry in shared if entry[0] not in cut]


def common_blocks(
    lines: Iterable[int], holders: Iterable[int], places: Iterable[int], words: Iterable[int], min_words: int
) -> list[list[int]]:
    """``[first line, last line, words]`` of the blocks to cut from one document.

    For each of its lines that an earlier document has, in order: its number, the
    first document that has it, the line's number there, and its words.
    """
    shared = list(zip(lines, holders, places, words))
    found: list[list[int]] = []
    while blocks := _aligned_blocks(shared, min_words):
        shared = _without(shared, blocks)
        # Passages that changed places are found together, not one by one.
        moved = _rising_blocks(shared, min_words)
        shared = _without(shared, moved)
        found += blocks + moved
    return sorted(found)


def scattered_parts(
    lines: Sequence[int], holders: Sequence[int], places: Sequence[int], words: Sequence[int], min_words: int
) -> list[list[int]]:
    """``[first line, last line, words before, words up to its end, hash]`` of the
    shortest parts with ``min_words`` words, from each line on and back from each,
    whose lines do not follow each other in one first holder.

    The lines are those that several documents have.  Every passage of at least
    ``min_words`` words is the union of its shortest parts, and a part has the same
    hash in every document.
    """
    line, holder, place = (np.asarray(x, dtype="int64") for x in (lines, holders, places))
    apart = np.diff(line) != 1
    seam = apart | (np.diff(holder) != 0) | (np.diff(place) != 1)
    if not (seam & ~apart).any():
        return []
    gaps, seams = (np.concatenate([[0], np.cumsum(x)]) for x in (apart, seam))
    before = np.concatenate([[0], np.cumsum(words)])
    here = np.arange(len(line))
    ends = np.searchsorted(before, before[:-1] + min_words) - 1
    starts = np.searchsorted(before, before[1:] - min_words, side="right") - 1
    first, last = np.concatenate([here, starts]), np.concatenate([ends, here])
    whole = (first >= 0) & (last < len(line))
    first, last = first[whole], last[whole]
    kept = (gaps[first] == gaps[last]) & (seams[first] < seams[last])
    key = list(zip(holder.tolist(), place.tolist()))
    return [
        [int(line[i]), int(line[j]), int(before[i]), int(before[j + 1]), hash(tuple(key[i : j + 1]))]  # numbers hash alike everywhere
        for i, j in sorted(set(zip(first[kept].tolist(), last[kept].tolist())))
    ]


def merged_blocks(parts: Iterable[Sequence[int]]) -> list[list[int]]:
    """``[first line, last line, words]`` of the union of ``[first line, last line,
    words before, words up to its end]``."""
    merged: list[list[int]] = []
    for first, last, before, end in sorted(map(list, parts)):
        if merged and first <= merged[-1][1]:
            merged[-1][1], merged[-1][3] = max(last, merged[-1][1]), max(end, merged[-1][3])
        else:
            merged.append([first, last, before, end])
    return [[first, last, end - before] for first, last, before, end in merged]


def cut_repeated_blocks(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``docs`` with blocks of at least ``min_words`` words cut from ``text`` that a
    document with a smaller ``doc_id`` has, and ``cut_words``, how many went.

    A document whose whole text is repeated is left with an empty text.  Rows with
    equal ``doc_id`` lose nothing to each other.  NULL texts and rows with a NULL
    ``doc_id`` stay as they are.  An input column ``cut_words`` is replaced.
    """
    columns = [c for c in docs.columns if c != "cut_words"]
    docs = docs.select(*columns, F.hash("text").alias("_text_hash"))
    split = F.split("text", LINE_STARTS)
    numbered = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").alias("id"), "_text_hash", F.posexplode(split).alias("line", "content")
    )
    content = F.trim(F.rtrim("content", F.lit(" \t\n\x0b\f\r")))
    lines = (
        numbered.select("id", "_text_hash", "line", content.alias("content"))
        .where("content <> ''")
        .select(
            "id", "_text_hash", "line", F.xxhash64("content").alias("hash"),
            (F.length("content") - F.length(F.replace("content", F.lit(" "))) + 1).alias("words"),
        )
    )
    first = (
        lines.groupBy("hash")
        .agg(F.min(F.struct("id", "line")).alias("first"), F.max("id").alias("_last"))
        .where("first.id < _last")
        .select("hash", "first")
        .checkpoint()
    )
    entry = F.struct("line", F.xxhash64("first.id").alias("holder"), F.col("first.line").alias("place"), "words")
    shared = (
        lines.join(first, "hash")
        .groupBy("id", "_text_hash")
        .agg(F.array_sort(F.collect_set(entry)).alias("shared"))  # no more than the document's own lines
    )

    @F.pandas_udf("blocks array<array<long>>, parts array<array<long>>")
    def compared(own: pd.Series, line: pd.Series, holder: pd.Series, place: pd.Series, words: pd.Series) -> pd.DataFrame:
        found = []
        for me, *row in zip(own, line, holder, place, words):
            earlier = row[1] != me
            blocks = common_blocks(*(x[earlier].tolist() for x in row), min_words) if earlier.any() else []
            before = dict(zip(row[0].tolist(), (np.cumsum(row[3]) - row[3]).tolist())) if blocks else {}
            found.append(([[i, j, before[i], before[i] + n] for i, j, n in blocks], scattered_parts(*row, min_words)))
        return pd.DataFrame(found, columns=["blocks", "parts"])

    @F.pandas_udf("array<array<long>>")
    def merged(blocks: pd.Series) -> pd.Series:
        return pd.Series([merged_blocks(x) for x in blocks], dtype=object)

    found = (
        shared.select("id", "_text_hash", compared(F.xxhash64("id"), "shared.line", "shared.holder", "shared.place", "shared.words").alias("_"))
        .select("id", "_text_hash", "_.*")
        .where("size(blocks) > 0 OR size(parts) > 0")
        .checkpoint()
    )
    parts = found.select("id", "_text_hash", F.explode("parts").alias("part")).withColumn("hash", F.col("part")[4])
    holders = parts.groupBy("hash").agg(F.min("id").alias("_first"), F.max("id").alias("_last")).where("_first < _last").checkpoint()
    repeated = (
        parts.join(holders, "hash")
        .where("_first < id")
        .groupBy("id", "_text_hash")
        .agg(F.collect_set(F.slice("part", 1, 4)).alias("repeated"))
    )
    cuts = (
        found.join(repeated, ["id", "_text_hash"], "left")
        .select("id", "_text_hash", F.concat("blocks", F.coalesce("repeated", F.array())).alias("blocks"))
        .where("size(blocks) > 0")
        .select(F.col("id").alias("_id"), F.col("_text_hash").alias("_of_text"), merged("blocks").cast("array<array<int>>").alias("_cuts"))
        .checkpoint()
    )
    left = F.filter(split, lambda _, i: ~F.exists("_cuts", lambda cut: i.between(cut[0], cut[1])))
    return docs.join(cuts, (F.col("doc_id") == F.col("_id")) & (F.col("_text_hash") == F.col("_of_text")), "left").select(
        *[F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.array_join(left, "")).alias("text") if c == "text" else c for c in columns],
        F.coalesce(F.aggregate("_cuts", F.lit(0), lambda total, cut: total + cut[2]), F.lit(0)).alias("cut_words"),
    )


def line_dedup_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    checkpoint_root(spark)
    return cut_repeated_blocks(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
