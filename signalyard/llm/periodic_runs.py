"""Stretches of a text that repeat with a fixed period, such as looped phrases.

Word ``i`` lies on the diagonal of lag ``p`` when word ``i - p`` is the same.  A
run of period ``p`` is a stretch of such matches, so runs are the long stretches
on diagonals.  Most words have earlier occurrences on many diagonals that end at
once.  Therefore a diagonal of lag ``p`` is only opened where a block of words
occurs again, as long as the largest power of two up to ``p``: a run with two
full periods always holds one.  Blocks are named by the names of their halves,
which leaves few of them after the first doublings.

Of a block's occurrences that follow each other within half a block (the text
repeats with a shorter period there), only the first opens diagonals.  Any run
whose smallest period is ``p`` holds a block for which this is enough, and the
number of diagonals stays in proportion to the text, even for one word repeated
a million times.

Words are numbered anew in each document, so that many short documents can be
searched as one row of numbers: nothing matches across their borders.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
# Words searched together; a longer document is searched alone.
_BLOCK_WORDS = 200_000

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _opened_diagonals(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(lags, places)`` at which diagonals open, by rising lag and place."""
    total = len(words)
    places, names, size = np.arange(total), words.astype(np.int64), 1
    while len(places):
        order = np.argsort(names, kind="stable")
        at, sorted_names = places[order], names[order]
        repeats = sorted_names[1:] == sorted_names[:-1]
        # Blocks numbered by name; with the place, one rising key finds occurrences in reach.
        number = np.concatenate(([0], np.cumsum(~repeats)))
        key = number * total + at
        opens = np.flatnonzero(repeats & (2 * (at[1:] - at[:-1]) > size)) + 1
        row = number[opens] * total
        low = np.searchsorted(key, row + np.maximum(at[opens] - 2 * size + 1, 0))
        high = np.maximum(np.searchsorted(key, row + at[opens] - size, "right"), low)
        met = high - low
        earlier = at[np.arange(met.sum()) + np.repeat(low - np.cumsum(met) + met, met)]
        later = np.repeat(at[opens], met)
        lags = later - earlier
        by_lag = np.lexsort((later, lags))
        yield lags[by_lag], later[by_lag]

        # Two repeated blocks side by side are the next larger block.
        again = np.concatenate((repeats, [False])) | np.concatenate(([False], repeats))
        named = np.full(total + size, -1, np.int64)
        named[at[again]] = number[again]
        places = np.sort(at[again])
        places = places[named[places + size] >= 0]
        names = named[places] * total + named[places + size]
        size *= 2


def _common(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading elements of two arrays agree."""
    most, done, step = min(len(one), len(other)), 0, 64
    while done < most:
        stop = min(most, done + step)
        differ = one[done:stop] != other[done:stop]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, step = stop, step * 2
    return most


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run among the word numbers ``words``, by
    start and period: a stretch that repeats with its smallest period at least twice,
    has ``least`` words or more, and cannot be made longer."""
    found: dict[tuple[int, int], int] = {}
    for lags, places in _opened_diagonals(words):
        lag_now = end = -1
        # Places next to each other on a diagonal belong to one stretch.
        new = np.concatenate(([True], (np.diff(lags) != 0) | (np.diff(places) != 1)))[: len(lags)]
        for lag, place in zip(lags[new].tolist(), places[new].tolist()):
            if lag == lag_now and place < end:
                continue
            back = _common(words[place - 1 :: -1] if place else words[:0], words[place - lag - 1 :: -1] if place > lag else words[:0])
            lag_now, end = lag, place + _common(words[place:], words[place - lag :])
            start = place - back - lag
            if end - start >= max(least, 2 * lag):
                # A multiple of the period covers the same words; lags rise.
                found.setdefault((start, end - start), lag)
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without what only repeats the first period of a run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def _search(rows: list[tuple[int | None, list[bytes]]], numbers: list[int], least: int) -> pa.RecordBatch:
    """Runs of several documents, whose word numbers follow each other in ``numbers``."""
    starts = np.cumsum([0, *(len(words) for _, words in rows)])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in rows]
    for start, length, period in find_runs(np.array(numbers, np.int64), least):
        row = int(np.searchsorted(starts, start, "right")) - 1
        runs[row].append((start - int(starts[row]), length, period))
    fields = ("start", "length", "period")
    return pa.record_batch(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "n_words": pa.array([len(words) for _, words in rows], pa.int64()),
            "runs": pa.array([[dict(zip(fields, run)) for run in found] for found in runs], pa.list_(_RUN)),
            "collapsed": pa.array([_collapse(words, found) for (_, words), found in zip(rows, runs)], pa.binary()).cast(pa.string()),
        }
    )


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every row of ``docs``.

    Words are separated by ASCII white space and numbered from 0.  ``runs`` holds
    every run of ``least`` words or more by start and period.  ``collapsed`` is the
    text with single spaces and with one period of each run, unless another run
    drops that too.  A NULL or empty text has no words, no runs and an empty
    ``collapsed``.  Repeated rows and NULL ids are kept as they are; only
    ``doc_id`` and ``text`` are read.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int | None, list[bytes]]] = []
            numbers: list[int] = []
            new_number = count().__next__
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or b"").split()
                rows.append((doc_id, words))
                numbers.extend(map(defaultdict(new_number).__getitem__, words))
                if len(numbers) >= _BLOCK_WORDS:
                    yield _search(rows, numbers, least)
                    rows, numbers = [], []
            if rows:
                yield _search(rows, numbers, least)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(search, RUNS)
