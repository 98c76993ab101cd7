"""Periodic runs against trying every lag."""

from __future__ import annotations

import random
import re

import numpy as np

from signalyard.llm.periodic_runs import find_runs, periodic_runs


def runs_by_every_lag(words, least=12):
    best = {}
    for lag in range(1, len(words) // 2 + 1):
        i = lag
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - lag]:
                i += 1
            if i - start + lag >= max(least, 2 * lag):
                best.setdefault((start - lag, i - start + lag), lag)
            i += 1
    return sorted((start, length, lag) for (start, length), lag in best.items())


def looping_words(rng):
    words = []
    for _ in range(rng.randrange(8)):
        block = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 12))]
        words += (block * 9)[: rng.randrange(1, 60)]
        if rng.random() < 0.4:
            words += words[-rng.randrange(1, len(words) + 1) :]
    return words


def test_every_run_is_found():
    rng = random.Random(3)
    for _ in range(1500):
        words, least = looping_words(rng), rng.choice([2, 5, 12])
        assert find_runs(np.array(words, np.int64), least) == runs_by_every_lag(words, least), words


def test_one_word_a_million_times():
    assert find_runs(np.zeros(1_000_000, np.int64)) == [(0, 1_000_000, 1)]


def test_documents(spark):
    rng = random.Random(4)
    texts = [" ".join("wörd%d" % w for w in looping_words(rng)) for _ in range(150)]
    texts += [None, "", " \t\n", "a b c", "x " * 300_000, texts[0], texts[0]]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "z " * 12, 1), (None, "z " * 12, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    expected = []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, len(words), 1)] if len(words) > 100_000 else runs_by_every_lag(words)
        dropped = {i for start, length, lag in runs for i in range(start + lag, start + length)}
        expected.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert periodic_runs(docs.limit(0)).count() == 0
