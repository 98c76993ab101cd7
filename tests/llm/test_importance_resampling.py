"""Importance resampling against a plain version of the whole computation."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from pyspark.sql import functions as F

from signalyard.llm import importance_resampling as ir


def plain_features(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [crc32(f.encode()) % ir.BUCKETS for f in [*words, *map(" ".join, zip(words, words[1:]))]], len(words)


def plain_resample(docs, target):
    s, t = (Counter(b for text in texts for b in plain_features(text)[0]) for texts in ([text for _, text in docs], target))
    all_s, all_t = sum(s.values()) + ir.BUCKETS, sum(t.values()) + ir.BUCKETS
    rows = []
    for doc_id, text in docs:
        found, n_words = plain_features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in found]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words])
    enough = sorted((-r[3], r[0]) for r in rows if r[4] >= 20)
    ranks = {doc_id: k + 1 for k, (_, doc_id) in enumerate(enough[: 25 * len(enough) // 100])}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def test_equals_the_plain_version(spark):
    rng = random.Random(8)
    vocabulary = ["The", "ÉTÉ", "été", "straße", "x1", "42", "日本", "don't", "a-b", "end.", "İ", "K"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(0, 70))) for _ in range(300)]
    texts += [None, "", "...", "word " * 200_000, texts[3], texts[3]]
    docs = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    target = [" ".join(rng.choices(vocabulary[:4], k=40)) for _ in range(20)] + [None]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(4)
    found = ir.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, found.select("doc_id", "n_features", "weight", "score", "rank").collect())) == plain_resample(docs, target)


def test_slices_hold_every_pair(monkeypatch):
    text = " ".join(str(i) for i in range(23))
    whole = sorted(b for part in ir.feature_buckets(text) for b in part.tolist())
    monkeypatch.setattr(ir, "_SLICE_WORDS", 5)
    assert whole == sorted(b for part in ir.feature_buckets(text) for b in part.tolist()) == sorted(plain_features(text)[0])


def test_radix_order_over_all_longs(spark, monkeypatch):
    monkeypatch.setattr(ir, "BLOCK_ROWS", 50)
    rng = random.Random(1)
    values = [None, -(2**63), 2**63 - 1, 0, -1, *(rng.randrange(-(2**63), 2**63) >> rng.randrange(64) for _ in range(300))]
    rows = [(rng.randrange(-3, 3), v) for v in values]
    frame = spark.createDataFrame(rows, "a int, b long").repartition(5)
    found = ir.radix_ranks(frame, [F.col("a"), F.col("b")]).orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, len(rows) + 1))
    assert [(r.a, r.b) for r in found] == sorted(rows, key=lambda r: (r[0], -(2**64) if r[1] is None else r[1]))


def test_empty_and_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    odd = spark.createDataFrame([(None, "w " * 30), (None, "w " * 30), (5, "w " * 30), (5, "w " * 30)], "doc_id long, text string")
    assert ir.resample(empty, empty).count() == 0
    assert sorted(r["rank"] or 0 for r in ir.resample(odd, empty).collect()) == [0, 0, 0, 1]
