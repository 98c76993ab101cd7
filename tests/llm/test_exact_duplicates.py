"""Exact duplicates against grouping whole texts; the digest index against a dictionary."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from signalyard.llm.exact_duplicates import LiveDigests, exact_duplicates


def test_index_equals_a_dictionary():
    rng = random.Random(6)
    index, plain = LiveDigests(buckets=2), {}
    # Few different marks, so that filters overflow and most hits are false.
    digests = [bytes([rng.randrange(3), 0]) + sha256(str(i).encode()).digest() for i in range(3000)]
    for step in range(30_000):
        digest = rng.choice(digests[: 50 + step // 10])
        assert index.get(digest) == plain.get(digest)
        if digest not in plain:
            index.add(digest, step)
            plain[digest] = step
        if len(plain) > 1500 or rng.random() < 0.05:
            oldest = next(iter(plain))
            assert index.pop_oldest() == (oldest, plain.pop(oldest))
        assert len(index) == len(plain)


def test_one_of_each_group_stays(spark):
    rng = random.Random(2)
    texts = [f"Text {rng.randrange(60)}" for _ in range(400)] + ["hot"] * 300 + ["HOT", None, "", "É", "é", "x" * 2_000_000, "X" * 2_000_000]
    ids = rng.sample(range(-5000, 5000), len(texts))
    rows = [(i, t, True) for i, t in zip(ids, texts)]
    rows += [rows[0], rows[0], (None, "hot", False), (None, "only", True), (None, "only", True)]
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(doc_id)
    expected = []
    for text, members in groups.items():
        keep = max((i for i in members if i is not None), default=None)
        digest = sha256(text.encode()).digest()
        for doc_id in members:
            expected.append((doc_id, keep, len(members), digest))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept boolean").repartition(6)
    for live_rows, merged_rows in ((50_000, 50_000), (20, 30)):
        found = exact_duplicates(docs, live_rows, merged_rows).collect()
        assert sorted(((r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in found), key=repr) == sorted(expected, key=repr)
        kept = [r for r in found if r.kept]
        assert len(kept) == len(groups) == len({bytes(r.digest) for r in kept})
        assert all(r.doc_id == r.keep_id for r in kept)
    assert exact_duplicates(docs.limit(0)).count() == 0
