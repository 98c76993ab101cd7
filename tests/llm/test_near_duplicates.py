"""SimHash groups against comparing every pair of fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash

from signalyard.llm import near_duplicates as nd


def _plain_simhash(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b", "A b c d E é", "x " * 500 + "y z", "a b c " * 40])
def test_fingerprint_of_odd_texts(text):
    assert nd.simhash(text) == _plain_simhash(text)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_connect_what_is_near(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for start in list(prints):
        for _ in range(4):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                start ^= 1 << bit
            prints.add(start)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = nd.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "simhash long"), max_bits).collect()

    def groups(pairs):
        root = {p: p for p in signed}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[find(a)] = find(b)
        found = {}
        for p in signed:
            found.setdefault(find(p), set()).add(p)
        return {frozenset(g) for g in found.values()}

    near = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= max_bits]
    assert all(bin((a ^ b) & (1 << 64) - 1).count("1") <= max_bits for a, b in links)
    assert groups(links) == groups(near)


def test_odd_rows_and_an_extra_column(spark):
    rows = [(5, "a b c d", "x"), (2, "A b c d", None), (9, None, "x"), (7, "", "x"), (7, "", "x"), (None, "other words here", "x")]
    found = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id string"))
    got = sorted(((r.doc_id, r.component_id) for r in found.collect()), key=str)
    assert got == sorted([(5, 2), (2, 2), (9, 7), (7, 7), (7, 7), (None, None)], key=str)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_groups(empty).count() == 0
