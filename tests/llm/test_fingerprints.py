"""Syncmer fingerprints against plain Python, and neighbours by id."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from signalyard.llm import fingerprints as fp


def _made_up_text(rng, words):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(1)
    pairs = []
    for share in (0.0, 0.25, 0.5, 0.75, 1.0):
        for _ in range(12):
            words = _made_up_text(rng, 1200).split()
            kept = int(1200 * share)
            pairs.append((share, " ".join(words), " ".join(words[:kept] + _made_up_text(rng, 1200 - kept).split())))
    frame = spark.createDataFrame(pairs, "share double, a string, b string")
    near = fp.fingerprint_likeness(fp.syncmer_fingerprint(F.col("a")), fp.syncmer_fingerprint(F.col("b")))
    for row in frame.groupBy("share").agg(F.avg(near).alias("near")).collect():
        assert abs(row.near - row.share / (2 - row.share)) < 0.06


def test_anchors_do_not_depend_on_what_stands_around(spark):
    rng = random.Random(2)
    passage = _made_up_text(rng, 40)
    texts = [(passage,), (f"{_made_up_text(rng, 3)} {passage}\n{_made_up_text(rng, 3)}",)]
    inner, outer = [r[0] for r in spark.createDataFrame(texts, "t string").select(fp.syncmer_fingerprint(F.col("t"))).collect()]
    anchors = lambda s: {s[i : i + 8] for i in range(0, len(s), 8)}
    assert anchors(inner) and anchors(inner) <= anchors(outer)


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "one", "a b c d", "x" * 5000, "one two three four five"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(fp.syncmer_fingerprint(F.col("t"))).collect()]
    assert found[:3] == ["", "", ""] and found[3] == found[4] and all(found[3:])
    alike = spark.createDataFrame([("", ""), ("", found[3]), (found[3], found[3]), (found[3], found[5])], "a string, b string")
    assert [r[0] for r in alike.select(fp.fingerprint_likeness(F.col("a"), F.col("b"))).collect()] == [1, 0, 1, 0]


def _murmur(values, seed=42):
    """Spark's hash() of whole numbers, each hashed with the hash before it as seed."""
    for value in values:
        k = value * 0xCC9E2D51 & 0xFFFFFFFF
        k = (k << 15 | k >> 17) * 0x1B873593 & 0xFFFFFFFF
        h = (seed & 0xFFFFFFFF) ^ k
        h = (h << 13 | h >> 19) * 5 + 0xE6546B64 & 0xFFFFFFFF
        h ^= 4
        h = (h ^ h >> 16) * 0x85EBCA6B & 0xFFFFFFFF
        h = (h ^ h >> 13) * 0xC2B2AE35 & 0xFFFFFFFF
        seed = h ^ h >> 16
        seed -= (seed >> 31) << 32
    return seed


def test_anchors_equal_a_plain_version(spark):
    rng = random.Random(9)
    texts = [_made_up_text(rng, rng.randrange(120)) for _ in range(60)]
    units = F.transform(F.split("t", " "), lambda unit: F.hash(unit))
    frame = spark.createDataFrame([(t,) for t in texts if t], "t string")
    for hashes, found in frame.select(units, fp.syncmer_fingerprint(F.col("t"))).collect():
        anchors = set()
        for i in range(len(hashes) - fp.RUN_UNITS + 1):
            run = hashes[i : i + fp.RUN_UNITS]
            pairs = [_murmur(pair) for pair in zip(run, run[1:])]
            if min(pairs) in (pairs[0], pairs[-1]):
                anchors.add(_murmur(run))
        expected = sorted(anchors or {_murmur(hashes)})[: fp.KEPT_ANCHORS]
        assert found == "".join(f"{a & 0xFFFFFFFF:08X}" for a in expected)


def test_text_without_spaces_keeps_its_anchors(spark):
    rng = random.Random(3)
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(3000))
    code = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789/=") for _ in range(3000))
    frame = spark.createDataFrame([(chinese, "\u4e00" + chinese), (code, "q" + code)], "a string, b string")
    near = fp.fingerprint_likeness(fp.syncmer_fingerprint(F.col("a")), fp.syncmer_fingerprint(F.col("b")))
    assert all(r[0] > 0.9 for r in frame.select(near).collect())


def test_next_document_over_all_longs(spark, monkeypatch):
    monkeypatch.setattr(fp, "BLOCK_DOCS", 5)
    ids = [-(2**63), *range(200), 2**63 - 1]
    docs = spark.createDataFrame([(i, f"t{i}", 1) for i in ids], "doc_id long, text string, next_text int").drop("next_text").repartition(4)
    found = fp.with_next(docs, ["text"]).collect()
    assert {r.doc_id: r.next_text for r in found} == {i: f"t{n}" for i, n in zip(ids, ids[1:] + ids[:1])}
    repeated = docs.union(docs).union(spark.createDataFrame([(None, "none"), (None, None)], "doc_id long, text string"))
    assert fp.with_next(repeated, ["text"]).count() == 2 * len(ids) + 2


def test_next_document_over_gaps_between_ids(spark, monkeypatch):
    monkeypatch.setattr(fp, "BLOCK_DOCS", 5)
    ids = sorted(random.Random(4).sample(range(10**6), 60)) + [10**12, 10**12 + 5]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.next_text for r in fp.with_next(docs, ["text"]).collect()}
    assert found == {i: f"t{n}" for i, n in zip(ids, ids[1:] + ids[:1])}
    one = docs.where("doc_id = 1000000000005")
    assert [r.next_text for r in fp.with_next(one, ["text"]).collect()] == ["t1000000000005"]
    assert fp.with_next(docs.limit(0), ["text"]).count() == 0
