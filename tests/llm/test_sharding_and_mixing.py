"""Shards against trying all cuts; mixing against its targets."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from signalyard.llm import mixing, sharding


def test_capacity_is_the_smallest_of_all_cuts():
    rng = random.Random(5)
    for _ in range(60):
        sizes = [rng.choice([0, 1, 3, 9, 40]) for _ in range(rng.randint(1, 9))]
        shards = rng.randint(1, 4)
        best = min(
            max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes))))
            for cuts in combinations([i for i in range(len(sizes) + 1) for _ in range(shards)], shards - 1)
            if list(cuts) == sorted(cuts)
        )
        starts = [0, *sharding.shard_starts(sizes, shards), len(sizes)]
        assert starts == sorted(starts)
        assert max(sum(sizes[a:b]) for a, b in zip(starts, starts[1:])) == best == sharding.smallest_capacity(sizes, shards)


def test_equal_texts_share_a_shard_with_gapless_slots(spark):
    rows = [(i, f"text {i % 40}" * (i % 7), "clash") for i in range(300)] + [(1, None, "x"), (1, None, "x"), (None, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = sharding.shard_documents(docs, 5, F.octet_length("text") + 8, ["doc_id", "text"]).collect()
    assert len(found) == len(rows)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        shards[r["text"] or ""].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.shard_documents(empty, 5, F.lit(1)).count() == 0


def test_targets_are_capped_and_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2).collect()}
    assert found["a"] == 20
    # What is left, 430, goes to b, c and NULL as 1 : 2 : 3, and NULL is capped at 180.
    assert found[None] == 180
    assert abs(found["b"] - 250 / 3) < 1e-6 and abs(found["c"] - 500 / 3) < 1e-6


def test_mix_comes_near_its_targets_again_and_again(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.choice([0, 1, 5, 30, 200]), "hot" if i % 3 else rng.choice(["a", "b", None]), "x") for i in range(900)]
    rows += [(5000, None, "a", "x"), (None, "w w", "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3)
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows) and {r["copies"] for r in found} <= {0, 1, 2}
    taken, target = defaultdict(int), {}
    for r in found:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = max(r["target"], target.get(r["source"], 0))
    assert all(abs(taken[s] - target[s]) <= 5 for s in target)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted((str(r["doc_id"]), r["copies"]) for r in found) == sorted((str(r["doc_id"]), r["copies"]) for r in again)


def test_sources_without_words_take_their_turn_for_a_weight(spark):
    rows = [(0, "", "a"), (1, None, "a")] + [(i, "w " * 10, "bc"[i % 2]) for i in range(2, 202)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.source: r.target for r in found.collect()} == {"a": 0, "b": 1000, "c": 2000}


def test_preferred_documents_are_taken_more_often(spark):
    docs = spark.range(2000).select(
        F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit("s").alias("source"), (F.col("id") % 2).alias("liked")
    )
    found = mixing.mix_sources(docs, share=0.5, preference=1 + 3 * F.col("liked"))
    taken = {r["liked"]: r["n"] for r in found.groupBy("liked").agg(F.sum("copies").alias("n")).collect()}
    assert taken[0] + taken[1] == 1000 and 700 < taken[1] < 900


def test_empty_mix(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
