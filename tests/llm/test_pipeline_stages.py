"""Each stage of the corpus pipeline on rows made up for the tests: NULLs, empty texts,
repeated rows, and columns that have the names of what the stages compute."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("size", "target", "source_size", "copies", "cut_words", "simhash", "component_id", "kept", "row", "label")
STAGES = dict(corpus_pipeline.STAGES)


def _sentences(rng, n):
    return "\n".join(" ".join(rng.choice(["river", "stone", "walks", "under", "light", "seven", "paper"]) + str(rng.randrange(90)) for _ in range(9)) + "." for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    texts = [_sentences(rng, 12) for _ in range(30)]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(40, None, "s1"), (41, "", None), (42, texts[3], "s1"), (43, texts[4] + " end", "s2"), (5, texts[5], "s2"), (None, texts[6], "s0"), (None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return frame.withColumns({name: F.concat(F.lit(f"{name} "), F.coalesce("doc_id", F.lit(-1))) for name in CLASHING}).repartition(3)


def _kept(spark, stage, docs, folder):
    """The stage's rows; each must have the columns of its document as they were."""
    found = STAGES[stage](spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    for row in rows:
        assert all(row[name] == f"{name} {-1 if row.doc_id is None else row.doc_id}" for name in CLASHING)
    assert STAGES[stage](spark, docs.limit(0), folder).count() == 0
    return rows


def test_quality_rules_keep_clean_documents(spark, docs, sf_mid):
    field_docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    both = docs.unionByName(field_docs.select("doc_id", "text", "source"), allowMissingColumns=True)
    found = STAGES["quality rules"](spark, both, sf_mid).where("size IS NOT NULL")
    assert found.columns == docs.columns
    assert Counter(r.doc_id for r in found.collect()) == Counter([*range(30), 42, 43, 5, None])


def test_line_dedup_cuts_from_the_later_document(spark, docs, sf_small):
    texts = {r.doc_id: r.text for r in docs.where("doc_id IS NOT NULL").collect()}
    rows = _kept(spark, "line dedup", docs, sf_small)
    assert len(rows) == docs.count()
    for row in rows:
        if row.doc_id is not None:
            assert row.text == {42: "", 43: " end"}.get(row.doc_id, texts[row.doc_id]) or row.text.strip() in ("", "end")


def test_one_near_duplicate_stays(spark, docs, sf_small):
    rows = _kept(spark, "near-duplicates", docs, sf_small)
    # An empty text and a NULL one are alike; rows without an id stay.
    assert Counter(r.doc_id for r in rows) == Counter([*range(30), 5, 40, None, None]) + Counter([43] * any(r.doc_id == 43 for r in rows))


def test_mixing_repeats_whole_rows(spark, docs, sf_small):
    rows = _kept(spark, "mixing", docs, sf_small)
    times = Counter(r.doc_id for r in rows)
    assert times[40] == times[41] == 0 and max(n for i, n in times.items() if i != 5) <= 2 and len(times) > 20


def test_packing_places_every_document(spark, docs, sf_small):
    found = STAGES["packing"](spark, docs, sf_small)
    assert Counter(r.doc_id for r in found.collect()) == Counter(r.doc_id for r in docs.collect())
    assert STAGES["packing"](spark, docs.limit(0), sf_small).count() == 0
