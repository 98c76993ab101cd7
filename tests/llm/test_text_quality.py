"""Quality rules against plain counts and all labellings; both classifiers on
labelled documents that they were not fitted to."""

from __future__ import annotations

import os
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalyard.llm import quality_rules as rules
from signalyard.llm import site_quality as site

ODD_TEXTS = [None, "", "\n \n", "a", "a b c a b c", "x\x85y z w", "a b\na b\n\na b ", "# $ | été ÉTÉ\r\n# $ | été", "a b c d " * 60]


def _plain_counts(text):
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text)
    lines = [line for line in text.split("\n") if word.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)), len(inside),
        len(words) < 50 or 100 * len(inside) > 50 * len(words),
    )


def test_counts_and_odd_rows(spark):
    field = rules.LineField(np.zeros(8), np.zeros((2, 2)))
    docs = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").coalesce(1)
    found = [r[0] for r in docs.select(rules.quality_verdict("text", field)).collect()]
    assert [tuple(r)[:6] for r in found] == [_plain_counts(t) for t in ODD_TEXTS]
    assert not any(r.kept for r in found)


def test_decoding_finds_the_best_labelling():
    rng = np.random.default_rng(0)
    for lines in (1, 2, 7):
        for _ in range(30):
            field = rules.LineField(rng.normal(size=8), rng.normal(size=(2, 2)))
            features = rng.normal(size=(lines, 8))
            scores = features @ field.features

            def total(labels):
                return sum(s for s, x in zip(scores, labels) if x) + sum(field.steps[a, b] for a, b in zip(labels, labels[1:]))

            found = rules.content_lines(features, field).astype(int).tolist()
            assert total(found) == pytest.approx(max(map(total, product((0, 1), repeat=lines))))


def _halves(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return docs, labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")


def test_rules_on_held_out_labels(spark, data_root):
    docs, fitted, held_out = _halves(spark, data_root)
    judged = docs.join(held_out, "doc_id").select("quality", rules.quality_verdict("text", rules.fit_to_labels(docs, fitted)).alias("v"))
    share = {r.quality: r.share for r in judged.where("NOT v.base_failed").groupBy("quality").agg(F.avg(F.col("v.kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.99 and share[0] < 0.1


def test_boilerplate_lines_in_good_texts_are_found(spark, data_root):
    docs, fitted, held_out = _halves(spark, data_root)
    field = rules.fit_to_labels(docs, fitted)
    rows = docs.join(held_out, "doc_id").where("length(text) < 20000").orderBy("doc_id").select("quality", "text").collect()
    good, bad = ([[x for x in r.text.split("\n") if x.strip()] for r in rows if r.quality == q] for q in (1, 0))
    rng = np.random.default_rng(1)
    for together in (1, 2):
        found = other = put = lines = 0
        for own in good[:800]:
            source = bad[rng.integers(len(bad))]
            if len(own) >= 4 and len(source) >= together:
                first, at = rng.integers(len(source) - together + 1), rng.integers(len(own) + 1)
                text = "\n".join([*own[:at], *source[first : first + together], *own[at:]])
                boilerplate = ~rules.content_lines(rules.features_of_lines(text.encode())[0], field)
                inside = boilerplate[at : at + together].sum()
                found, put = found + inside, put + together
                other, lines = other + boilerplate.sum() - inside, lines + len(own)
        # Some lines of bad documents are plain sentences.
        assert found > 0.75 * put and other < 0.02 * lines


def test_site_quality_on_held_out_labels(spark, data_root):
    docs, fitted, held_out = _halves(spark, data_root)
    found = site.site_quality(docs, site.fit_text_classifier(docs, fitted), F.col("source"), F.col("lang"))
    good = held_out.select("doc_id", F.expr("quality = 1 AND toxic = 0").alias("good"))
    shares = found.join(good, "doc_id").groupBy("good").agg(F.avg(F.col("kept").cast("int")).alias("share"))
    share = {r.good: r.share for r in shares.collect()}
    assert share[True] > 0.98 and share[False] < 0.1


def test_small_sites_stay_near_the_level_above(spark):
    # A site of mostly bad documents, one of mostly good ones, and one with a single bad document.
    bad, good = "#$ " * 30, "plain words"
    rows = [(i, bad if i % 6 else good, "bad", None) for i in range(60)] + [(i, good if i % 6 else bad, "good", "p") for i in range(60)]
    rows.append((None, bad, "new", "p"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = site.site_quality(docs, site.TextClassifier([], [2.0, -6.0, 0, 0, 0, 0, 0]), F.col("source"), F.col("lang"))
    hosts = {round(r.host_quality, 6) for r in found.collect()}
    assert found.count() == 121 and len(hosts) == 3
    single = found.where("doc_id IS NULL").first()
    assert single.host_quality > single.text_quality


def _shrinkage(groups, above):
    """How strongly groups of probabilities shrink towards the values above them."""
    n = sum(map(len, groups))
    inside = sum(((np.array(g) - np.mean(g)) ** 2).sum() for g in groups) / max(n - len(groups), 1)
    between = sum(len(g) * (np.mean(g) - a) ** 2 for g, a in zip(groups, above)) / n - inside * len(groups) / n
    return inside / max(between, 1e-9)


def test_sites_equal_a_plain_computation(spark):
    # Made-up texts; every fifth document is alone on its host, some paths hold one document.
    rng = np.random.default_rng(3)
    rows = [(i, "# " * int(rng.integers(0, 9)) + "word " * 9, f"alone{i}" if i % 5 == 0 else f"h{i % 3}", None if i % 7 == 0 else f"p{i % 11}") for i in range(150)]
    rows += [(150, None, None, None), (151, "", "h1", "long"), (152, "# word " * 50_000, "h1", "long"), rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    docs = docs.withColumns({"text_quality": F.lit(7), "total": F.lit("x"), "documents": F.lit(None)})
    found = site.site_quality(docs, site.TextClassifier([], [2.0, -6.0, 0, 0, 0, 0, 0]), F.col("host"), F.col("path")).collect()

    where = {i: (host, path) for i, _, host, path in rows}
    p = [(r.doc_id, *where[r.doc_id], r.text_quality) for r in found]
    overall = np.mean([x[3] for x in p])
    hosts, paths = {}, {}
    for _, host, path, value in p:
        hosts.setdefault(host, []).append(value)
        paths.setdefault((host, path), []).append(value)
    by_host = _shrinkage(list(hosts.values()), [overall] * len(hosts))
    shrunk = lambda values, strength, above: (sum(values) + strength * above) / (len(values) + strength)
    host_quality = {h: shrunk(v, by_host, overall) for h, v in hosts.items()}
    by_path = _shrinkage(list(paths.values()), [host_quality[h] for h, _ in paths])
    odds = lambda x: np.log(x / (1 - x))
    assert len(found) == len(rows)
    for r in found:
        host, path = where[r.doc_id]
        others = lambda values: [v for i, v in enumerate(values) if i != values.index(r.text_quality)]
        expected = shrunk(others(paths[host, path]), by_path, shrunk(others(hosts[host]), by_host, overall))
        quality = 1 / (1 + np.exp(-odds(r.text_quality) - site.SITE_WEIGHT * (odds(expected) - odds(overall))))
        assert np.allclose(
            (r.host_quality, r.path_quality, r.quality), (host_quality[host], shrunk(paths[host, path], by_path, host_quality[host]), quality)
        )


def test_a_document_alone_on_its_site_counts_once(spark):
    rows = [(i, "# " * i + "word", f"h{i}", "p") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    found = site.site_quality(docs, site.TextClassifier([], [2.0, -6.0, 0, 0, 0, 0, 0]), F.col("host"), F.col("path"))
    assert all(abs(r.quality - r.text_quality) < 1e-9 for r in found.collect())


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    classifier = site.fit_text_classifier(docs, labels)
    assert site.site_quality(docs, classifier, F.col("source"), F.col("lang")).count() == 0
    assert not rules.fit_to_labels(docs, labels).features.any()
