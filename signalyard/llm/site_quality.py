"""Document quality from the text itself and from the site that it comes from.

A classifier gives each document evidence from its text.  A site's documents say
something about each other, so hosts, and paths within hosts, get posteriors too:
the mean of their documents' probabilities, shrunk towards the level above (path
to host, host to all documents).  How strongly a level shrinks follows from how
much its groups differ, which is estimated from the groups' totals.  Small sites
stay near the level above; large ones speak for themselves.  A document's final
probability adds to its own log-odds those of its path without it, relative to all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.sources.storage import checkpoint_root
from signalyard.sources.tables import table_path

# The classifier is fitted to at most this many labelled documents.
FITTED_DOCUMENTS = 20_000
# Words that stand out in rejected documents: the clearest ones, each in several
# labelled documents and this many standard deviations above what is usual.
MOST_MARKERS = 200
MARKER_DOCUMENTS = 5
MARKER_DEVIATIONS = 5.0
# A site moves a document's log-odds by this share of its own.
SITE_WEIGHT = 0.5
# Documents below this probability of being good are not kept.
LEAST_QUALITY = 0.3
_CLEAR = 1e-4


@dataclass(frozen=True)
class TextClassifier:
    markers: list[str]
    weights: list[float]


def _words(text: Column) -> Column:
    """Different lower-case words of letters."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))


def _share(text: Column, characters: str, scale: float) -> Column:
    left = F.translate(text, characters, "")
    return F.least(F.lit(1.0), scale * (1 - F.length(left) / F.greatest(F.length(text), F.lit(1))))


def text_features(text: Column, markers: list[str]) -> Column:
    """Looks of a whole text, each from 0 to 1; the first is always 1."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    marked = F.array(*[F.lit(m) for m in markers]).cast("array<string>")
    length = F.size(F.split(text, " "))
    return F.array(
        F.lit(1.0),
        _share(text, "#*$%&|<>", 5),
        _share(text, capitals, 2),
        _share(text, "!", 5),
        1 - F.size(F.array_distinct(F.split(text, " "))) / length,
        F.least(F.lit(1.0), 20 / length),
        F.least(F.lit(1.0), F.size(F.array_intersect(_words(text), marked)) / 2),
    )


def marker_words(judged: DataFrame) -> list[str]:
    """Words that rejected documents of ``judged`` (``text``, ``good``) hold much
    more often than accepted ones."""
    rate = judged.agg(F.avg(1 - F.col("good"))).first()[0] or 0.0
    if not 0 < rate < 1:
        return []
    held = judged.select(F.explode(_words(F.col("text"))).alias("word"), "good").where("word <> ''")
    usual = F.col("documents") * rate
    counted = (
        held.groupBy("word")
        .agg(F.count(F.lit(1)).alias("documents"), F.sum(1 - F.col("good")).alias("rejected"))
        .where(F.col("documents") >= MARKER_DOCUMENTS)
        .withColumn("deviations", (F.col("rejected") - usual) / F.sqrt(usual * (1 - rate)))
        .where(F.col("deviations") >= MARKER_DEVIATIONS)
    )
    return [r.word for r in counted.orderBy(F.desc("deviations"), "word").limit(MOST_MARKERS).collect()]


def fit_logistic(features: np.ndarray, good: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, with both labels
    weighing the same and a small penalty."""
    share = good.mean()
    weight = np.where(good == 1, 0.5 / share, 0.5 / (1 - share)) / len(good)
    w = np.zeros(features.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-features @ w))
        slope = features.T @ (weight * (good - p)) - 1e-3 * w
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(len(w))
        w += np.linalg.solve(curve, slope)
    return w


def fit_text_classifier(docs: DataFrame, labels: DataFrame) -> TextClassifier:
    """Fit to documents whose label says ``quality`` 1 and ``toxic`` 0 against the
    other labelled ones.  Without both kinds, every document gets even odds."""
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    labels = labels.where("quality IS NOT NULL").select(F.col("doc_id").alias("_id"), good.alias("good"))
    # Ids are chosen first, so that no other text leaves the task that reads it.
    chosen = F.broadcast(labels.orderBy(F.xxhash64("_id"), "good").limit(FITTED_DOCUMENTS))
    judged = docs.join(chosen, F.col("doc_id") == F.col("_id")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "good")
    markers = marker_words(judged)
    sample = judged.select("doc_id", "good", text_features(F.col("text"), markers).alias("features"))
    rows = sample.orderBy(F.xxhash64("doc_id"), "features").limit(FITTED_DOCUMENTS).collect()
    y = np.array([r.good for r in rows])
    if len(set(y.tolist())) < 2:
        return TextClassifier(markers, [0.0] * 7)
    return TextClassifier(markers, fit_logistic(np.array([r.features for r in rows], float), y).tolist())


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(_CLEAR), F.least(F.lit(1 - _CLEAR), p))
    return F.log(p / (1 - p))


def _shrunk(total: Column, documents: Column, strength: float, above: Column) -> Column:
    """Mean probability of a group's documents, shrunk towards the level above, which is
    all there is without documents."""
    return F.coalesce(F.try_divide(total + strength * above, documents + strength), above)


def _strength(groups: DataFrame, above: Column) -> float:
    """For how many documents the level above counts; very many if groups do not differ.
    ``groups`` has ``documents``, ``total`` and ``squares`` per group."""
    n, mean = F.col("documents"), F.col("total") / F.col("documents")
    inside = F.sum(F.col("squares") - F.col("total") * mean) / F.greatest(F.sum(n - 1), F.lit(1))
    between = F.sum(n * (mean - above) ** 2) / F.sum(n) - inside * F.count(F.lit(1)) / F.sum(n)
    return groups.agg(inside / F.greatest(between, F.lit(1e-9))).first()[0] or 0.0


def site_quality(docs: DataFrame, classifier: TextClassifier, host: Column, path: Column) -> DataFrame:
    """``doc_id``, ``text_quality``, ``host_quality``, ``path_quality`` and
    ``quality`` (all from 0 to 1) and ``kept`` for every row of ``docs``.

    A NULL ``host`` or ``path`` is a site of its own; a NULL text counts as an
    empty one.  Repeated rows count as often as they occur.
    """
    features = text_features(F.coalesce("text", F.lit("")), classifier.markers)
    weights = F.array(*[F.lit(w) for w in classifier.weights])
    score = F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    rows = docs.select(
        "doc_id", F.to_json(F.struct(host.alias("h"))).alias("host"), F.to_json(F.struct(path.alias("p"))).alias("path"),
        (1 / (1 + F.exp(-score))).alias("text_quality"),
    ).checkpoint()
    p = F.col("text_quality")
    paths = rows.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(p).alias("total"), F.sum(p * p).alias("squares")
    ).checkpoint()
    sums = [F.sum(c).alias(c) for c in ("documents", "total", "squares")]
    overall = F.lit((paths.agg(F.sum("total") / F.sum("documents")).first()[0]) or 0.5)
    hosts = paths.groupBy("host").agg(*sums).checkpoint()
    host_strength = _strength(hosts, overall)
    n, total, host_n, host_total = map(F.col, ("documents", "total", "host_documents", "host_total"))
    host_quality = _shrunk(host_total, host_n, host_strength, overall)
    sites = paths.join(hosts.select("host", F.col("documents").alias("host_documents"), F.col("total").alias("host_total")), "host")
    sites = sites.checkpoint()
    path_strength = _strength(sites, host_quality)
    # What the site's other documents say, as this one's text speaks for itself.
    others = _shrunk(total - p, n - 1, path_strength, _shrunk(host_total - p, host_n - 1, host_strength, overall))
    odds = _log_odds(p) + SITE_WEIGHT * (_log_odds(others) - _log_odds(overall))
    return rows.join(sites, ["host", "path"]).select(
        "doc_id", "text_quality", host_quality.alias("host_quality"),
        _shrunk(total, n, path_strength, host_quality).alias("path_quality"), (1 / (1 + F.exp(-odds))).alias("quality")
    ).withColumn("kept", F.col("quality") >= LEAST_QUALITY)


def site_quality_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with its source as the host and its language as
    the path within it."""
    checkpoint_root(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    classifier = fit_text_classifier(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return site_quality(docs, classifier, F.col("source"), F.col("lang"))
