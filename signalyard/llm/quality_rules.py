"""Quality rules: counts over words and lines, and content labels per line.

A linear-chain conditional random field labels the lines of a text as content
or boilerplate; a line's label depends on its own looks and on its neighbours.
A document is kept when its most likely labelling (found by Viterbi decoding)
leaves enough of its words in content lines.

The field is fitted to documents that people have judged: lines of good documents
count as content, lines of bad ones as boilerplate.  Before that, most documents get
a line of one of the other kind, so that the field learns how labels change within
a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.sources.tables import table_path

MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_CONTENT_SHARE = 0.5
# The field is fitted to this many judged documents of each kind, none longer
# than this, in runs of this many lines.
FITTED_DOCUMENTS = 400
FITTED_CHARS = 20_000
FITTED_LINES = 32

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = b"0123456789"

COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double, kept boolean"
)


@dataclass(frozen=True)
class LineField:
    """Scores of a line's features for being content, and of one label after another."""

    features: np.ndarray
    steps: np.ndarray  # [label before, label]; 0 boilerplate, 1 content


def line_features(line: bytes, seen_before: bool) -> tuple[float, ...]:
    """Looks of one line: shares of symbols, capitals and digits among its
    characters, shouting, repeated words, a repeat of an earlier line, few words."""
    words = line.split()
    chars = len(line) or 1

    def count(kind: bytes) -> int:
        return len(line) - len(line.translate(None, kind))

    upper = count(_UPPER)
    return (
        1.0,
        min(1.0, 15 * count(SYMBOLS) / chars),
        upper / ((upper + count(_LOWER)) or 1),
        min(1.0, 15 * line.count(b"!") / chars),
        min(1.0, 3 * count(_DIGITS) / chars),
        1 - len(set(words)) / (len(words) or 1),
        float(seen_before),
        float(len(words) < 4),
    )


def features_of_lines(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Features and word count of every line with a word, and how many of these
    lines equal an earlier one."""
    seen: set[bytes] = set()
    rows, words, repeats = [], [], 0
    for line in text.split(b"\n"):
        if n := len(line.split()):
            repeated = line in seen
            repeats += repeated
            seen.add(line)
            rows.append(line_features(line, repeated))
            words.append(n)
    return np.array(rows, float).reshape(len(rows), 8), np.array(words, np.int64), repeats


def content_lines(features: np.ndarray, field: LineField) -> np.ndarray:
    """The most likely labels, TRUE for content, by Viterbi decoding."""
    scores = (features @ field.features).tolist()
    (bb, bc), (cb, cc) = field.steps.tolist()
    boiler, content, came_from = 0.0, 0.0, []
    for k, score in enumerate(scores):
        if k:
            to_boiler, to_content = content + cb >= boiler + bb, content + cc >= boiler + bc
            came_from.append((to_boiler, to_content))
            boiler, content = (
                content + cb if to_boiler else boiler + bb,
                content + cc if to_content else boiler + bc,
            )
        content += score
    label = content >= boiler
    labels = [label]
    for step in reversed(came_from):
        label = step[label]
        labels.append(label)
    return np.array(labels[::-1][: len(scores)], bool)


def _mixed_lines(documents: list[tuple[np.ndarray, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of each document's lines, with a line of a document of the other
    kind put into two of three."""
    chance = np.random.default_rng(0)
    kinds = [[features for features, good in documents if good == kind] for kind in (0, 1)]
    mixed = []
    for k, (features, good) in enumerate(documents):
        labels = np.full(len(features), good)
        if k % 3:
            other = kinds[1 - good][int(chance.integers(len(kinds[1 - good])))]
            at = chance.integers(len(features) + 1)
            features = np.insert(features, at, other[chance.integers(len(other))], axis=0)
            labels = np.insert(labels, at, 1 - good)
        mixed.append((features, labels))
    return mixed


def fit_line_field(documents: list[tuple[str, bool]], rounds: int = 300, rate: float = 0.1) -> LineField:
    """Fit to ``(text, is good)`` by gradient ascent on the likelihood of the
    labels, good and bad documents weighing the same in total."""
    size = 8
    judged = [(features_of_lines(text.encode())[0], int(good)) for text, good in documents]
    judged = [(features, good) for features, good in judged if len(features)]
    if len({good for _, good in judged}) < 2:
        return LineField(np.zeros(size), np.zeros((2, 2)))
    runs, labels, kinds = [], [], []
    for (features, line_labels), (_, good) in zip(_mixed_lines(judged), judged):
        for start in range(0, len(features), FITTED_LINES):
            runs.append(features[start : start + FITTED_LINES])
            labels.append(line_labels[start : start + FITTED_LINES])
            kinds.append(good)
    longest = max(map(len, runs))
    x = np.zeros((len(runs), longest, size))
    y = np.zeros((len(runs), longest), int)
    there = np.zeros((len(runs), longest), bool)
    for i, run in enumerate(runs):
        x[i, : len(run)], y[i, : len(run)], there[i, : len(run)] = run, labels[i], True
    kind = np.array(kinds)
    weight = np.where(kind == 1, 0.5 / (kind == 1).sum(), 0.5 / (kind == 0).sum()) / there.sum(1)
    observed = np.zeros((len(runs), 2, 2))
    for before in (0, 1):
        for label in (0, 1):
            observed[:, before, label] = ((y[:, :-1] == before) & (y[:, 1:] == label) & there[:, 1:]).sum(1)
    w, steps = np.zeros(size), np.zeros((2, 2))
    speed = np.full(size + 4, 1e-8)
    for _ in range(rounds):
        score = np.stack([np.zeros(there.shape), x @ w], axis=2)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for k in range(1, longest):
            reached = np.logaddexp.reduce(forward[:, k - 1, :, None] + steps, axis=1) + score[:, k]
            forward[:, k] = np.where(there[:, k, None], reached, forward[:, k - 1])
        for k in range(longest - 2, -1, -1):
            left = np.logaddexp.reduce(steps + (score[:, k + 1] + backward[:, k + 1])[:, None, :], axis=2)
            backward[:, k] = np.where(there[:, k + 1, None], left, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        content = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]) * there
        up = np.einsum("nl,nlf->f", weight[:, None] * (y - content), x) - 1e-3 * w
        pairs = forward[:, :-1, :, None] + steps + (score[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None]
        expected = np.exp(np.where(there[:, 1:, None, None], pairs, -np.inf)).sum(1)
        up_steps = np.einsum("n,nab->ab", weight, observed - expected) - 1e-2 * steps
        change = np.concatenate([up, up_steps.ravel()])
        speed += change**2
        change *= rate * 3 / np.sqrt(speed)
        w, steps = w + change[:size], steps + change[size:].reshape(2, 2)
    return LineField(w, steps)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three words that the text holds twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 2_000_000:  # three numbers would not fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(again)] |= again
    return int(inside.sum())


def judge(text: str | None, field: LineField) -> tuple:
    """The columns ``COUNTS`` for one text."""
    raw = (text or "").encode()
    words = raw.split()
    features, line_words, repeats = features_of_lines(raw)
    again = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * again > MOST_REPEATED_PERCENT * len(words)
    share = float(line_words[content_lines(features, field)].sum() / len(words)) if words else 0.0
    return (
        len(words),
        len(text or "") - (len(raw) - len(raw.translate(None, _SPACE))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        repeats,
        again,
        failed,
        share,
        not failed and share >= LEAST_CONTENT_SHARE,
    )


def fit_to_labels(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit the line field to documents with a ``quality`` of 1 or 0 in ``labels``:
    up to ``FITTED_DOCUMENTS`` of each, the same ones in every run."""
    labels = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    # Texts are read only once their ids are chosen.
    judged = docs.where(F.length("text") <= FITTED_CHARS).select("doc_id").join(labels, "doc_id").distinct()
    sample = []
    for quality in (0, 1):
        rows = judged.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED_DOCUMENTS)
        chosen = [r.doc_id for r in rows.collect()]
        texts = docs.where(F.col("doc_id").isin(chosen) & (F.length("text") <= FITTED_CHARS)).select("text").distinct()
        sample += [(text, bool(quality)) for text in sorted(r.text for r in texts.collect())]
    return fit_line_field(sample)


def quality_verdict(text: str | Column, field: LineField) -> Column:
    """A struct of ``COUNTS`` for a text column.

    A NULL or empty text has no words and fails.  Counts cover the whole text;
    repeated rows get the same verdict.
    """

    @F.pandas_udf(COUNTS)
    def verdicts(texts: pd.Series) -> pd.DataFrame:
        names = [c.split()[0] for c in COUNTS.split(", ")]
        return pd.DataFrame([judge(t, field) for t in texts], columns=names)

    return verdicts(text)


def quality_rules_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    field = fit_to_labels(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.select("doc_id", quality_verdict("text", field).alias("verdict")).select("doc_id", "verdict.*")
