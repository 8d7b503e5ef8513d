"""Quality rules: counts that any text must meet, then a trained n-gram classifier.

The classifier is a logistic regression on hashed word and character n-grams.
It is trained on a bounded sample of labelled documents, its scores are turned
into probabilities on labelled documents that it has not seen, and every text
is then scored in Arrow batches against one fixed threshold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.tables import ready_workers
from peerlens.llm.text import code_points, grams, mix, word_bounds, word_hashes

SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEAT_PERCENT, WINDOW = 10, 20, 5
BUCKET_BITS = 16
# Labelled documents that the classifier is fitted on, at most; a quarter of them calibrates it.
SAMPLE_DOCS = 3000
MIN_PROBABILITY = 0.5
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_STEPS, _RATE, _PENALTY = 120, 0.3, 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Bucket weights, and the slope and offset that turn a score into a probability of good quality."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, points: np.ndarray, words: np.ndarray) -> float:
        score = sum(float(self.weights[b].mean()) for b in ngram_buckets(points, words) if len(b))
        return float(1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -50, 50))))


def ngram_buckets(points: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all word 1- and 2-grams, and of all character 3- and 4-grams."""
    letters = mix(points.astype(np.uint64))
    kinds = ((words, grams(words, 2)), (grams(letters, 3), grams(letters, 4)))
    # The first bit tells words from characters, so that neither kind drowns the other.
    return tuple(
        ((np.concatenate(k) >> np.uint64(65 - BUCKET_BITS)) + np.uint64(i << (BUCKET_BITS - 1))).astype(np.int64)
        for i, k in enumerate(kinds)
    )


def text_counts(text: str, words: np.ndarray) -> tuple[int, int, int]:
    """Symbols, repeated lines, and words that lie in a repeated window of five words."""
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    windows = grams(words, WINDOW)
    repeated = 0
    if len(np.unique(windows)) < len(windows):  # equal hashes are looked at again as words
        parts = _WORD.findall(text)
        runs = list(zip(*(parts[k:] for k in range(WINDOW))))
        seen = Counter(runs)
        inside = np.zeros(len(parts) + 1, np.int64)
        for start, run in enumerate(runs):
            if seen[run] > 1:
                inside[start] += 1
                inside[start + WINDOW] -= 1 if start + WINDOW <= len(parts) else 0
        repeated = int((np.cumsum(inside)[: len(parts)] > 0).sum())
    return symbols, len(lines) - len(set(lines)), repeated


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct buckets of each labelled text and their shares of its n-grams."""
    for batch in batches:
        buckets, shares = [], []
        for text in batch.column("text"):
            points = code_points(text.as_py() or "")
            found = ngram_buckets(points, word_hashes(points, *word_bounds(points)))
            both = [np.unique(b, return_counts=True) for b in found if len(b)]
            buckets.append(np.concatenate([b for b, _ in both] or [np.zeros(0)]).astype(np.int32))
            shares.append(np.concatenate([n / n.sum() for _, n in both] or [np.zeros(0)]).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("part"), batch.column("good"), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
            ["part", "good", "buckets", "shares"],
        )


def fit(documents: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Train and calibrate the classifier on at most ``sample_docs`` labelled documents.

    The sample is drawn by a hash of the id, so it is the same on every run.
    Without labels of both kinds every text gets probability 1.
    """
    labelled = (
        labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("good"))
        .withColumn("part", F.xxhash64("doc_id")).orderBy("part", "doc_id").limit(sample_docs)
    )
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(labelled), "doc_id")
        .select("part", "good", "text")
        .mapInArrow(_features, "part long, good int, buckets array<int>, shares array<float>")
        .toArrow()
    )
    good = rows["good"].to_numpy()
    if len(set(good)) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, 50.0)
    order = np.argsort(rows["part"].to_numpy(), kind="stable")
    held = np.zeros(len(good), bool)
    held[order[::4]] = True
    if len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        held = np.zeros(len(good), bool)
    parts = _in_parts(rows)
    del rows
    weights = _descend(parts, good, ~held)
    scores = _scores(parts, weights)
    slope, offset = _calibrate(scores, good, held if held.any() else ~held)
    return QualityModel(weights.astype(np.float32), slope, offset)


def _in_parts(rows: pa.Table) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The entries of 200 documents at a time: their number, then document, bucket and share of each entry.  Keeps later steps small."""
    parts = []
    for batch in rows.select(["buckets", "shares"]).to_batches(max_chunksize=200):
        sizes = batch.column("buckets").value_lengths().to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        bucket = batch.column("buckets").flatten().to_numpy().astype(np.uint16)
        parts.append((len(sizes), owner, bucket, batch.column("shares").flatten().to_numpy().copy()))
    return parts


def _scores(parts, weights: np.ndarray) -> np.ndarray:
    return np.concatenate([np.bincount(owner, weights[bucket] * share, n) for n, owner, bucket, share in parts])


def _descend(parts, good: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Logistic regression by gradient steps scaled for each bucket."""
    size = 1 << BUCKET_BITS
    weights, squares = np.zeros(size), np.full(size, 1e-12)
    balance = np.where(good == 1, 0.5 / max(1, good[used].sum()), 0.5 / max(1, (1 - good)[used].sum())) * used
    starts = np.cumsum([0, *(part[0] for part in parts)])
    bias = 0.0
    for _ in range(_STEPS):
        error = (1 / (1 + np.exp(-np.clip(_scores(parts, weights) + bias, -50, 50))) - good) * balance
        slope = _PENALTY * weights
        for start, (_, owner, bucket, share) in zip(starts, parts):
            slope += np.bincount(bucket, error[start + owner] * share, size)
        squares += slope**2
        weights -= _RATE * slope / np.sqrt(squares)
        bias -= error.sum()
    return weights


def _calibrate(scores, good, used) -> tuple[float, float]:
    """Fit P(good) = sigmoid(slope * score + offset) by Newton steps, with smoothed targets."""
    x, y = scores[used], good[used]
    up, down = y.sum(), len(y) - y.sum()
    target = np.where(y == 1, (up + 1) / (up + 2), 1 / (down + 2))
    scale = max(float(np.abs(x).max()), 1e-9)
    design = np.column_stack([x / scale, np.ones(len(x))])
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -50, 50)))
        bend = (design * (p * (1 - p) + 1e-6)[:, None]).T @ design + 1e-6 * np.eye(2)
        line = line - np.clip(np.linalg.solve(bend, design.T @ (p - target) + 1e-6 * line), -5, 5)
    return float(line[0] / scale), float(line[1])


def _judge_text(model: QualityModel, text: str | None) -> tuple[int, int, int, int, int, bool, float]:
    """The values of ``_JUDGED`` for one text."""
    text = text or ""
    points = code_points(text)
    starts, ends = word_bounds(points)
    words = word_hashes(points, starts, ends)
    symbols, lines, repeated = text_counts(text, words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(words)
    return len(words), int((ends - starts).sum()), symbols, lines, repeated, failed, model.probability(points, words)


def _judge(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_judge_text(model, text.as_py()) for text in batch.column("text")]
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in batch.schema.names if c != "text"] + [pa.array(c, k) for c, k in zip(columns, kinds)],
                [c for c in batch.schema.names if c != "text"] + _JUDGED,
            )

    return run


_JUDGED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "probability"]


def quality_rules(documents: DataFrame, labels: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Counts and verdict for every document.

    Returns ``doc_id``, the counts, ``base_failed`` (fewer than 10 words, or
    more than a fifth of them in repeated windows of five), ``kept`` (passes
    the counts and the classifier finds good quality at least
    ``min_probability`` likely) and that ``probability``.  A null text counts
    as empty and fails; repeated rows are judged alike; other columns are
    ignored; labels without a document, or null, are ignored.
    """
    ready_workers(documents.sparkSession)
    model = fit(documents, labels)
    judged = documents.select("doc_id", "text").mapInArrow(
        _judge(model),
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, base_failed boolean, probability double",
    )
    kept = ~F.col("base_failed") & (F.col("probability") >= min_probability)
    return judged.select("doc_id", *_JUDGED[:-1], kept.alias("kept"), "probability")


def good_documents(documents: DataFrame, labels: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The documents that ``quality_rules`` keeps, with all their columns.

    Judges and filters in one pass, so no text is shuffled.  Rows without a
    ``doc_id`` are judged like all others.
    """
    ready_workers(documents.sparkSession)
    model = fit(documents, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts = [_judge_text(model, text.as_py())[-2:] for text in batch.column("text")]
            yield batch.filter(pa.array([not failed and chance >= min_probability for failed, chance in verdicts], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
