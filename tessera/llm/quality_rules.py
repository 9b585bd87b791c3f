"""Quality rules: fixed thresholds on text statistics and on a calibrated classifier.

The classifier is a logistic regression over hashed words and character
n-grams, trained on labelled rows.  A second, two-parameter regression on
rows it has not seen turns its margin into a probability, so one fixed
threshold means the same for every training run.

Null and empty texts have no words and fail the length rule.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.samples import labelled_texts
from tessera.llm.text_arrays import (code_points, hashed_features, mix, range_sums, shingle_hashes, text_chunks,
                                     word_bounds, word_hashes)

BITS = 17
GRAMS = (3,)
WINDOW = 8
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_PROBABILITY = 0.3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class QualityModel:
    weights: np.ndarray  # one per bucket
    slope: float
    offset: float

    def margin(self, texts: list[str]) -> np.ndarray:
        parts = hashed_features(texts, BITS, GRAMS, True)
        return sum(range_sums(self.weights[buckets], offsets) / np.maximum(1, np.diff(offsets))
                   for buckets, offsets in parts)

    def probability(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margin(texts) + self.offset, -30, 30)))


def train(texts: list[str], labels: list[int], epochs: int = 8, rate: float = 20.0, seed: int = 1) -> QualityModel:
    """Fit the weights on four fifths of the rows and the calibration on the rest.

    Without both labels the model gives every text probability one.
    """
    weights = np.zeros(1 << BITS, np.float32)
    if len(set(labels)) < 2:
        return QualityModel(weights, 0.0, 30.0)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    held = order[:len(order) // 5]
    fitted = order[len(order) // 5:]
    rows = []
    for text in texts:
        found = []
        for buckets, _ in hashed_features([text], BITS, GRAMS, True):
            distinct, counts = np.unique(buckets, return_counts=True)
            found.append((distinct, counts / max(1, len(buckets))))
        rows.append((np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])))
    target = np.asarray(labels, float)
    balance = np.where(target == 1, 0.5 / max(target.mean(), 1e-9), 0.5 / max(1 - target.mean(), 1e-9))
    for epoch in range(epochs):
        for i in rng.permutation(fitted):
            buckets, values = rows[i]
            error = 1 / (1 + np.exp(-np.clip(values @ weights[buckets], -30, 30))) - target[i]
            np.subtract.at(weights, buckets, (rate / (1 + epoch) * balance[i] * error * values).astype(np.float32))
    model = QualityModel(weights, 1.0, 0.0)
    return calibrate(model, model.margin([texts[i] for i in held]), target[held])


def calibrate(model: QualityModel, margin: np.ndarray, target: np.ndarray, steps: int = 50) -> QualityModel:
    """Fit probability = sigmoid(slope * margin + offset) by Newton steps, lightly held near slope 1."""
    design = np.stack([margin, np.ones_like(margin)], 1)
    goal = np.where(target == 1, 1 - 1 / (target.sum() + 2), 1 / (len(target) - target.sum() + 2))
    at = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        gradient = design.T @ (p - goal) + 0.1 * (at - [1, 0])
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        at = at - np.clip(np.linalg.solve(curve, gradient), -1, 1)
    return QualityModel(model.weights, max(float(at[0]), 0.0), float(at[1]))


def learn_rules(documents: DataFrame, labels: DataFrame, per_label: int = 1500) -> QualityModel:
    """Train on about ``per_label`` documents of each value of ``labels.quality``."""
    return train(*labelled_texts(documents, labels, "quality", per_label))


def text_counts(texts: list[str]) -> dict[str, np.ndarray]:
    """The statistics that the rules use, per text."""
    chars, offsets = code_points(texts)
    starts, ends = word_bounds(chars)
    words = word_hashes(chars, starts, ends)
    bounds = np.searchsorted(starts, offsets)
    symbols = np.isin(chars, [ord(c) for c in SYMBOLS])
    return {"n_words": np.diff(bounds), "word_chars": range_sums(ends - starts, bounds),
            "n_symbols": range_sums(symbols, offsets), "n_dup_lines": repeated_lines(chars, offsets, starts),
            "n_repeat_words": repeated_words(words, bounds)}


def repeated_lines(chars: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    ends = np.flatnonzero(chars == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    full = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[full], ends[full]
    text_of = np.searchsorted(offsets, starts, "right") - 1
    _, first = np.unique(mix(word_hashes(chars, starts, ends) + text_of.astype(np.uint64)), return_index=True)
    n_texts = len(offsets) - 1
    return np.bincount(text_of, minlength=n_texts) - np.bincount(text_of[first], minlength=n_texts)


def repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words that lie in a window of eight words found twice or more in their text."""
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= WINDOW:
        text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        windows = np.flatnonzero(text_of[:len(words) - WINDOW + 1] == text_of[WINDOW - 1:])
        hashes = mix(shingle_hashes(words, WINDOW)[windows] + text_of[windows].astype(np.uint64))
        _, index, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        twice = windows[counts[index] > 1]
        covered[twice] += 1
        covered[twice + WINDOW] -= 1
    return range_sums(np.cumsum(covered)[:-1] > 0, bounds)


def judge(spark: SparkSession, text: Column | str, model: QualityModel) -> Column:
    """Statistics, rule and verdict of a text column.

    A struct of the counts, ``base_failed`` (under 20 words, or over 30 %
    of the words in repeated windows), ``probability`` of good quality and
    ``kept`` (no failed rule and a probability of at least 0.3).
    """
    shared = spark.sparkContext.broadcast(model)
    fields = [f"{name} long" for name in COUNTS] + ["base_failed boolean", "probability double", "kept boolean"]

    @F.arrow_udf(", ".join(fields))
    def verdict(texts: pa.Array) -> pa.Array:
        runs = [(text_counts(run), shared.value.probability(run)) for run in text_chunks(texts)]
        counts = {name: np.concatenate([c[name].astype(np.int64) for c, _ in runs] + [np.zeros(0, np.int64)])
                  for name in COUNTS}
        probability = np.concatenate([p for _, p in runs] + [np.zeros(0)])
        failed = ((counts["n_words"] < MIN_WORDS)
                  | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]))
        columns = [*counts.values(), failed, probability, ~failed & (probability >= MIN_PROBABILITY)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns],
                                          names=[f.split()[0] for f in fields])

    return verdict(text)
