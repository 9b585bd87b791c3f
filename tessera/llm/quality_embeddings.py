"""Document quality from supervised subword embeddings.

Words and character n-grams are hashed into one table of learned vectors.
A document is the average of its vectors, and a softmax layer over that
average gives the class.  Both are trained together by stochastic gradient
descent in numpy.  Averaging and the output layer are linear, so for
scoring the two are folded into one number per bucket and class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.samples import labelled_texts
from tessera.llm.text_arrays import hashed_features, range_sums, text_chunks

BITS = 17
GRAMS = (2, 3)
SIZE = 12
CLASSES = 2


def document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the share of its features in each."""
    buckets = np.concatenate([b[o[0]:o[1]] for b, o in hashed_features([text], BITS, GRAMS, True)])
    distinct, counts = np.unique(buckets, return_counts=True)
    return distinct, (counts / max(1, len(buckets))).astype(np.float32)


def train(texts: list[str], labels: list[int], epochs: int = 6, rate: float = 1.0, seed: int = 1) -> np.ndarray:
    """Fit the embeddings; returns the folded table, a row per bucket and a column per class.

    Every class weighs the same, however rare it is.  Without both classes
    the table is all zero and every score one half.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (1 << BITS, SIZE)).astype(np.float32)
    output = np.zeros((SIZE, CLASSES), np.float32)
    share = np.bincount(labels, minlength=CLASSES) / max(1, len(labels))
    if (share == 0).any():
        return np.zeros((1 << BITS, CLASSES), np.float32)
    documents = [document_features(text) for text in texts]
    steps, done = epochs * len(texts), 0
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            buckets, weights = documents[i]
            hidden = weights @ vectors[buckets]
            logits = hidden @ output
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            error *= rate * (1 - done / steps) / (CLASSES * share[labels[i]])
            back = output @ error
            output -= np.outer(hidden, error).astype(np.float32)
            vectors[buckets] -= np.outer(weights, back).astype(np.float32)
            done += 1
    return vectors @ output


def learn_quality(documents: DataFrame, labels: DataFrame, per_label: int = 1500) -> np.ndarray:
    """Train on about ``per_label`` documents of each value of ``labels.quality``."""
    return train(*labelled_texts(documents, labels, "quality", per_label))


def quality_score(spark: SparkSession, text: Column | str, table: np.ndarray) -> Column:
    """Probability that a text is of good quality, ``double``; null and empty texts have a score too."""
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margin = shared.value[:, 1] - shared.value[:, 0]
        out = [np.zeros(0)]
        for run in text_chunks(texts):
            parts = hashed_features(run, BITS, GRAMS, True)
            total = sum(range_sums(margin[buckets], offsets) for buckets, offsets in parts)
            n = sum(np.diff(offsets) for _, offsets in parts)
            out.append(1 / (1 + np.exp(-total / np.maximum(1, n))))
        return pa.array(np.concatenate(out))

    return score(text)
