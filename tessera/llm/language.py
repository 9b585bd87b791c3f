"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log probabilities, a row per n-gram bucket and
a column per language.  It is learned from a bounded sample of labelled
texts and sent to the executors, where a batch of texts is a sparse count
matrix whose product with the log probabilities gives the scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.samples import MAX_CHARS, thin_out
from tessera.llm.text_arrays import hashed_features, range_sums, text_chunks

BITS = 16
GRAMS = (2, 3)
UNKNOWN = "und"
#: How much a text's average log-likelihood ratio counts towards its score:
#: as if it had this many independent n-grams.
EVIDENCE = 30


@dataclass
class LanguageModel:
    languages: list[str]
    log_probs: np.ndarray  # buckets x languages

    @classmethod
    def learn(cls, texts: list[str], languages: list[str]) -> LanguageModel:
        names = sorted(set(languages))
        counts = np.ones((1 << BITS, max(1, len(names))))
        column = {name: i for i, name in enumerate(names)}
        for text, language in zip(texts, languages):
            for buckets, _ in hashed_features([text], BITS, GRAMS, False):
                counts[:, column[language]] += np.bincount(buckets, minlength=1 << BITS)
        return cls(names, np.log(counts / counts.sum(0)).astype(np.float32))

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text, and its share of the evidence."""
        total, n = 0.0, 0
        for buckets, offsets in hashed_features(texts, BITS, GRAMS, False):
            total = total + np.stack([range_sums(column[buckets], offsets) for column in self.log_probs.T], 1)
            n = n + np.diff(offsets)[:, None]
        mean = total / n
        weight = np.exp(EVIDENCE * (mean - mean.max(1, keepdims=True)))
        return mean.argmax(1), weight.max(1) / weight.sum(1)


def learn_languages(documents: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Learn from about ``per_language`` texts of each value of ``lang``; null languages and texts teach nothing."""
    known = documents.where(F.col("lang").isNotNull() & (F.length("text") <= MAX_CHARS))
    n_languages = max(1, known.select("lang").distinct().count())
    rows = thin_out(known, "doc_id", "lang", per_language).select("text", "lang")
    sample = rows.limit(2 * per_language * n_languages).toArrow()
    return LanguageModel.learn(sample["text"].to_pylist(), sample["lang"].to_pylist())


def identify(spark: SparkSession, text: Column | str, model: LanguageModel) -> Column:
    """Language of a text column: ``struct<lang_pred string, score double>``.

    ``und`` with score 0 where the text is null or has no letter, and for
    every text if no language was learned.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def language_of(texts: pa.Array) -> pa.Array:
        known = shared.value
        index, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for run in text_chunks(texts) if known.languages else ():
            best, share = known.predict(run)
            index.append(best)
            score.append(share)
        names = pa.array(known.languages, pa.string()).take(pa.array(np.concatenate(index)))
        scores = pa.array(np.concatenate(score))
        if not known.languages:
            names, scores = pa.nulls(len(texts), pa.string()), pa.nulls(len(texts), pa.float64())
        written = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        return pa.StructArray.from_arrays([pc.fill_null(pc.if_else(written, names, UNKNOWN), UNKNOWN),
                                           pc.fill_null(pc.if_else(written, scores, 0.0), 0.0)],
                                          names=["lang_pred", "score"])

    return language_of(text)
