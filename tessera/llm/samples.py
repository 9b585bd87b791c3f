"""Bounded, repeatable training samples for the classifiers of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 1_000_000
MAX_CHARS = 10_000


def key_remainder(key: str, parts: int) -> Column:
    """CRC-32 of the key's text modulo ``parts``; splits rows into folds that never change.  Null keys give null."""
    return F.crc32(F.col(key).cast("string")) % parts


def thin_out(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of their key.

    The share kept of each label follows from its row count, so the
    sample has the same size whatever the size of the input.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect() if r[label] is not None}
    if not counts:
        return rows.limit(0)
    share = F.lit(0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), min(PARTS, per_label * PARTS // n + 1)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit(7), key), F.lit(PARTS)) < share)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_label: int) -> tuple[list[str], list]:
    """Texts and labels of a bounded sample of labelled documents.

    ``labels`` holds ``doc_id`` and ``label``; it is thinned out before it
    meets the texts, so only sampled texts are read whole.  Texts of over
    10,000 characters and null texts are left out of training (not of
    scoring).  Repeated rows cannot make the sample larger than twice its
    bound for each label.
    """
    marked = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label).distinct()
    chosen = thin_out(marked, "doc_id", label, per_label)
    texts = documents.where(F.length("text") <= MAX_CHARS).select("doc_id", "text")
    n_labels = max(1, chosen.select(label).distinct().count())
    rows = texts.join(F.broadcast(chosen.limit(2 * per_label * n_labels)), "doc_id")
    sample = rows.limit(2 * per_label * n_labels).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sample["text"].to_pylist(), sample[label].to_pylist()
