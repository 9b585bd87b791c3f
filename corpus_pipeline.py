"""Prepare a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that
the stage before it kept.  ``run`` writes every stage's result as Parquet
to shared storage and reads it back, so a lost executor costs one stage at
most.  All stages but the last return the columns of ``documents``.

    PYTHONPATH=. python -c "import corpus_pipeline as p; from tessera.session import build_session as s; \
        p.run(s(), '/data/tables').write.parquet('/data/tokens')"
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import benchmark_leaks, byte_pairs, language, line_runs, near_duplicates
from tessera.session import scratch_path

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language is in doubt; learns from the table's own ``lang``."""
    model = language.learn_languages(docs)
    # The row travels as one value, so its own columns never clash with the language found.
    found = docs.select(F.struct(*docs.columns).alias("row"), language.identify(spark, "text", model).alias("language"))
    sure = (F.col("language.lang_pred") != language.UNKNOWN) & (F.col("language.score") >= MIN_LANGUAGE_SCORE)
    return found.where(sure).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that many documents share; every document stays."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    shortened = line_runs.drop_shared_lines(docs.select("doc_id", "text", others))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast("long")
    changed = {"text": F.col("text"), "n_chars": n_chars}
    return shortened.select(*[changed.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of repeated rows."""
    copies = near_duplicates.group_near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    # The row travels as one value, so its own columns never clash with those of the search.
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    return benchmark_leaks.find_leaks(rows, benchmark).where(F.size("leaks") == 0).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids`` (tokens), ``n_tokens`` and ``intact`` (they decode to the same text), replacing columns of these names."""
    codec = byte_pairs.share_codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = docs.select(F.struct(*docs.columns).alias("row"), byte_pairs.encode_checked("text", codec).alias("tokens"))
    new = {"ids": F.col("tokens.ids"), "n_tokens": F.size("tokens.ids").cast("long"), "intact": F.col("tokens.intact")}
    return found.select(*[F.col(f"row.{c}") for c in docs.columns if c not in new], *[v.alias(c) for c, v in new.items()])


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    folder = scratch_path(spark, "corpus", uuid.uuid4().hex[:12])
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
