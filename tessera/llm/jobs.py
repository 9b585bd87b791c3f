"""The operators of this package applied to the tables of a folder.

Each job takes ``(spark, folder)`` and returns one row per row of its
table.  Documents are read whole; models are trained on the folder's own
labels, with fixed folds left out so that results can be verified.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (benchmark_leaks, byte_pairs, credentials, language, lattice_neighbours, line_runs,
                         near_duplicates, personal_data, quality_embeddings, quality_rules, url_rules, whitening)
from tessera.llm.samples import key_remainder

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    codec = byte_pairs.share_codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = read(spark, folder, "documents").select("doc_id", byte_pairs.encode("text", codec).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(byte_pairs.packed_ids("ids"), 256).alias("ids_sha256"),
                          F.sha2(byte_pairs.decode("ids", codec), 256).alias("decoded_sha256"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the keys is held out of training."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = key_remainder("doc_id", 5) == 0
    table = quality_embeddings.learn_quality(documents, labels.where(~held_out))
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                              quality_embeddings.quality_score(spark, "text", table).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    documents = read(spark, folder, "documents")
    model = quality_rules.learn_rules(documents, read(spark, folder, "labels"))
    return documents.select("doc_id", quality_rules.judge(spark, "text", model).alias("v")).select("doc_id", "v.*")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the keys is held out of training."""
    documents = read(spark, folder, "documents")
    held_out = key_remainder("doc_id", 4) == 2
    model = language.learn_languages(documents.where(~held_out))
    found = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                             language.identify(spark, "text", model).alias("v"))
    return found.select("doc_id", "held_out", "v.*")


def find_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans."""
    text = F.coalesce("text", F.lit(""))
    found = read(spark, folder, "documents").select("doc_id", "text", credentials.base_spans(text).alias("base"))
    linked = found.select("doc_id", "base", credentials.linked_spans(text, F.col("base")).alias("linked"))
    counts = [credentials.count_kind(F.col("base"), i).alias(f"n_{credentials.KINDS[i]}")
              for i in range(credentials.BASE_KINDS)]
    return linked.select("doc_id", *counts, F.sha2(credentials.span_text(F.col("base")), 256).alias("base_sha256"),
                         credentials.span_text(F.array_sort(F.concat("base", "linked"))).alias("spans"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides about every page's URL, and the verdict."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.rule_table(spark, URL_RULES)).drop("url")


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document before and after dropping shared lines, with a digest of what is left."""
    shortened = line_runs.drop_shared_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return shortened.select("doc_id", "n_lines", "n_dropped",
                            F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages: one row per document and item."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_leaks.find_leaks(documents, read(spark, folder, "benchmark"))
    # An outer generator: a plain one adds a filter on the list, which would search every text twice.
    return found.select("doc_id", F.inline_outer("leaks")).where("item_id is not null")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents: three-word shingles, similarity of at least 85 %."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.group_near_duplicates(documents, shingle=3, percent=85)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = personal_data.learn_field(documents)
    found = documents.select("doc_id", personal_data.find_personal_data(spark, "text", model).alias("v")).select("doc_id", "v.*")
    counts = [credentials.count_kind(F.col("base"), i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts,
                        F.sha2(credentials.span_text(F.col("base"), personal_data.KINDS), 256).alias("base_sha256"),
                        credentials.span_text(F.array_sort(F.concat("base", "added")), personal_data.KINDS).alias("spans"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of embeddings, with the number of vectors that each is linked to."""
    return lattice_neighbours.link_near_vectors(read(spark, folder, "embeddings").select("vec_id", "embedding"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's coordinates on the sixteen components that carry most variance, scaled to variance 1."""
    return whitening.whiten_embeddings(read(spark, folder, "embeddings"))
