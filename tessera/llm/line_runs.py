"""Removal of lines that many documents share, with an index of sorted runs.

The index is a set of runs: tables of line hashes, sorted by hash, with
the number of documents that hold the line and the largest of their ids.
Documents arrive in batches from the largest ids to the smallest.  Each
batch is merge-anti-joined with the lines that the runs have already found
in enough documents: those are settled, since no later batch can hold a
larger id.  The rest becomes a run of its own.  When a level holds
``FAN_OUT`` runs, they are merged into one run of the next level.

Lines are compared without white space at their ends and with A-Z as a-z.
Rows that repeat a ``doc_id`` count as one document.  Rows without an id
neither count nor lose lines.  A null or empty text is one empty line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.url_rules import LOWER, UPPER
from tessera.session import scratch_path

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
FAN_OUT = 4
BATCHES = 4
LINE = ["hash", "check"]


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), UPPER, LOWER)


def text_version(text: Column) -> Column:
    """Tells apart texts that share a ``doc_id``."""
    return F.xxhash64(text)


def long_lines(documents: DataFrame) -> DataFrame:
    """Hashes of the lines long enough to be dropped, with their place in the text."""
    lines = documents.where("doc_id is not null").select(
        "doc_id", text_version(F.col("text")).alias("_version"), F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
    keys = lines.where(F.length("line") >= MIN_LENGTH).select("doc_id", "_version", "at", line_key(F.col("line")).alias("key"))
    return keys.where(F.length("key") >= MIN_LENGTH).select(
        "doc_id", "_version", "at", F.xxhash64("key").alias("hash"), F.hash("key").alias("check"))


class LineRuns:
    """The levelled runs, stored under one folder that every executor reaches."""

    def __init__(self, folder: str):
        self.folder = folder
        self.levels: list[list[DataFrame]] = [[]]

    def _store(self, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/run-{uuid.uuid4().hex[:12]}"
        rows.sortWithinPartitions(*LINE).write.parquet(path)
        return rows.sparkSession.read.parquet(path)

    def settled(self) -> DataFrame | None:
        """Lines found in enough documents.

        They are stored, so a join with them reads two plain shuffles and
        a line that very many documents hold can be split over tasks.
        """
        runs = [run for level in self.levels for run in level]
        return self._store(merge_runs(runs).where(F.col("documents") >= MIN_DOCUMENTS)) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Index one batch; its ids are smaller than those of earlier batches.

        Lines are counted first, so a very common one meets the runs as one row.
        """
        settled = self.settled()
        run = lines.groupBy(*LINE).agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("largest"))
        if settled is not None:
            run = run.join(settled.hint("merge"), LINE, "left_anti")
        self.levels[0].append(self._store(run))
        self.compact()

    def compact(self) -> None:
        """Merge the runs of every full level into one run of the next."""
        for i, level in enumerate(self.levels):
            if len(level) >= FAN_OUT:
                if i + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[i + 1].append(self._store(merge_runs(level)))
                self.levels[i] = []


def merge_runs(runs: list[DataFrame]) -> DataFrame:
    every = runs[0]
    for run in runs[1:]:
        every = every.unionByName(run)
    return every.groupBy(*LINE).agg(F.sum("documents").alias("documents"), F.max("largest").alias("largest"))


def drop_shared_lines(documents: DataFrame) -> DataFrame:
    """Drop lines of 40 characters or more found in at least five documents.

    The document with the largest id keeps them.  Returns the input's rows
    with ``text`` shortened, and ``n_lines`` (before) and ``n_dropped``;
    columns of the input with these names are replaced.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "lines", uuid.uuid4().hex[:12])
    long_lines(documents).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    bounds = sorted(set(lines.approxQuantile("doc_id", [i / BATCHES for i in range(1, BATCHES)], 0.01)), reverse=True)
    runs = LineRuns(folder)
    for low, high in zip([*bounds, None], [None, *bounds]):
        batch = lines if low is None else lines.where(F.col("doc_id") >= int(low))
        runs.add(batch if high is None else batch.where(F.col("doc_id") < int(high)))
    dropped = (lines.join(runs.settled(), LINE).where(F.col("doc_id") < F.col("largest"))
               .groupBy("doc_id", "_version").agg(F.collect_set("at").alias("_gone")))
    rows = documents.drop("n_lines", "n_dropped").withColumn("_version", text_version(F.col("text")))
    joined = rows.join(dropped, ["doc_id", "_version"], "left")
    text = F.coalesce("text", F.lit(""))
    left = F.array_join(F.filter(lines_of(text), lambda line, at: ~F.array_contains("_gone", at)), "\n")
    return joined.select(*[F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left).alias(c) if c == "text" else F.col(c)
                           for c in documents.columns if c not in ("n_lines", "n_dropped")],
                         F.size(lines_of(text)).cast("long").alias("n_lines"),
                         F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"))
