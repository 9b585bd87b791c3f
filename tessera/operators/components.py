"""Connected components of a graph held as an edge table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_path


def _stored(edges: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    edges.write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def _digest(edges: DataFrame) -> tuple:
    h = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(h), F.sum(F.shiftright(h, 20))).first())


def _hang(pairs: DataFrame) -> DataFrame:
    """Point every neighbour of a node, and the node, at the smallest of them."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    moved = pairs.join(least, "node")
    return (moved.select(F.col("other").alias("a"), F.col("least").alias("b"))
            .union(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).where("a > b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node: ``(node, component)`` from edges ``(a, b)`` of long ids.

    Alternates two steps until the edges no longer change: every node's
    larger neighbours move to its smallest neighbour, then its smaller
    ones do.  The edges become stars around the smallest ids, in a number
    of steps that grows with the logarithm of the longest path.  Each step
    is a table on shared storage, so lost executors cost one step at most.
    """
    folder = scratch_path(edges.sparkSession, "components", uuid.uuid4().hex[:12])
    edges = _stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), folder)
    before = None
    while before != (now := _digest(edges)):
        before = now
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        larger = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("a"), F.col("least").alias("b")).where("a > b").distinct())
        edges = _stored(_hang(larger.select(F.col("a").alias("node"), F.col("b").alias("other"))), folder)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
