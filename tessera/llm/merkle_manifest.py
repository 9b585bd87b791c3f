"""Merkle manifest of a document table: one digest that proves every row.

Each row is a leaf.  The leaves of a source, in order of their ids, are
joined level by level: every run of ``fan_out`` neighbours becomes their
parent, until one node, the source's root, is left.  The roots of all
sources, in order, are joined the same way into the root of the table.  A
row's proof holds the siblings on its way up; with them anyone can compute
the root from the row alone.

Every level is one table.  A node finds its siblings by equijoins on their
computed positions, and the nodes at the head of a run then emit the
parents.  Positions come from a range-partitioned sort: a row's place in
its partition plus the rows of the partitions before it, so a very large
source is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_scratch_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WAY = "array<struct<left:string,right:string>>"


def field_text(value: Column) -> Column:
    """A value as text that cannot be mistaken for another: its UTF-8 length, a colon and itself; null is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf_digest(values: Sequence[Column]) -> Column:
    return F.sha2(F.concat(*[field_text(v) for v in values]), 256)


def _or_empty(way: str) -> Column:
    return F.coalesce(way, F.array().cast(WAY))


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def place_rows(rows: DataFrame, group: str, order: Sequence[str], path: str) -> DataFrame:
    """Number the rows of every group, and the groups, without bringing a group into one task.

    Adds ``tree`` (the group's number), ``place`` (the row's number in it)
    and ``size`` (its rows); numbers start at 0, nulls come first.
    """
    sort = [F.col(c).asc_nulls_first() for c in (group, *order)]
    parts = _store(rows.repartitionByRange(*sort).withColumn("part", F.spark_partition_id()), f"{path}/sorted")
    # One row per partition and group: at most the partitions plus the groups.
    counts = _store(parts.groupBy("part", group).agg(F.count("*").alias("rows")), f"{path}/counts")
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0))).withColumn(
        "size", F.sum("rows").over(Window.partitionBy(group)))
    # Groups are numbered in the partition that they begin in, after those of earlier partitions.
    begun = counts.where("before = 0").withColumn(
        "number", F.row_number().over(Window.partitionBy("part").orderBy(F.col(group).asc_nulls_first())))
    earlier = begun.groupBy("part").agg(F.count("*").alias("groups"))
    earlier = earlier.select("part", F.coalesce(F.sum("groups").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    trees = _store(begun.join(earlier, "part").select(F.col(group).alias("group"), (F.col("earlier") + F.col("number") - 1).alias("tree")),
                   f"{path}/trees")
    starts = _store(counts.join(trees, F.col(group).eqNullSafe(F.col("group"))).select(
        "part", F.col("group").alias("_group"), "tree", "before", "size"), f"{path}/starts")
    local = F.row_number().over(Window.partitionBy("part", group).orderBy(*sort[1:]))
    placed = parts.withColumn("_local", local).withColumnRenamed("part", "_part").join(
        starts, (F.col("_part") == F.col("part")) & F.col(group).eqNullSafe(F.col("_group")))
    return placed.withColumn("place", F.col("before") + F.col("_local") - 1).drop(
        "_part", "part", "_local", "_group", "before")


def with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add ``left`` and ``right``: the digests of a node's run before and after it, joined."""
    slot = F.pmod("place", F.lit(fan_out))
    digests = nodes.select("tree", F.col("place").alias("sibling"), "digest")
    found = nodes.withColumn("slot", slot)
    for step in range(1, fan_out):
        sibling = F.col("place").bitwiseXOR(F.lit(1)) if fan_out == 2 else (
            F.col("place") - F.col("slot") + F.pmod(F.col("slot") + step, F.lit(fan_out)))
        found = found.withColumn("sibling", sibling).join(
            digests.withColumnRenamed("digest", f"_{step}"), ["tree", "sibling"], "left").drop("sibling")
    # The sibling ``step`` slots further on lies before the node once the count wraps around.
    steps = range(1, fan_out)
    left = [F.when(F.col("slot") + s >= fan_out, F.col(f"_{s}")) for s in steps]
    right = [F.when(F.col("slot") + s < fan_out, F.col(f"_{s}")) for s in steps]
    return found.withColumn("left", F.concat_ws("", *left)).withColumn("right", F.concat_ws("", *right)).drop(
        *[f"_{s}" for s in steps])


def grow_trees(nodes: DataFrame, fan_out: int, path: str) -> tuple[DataFrame, DataFrame]:
    """Join nodes ``(tree, place, size, digest)`` level by level.

    Returns each tree's ``root`` and, for every node given, its ``way``:
    the siblings to its left and right on every level, from the bottom up.
    """
    levels = []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    roots = nodes.where("size = 1").select("tree", F.col("digest").alias("root"))
    while largest > 1:
        level = _store(with_siblings(nodes.where("size > 1"), fan_out), f"{path}/level-{len(levels)}")
        levels.append(level)
        nodes = level.where("slot = 0").select(
            "tree", F.floor(F.col("place") / fan_out).alias("place"), F.ceil(F.col("size") / fan_out).alias("size"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest"))
        roots = roots.union(nodes.where("size = 1").select("tree", F.col("digest").alias("root")))
        largest = -(-largest // fan_out)
    step = F.array(F.struct("left", "right"))
    ways = None
    for number, level in reversed(list(enumerate(levels))):
        here = level.select("tree", "place", F.floor(F.col("place") / fan_out).alias("parent"), step.alias("step"))
        if ways is None:
            ways = here.select("tree", "place", F.col("step").alias("way"))
        else:
            above = ways.select("tree", F.col("place").alias("parent"), "way")
            ways = here.join(above, ["tree", "parent"], "left").select(
                "tree", "place", F.concat("step", _or_empty("way")).alias("way"))
        if number:
            ways = _store(ways, f"{path}/ways-{number}")
    if ways is None:
        ways = nodes.limit(0).select("tree", "place", F.lit(None).cast(WAY).alias("way"))
    return _store(roots, f"{path}/roots"), ways


def fold(digest: Column, way: Column) -> Column:
    """The root that a digest and its siblings lead to."""
    return F.aggregate(way, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_text(way: Column) -> Column:
    """All siblings from the bottom up, left to right, as one text."""
    return F.array_join(F.transform(way, lambda step: F.concat(step["left"], step["right"])), "")


def build_manifest(documents: DataFrame, fan_out: int = 3, received: str = "text") -> DataFrame:
    """One row per document: ``doc_id, leaf, subroot, root, way`` and ``received_leaf``.

    ``way`` holds the siblings on each level up to the root.  ``received``
    names the column with the text as another copy of the table holds it;
    ``received_leaf`` is the digest of the row with that text.  Null values
    are fields of their own; rows that repeat an id, or have none, are
    leaves of their own, ordered by their digest.  An empty table gives an
    empty result.
    """
    path = new_scratch_folder(documents.sparkSession, "merkle")
    leaves = documents.select("doc_id", "source", leaf_digest([F.col(c) for c in FIELDS]).alias("digest"),
                              leaf_digest([F.col(received if c == "text" else c) for c in FIELDS]).alias("received_leaf"))
    placed = _store(place_rows(leaves, "source", ["doc_id", "digest"], f"{path}/leaves").drop("source"), f"{path}/placed")
    subroots, ways = grow_trees(placed.select("tree", "place", "size", "digest"), fan_out, f"{path}/sources")
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                           F.lit(subroots.count()).cast("long").alias("size"), F.col("root").alias("digest"))
    roots, top_ways = grow_trees(tops, fan_out, f"{path}/table")
    root = roots.first()
    top = _store(subroots.select("tree", F.col("root").alias("subroot")).join(
        top_ways.select(F.col("place").alias("tree"), F.col("way").alias("top_way")), "tree", "left"), f"{path}/tops")
    return placed.join(ways, ["tree", "place"], "left").join(top, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root and root["root"]).cast("string").alias("root"),
        F.concat(_or_empty("way"), _or_empty("top_way")).alias("way"), "received_leaf")


def verify_copy(documents: DataFrame, received: str, fan_out: int = 3) -> DataFrame:
    """Check the texts of a copy, held in the column ``received``, against the manifest of ``documents``.

    Adds to ``build_manifest`` the siblings as one text (``proof``), the
    root that the received row leads to (``folded_root``) and whether that
    is the table's root (``verified``).
    """
    rows = build_manifest(documents, fan_out, received)
    return rows.withColumn("proof", proof_text(F.col("way"))).withColumn(
        "folded_root", fold(F.col("received_leaf"), F.col("way"))).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
