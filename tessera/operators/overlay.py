"""Areas that two sets of regions have in common.

A point lies inside an outline if the edges above it, counted with their
direction, do not cancel out.  So the area inside two outlines is the sum,
over pairs of their edges, of the integral of the lower of the two edges.
Outlines are cut into narrow columns first: each then has a few edges per
column, and only outlines that meet in a column are paired.  The number of
pairs therefore grows with the length of the outlines, not with its square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .geometry import edge_table

COLUMN_DEG = 0.02  # width of a column
TILE_DEG = 0.5  # height of the tiles in which the outlines of a column are looked up


def _column_edges(regions: DataFrame, region_id: str, width: float) -> DataFrame:
    """Edges cut at column borders; ``y1`` and ``y2`` are heights at the left and right end."""
    column = F.explode(F.sequence(F.floor(F.least("x1", "x2") / width), F.floor(F.greatest("x1", "x2") / width))).alias("column")
    edges = edge_table(regions, [region_id]).where("x1 <> x2 AND orient <> 0").select("*", column)
    left = F.greatest(F.least("x1", "x2"), F.col("column") * width)
    right = F.least(F.greatest("x1", "x2"), (F.col("column") + 1) * width)
    slope = (F.col("y2") - F.col("y1")) / (F.col("x2") - F.col("x1"))
    return edges.select(
        region_id, "column", left.alias("left"), right.alias("right"), slope.alias("slope"),
        (F.col("y1") + slope * (left - F.col("x1"))).alias("y1"), (F.col("y1") + slope * (right - F.col("x1"))).alias("y2"),
        (F.signum(F.col("x2") - F.col("x1")) * F.col("orient")).alias("side")).where("left < right")


def _slices(regions: DataFrame, region_id: str, width: float, height: float) -> DataFrame:
    """All edges of a region in one column, repeated for every tile that they span."""
    edge = F.struct("left", "right", "slope", "y1", "side")
    slices = _column_edges(regions, region_id, width).groupBy(region_id, "column").agg(
        F.collect_list(edge).alias("edges"), F.floor(F.min(F.least("y1", "y2")) / height).alias("lowest"),
        F.floor(F.max(F.greatest("y1", "y2")) / height).alias("highest"))
    return slices.select(region_id, "column", "edges", "lowest", F.explode(F.sequence("lowest", "highest")).alias("tile"))


def common_areas(first: DataFrame, second: DataFrame, first_id: str, second_id: str,
                 width: float = COLUMN_DEG, height: float = TILE_DEG) -> DataFrame:
    """``(first_id, second_id, area)`` in square degrees for all regions that may share land.

    Both tables have a ``geometry``; the id columns need different names.
    Several rows of one id count as parts of one region and must not
    overlap.  Outlines that only come near each other get an area of about
    zero, so compare it with a least area.
    """
    a = _slices(first.select(F.col(first_id).alias("first"), "geometry"), "first", width, height)
    b = _slices(second.select(F.col(second_id).alias("second"), "geometry"), "second", width, height)
    a = a.withColumnsRenamed({"edges": "a_edges", "lowest": "a_lowest"})
    b = b.withColumnsRenamed({"edges": "b_edges", "lowest": "b_lowest"})
    # Two outlines can span several tiles together; they are paired in the lowest of these.
    pairs = a.join(b, ["column", "tile"]).where(F.col("tile") == F.greatest("a_lowest", "b_lowest"))
    pairs = pairs.select("first", "second", F.explode("a_edges").alias("a"), "b_edges").select(
        "first", "second", "a", F.explode("b_edges").alias("b"))
    pairs = pairs.select("*", F.greatest("a.left", "b.left").alias("left"), F.least("a.right", "b.right").alias("right")).where("left < right")
    ends = {f"{e}_{at}": F.col(f"{e}.y1") + F.col(f"{e}.slope") * (F.col(at) - F.col(f"{e}.left")) for e in "ab" for at in ("left", "right")}
    pairs = pairs.withColumns(ends)
    d1, d2 = F.col("a_left") - F.col("b_left"), F.col("a_right") - F.col("b_right")
    # Mean distance of the two edges, which may cross.
    apart = F.when(d1 * d2 >= 0, F.abs(d1 + d2) / 2).otherwise((d1 * d1 + d2 * d2) / (2 * (F.abs(d1) + F.abs(d2))))
    lower = (F.col("a_left") + F.col("a_right") + F.col("b_left") + F.col("b_right")) / 4 - apart / 2
    area = F.col("a.side") * F.col("b.side") * lower * (F.col("right") - F.col("left"))
    return pairs.groupBy(F.col("first").alias(first_id), F.col("second").alias(second_id)).agg(F.sum(area).alias("area"))
