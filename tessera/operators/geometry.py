"""Boundary geometry as Spark jobs: edges, cell weights, centroids, buffers.

Geometry is ``array<array<array<struct<x, y>>>>``: polygons, rings (the first
the outer ring, the rest holes), vertices in longitude/latitude degrees.

Cell weights are exact.  Green's theorem turns the area of a polygon inside
a cell into a sum over edges: for each grid column an edge crosses, the
integral under the edge clipped to each row of the column.  Rows fully
below an edge receive a constant share, accumulated from the top of the
column downwards by a running sum, so only the rows an edge passes through
are generated per edge.  The whole job is an explode, one shuffle by
``(region, column)`` and a window on that same partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import GRID_ORIGIN_LAT, GRID_ORIGIN_LON

EARTH_RADIUS_KM = 6371.0
MIN_WEIGHT = 1e-12
# Version of the stored weight tables; changed whenever the computation
# changes, so stored tables of an older computation are never reused.
WEIGHTS_FORMAT = "2"


def _pt(arr: Column, i: Column, field: str) -> Column:
    return arr[i][field]


def ring_table(regions: DataFrame, ids: list[str], geom: str = "geometry") -> DataFrame:
    """One row per ring: ids, poly, ring, pts, orient.

    ``orient`` is +1 or -1 so that, after multiplying, outer rings count
    positive and holes negative whatever the stored orientation.
    """
    polys = regions.select(*ids, F.posexplode(geom).alias("poly", "polygon"))
    rings = polys.select(*ids, "poly", F.posexplode("polygon").alias("ring", "pts"))
    rings = rings.where(F.size("pts") >= 3)
    n = F.size("pts")
    pts = F.col("pts")
    twice_area = F.aggregate(
        F.sequence(F.lit(0), n - 1), F.lit(0.0),
        lambda acc, i: acc + (_pt(pts, i, "x") * _pt(pts, F.pmod(i + 1, n), "y")
                              - _pt(pts, F.pmod(i + 1, n), "x") * _pt(pts, i, "y")))
    sign = F.signum(twice_area)
    orient = F.when(F.col("ring") == 0, sign).otherwise(-sign)
    return rings.withColumn("orient", orient)


def edge_table(regions: DataFrame, ids: list[str], geom: str = "geometry",
               shift: tuple[float, float] = (0.0, 0.0)) -> DataFrame:
    """One row per directed edge: ids, poly, ring, x1, y1, x2, y2, orient.

    Every ring is closed by an edge from its last vertex to its first; when
    the ring already repeats its first vertex that edge has zero length and
    adds nothing.  ``shift`` is subtracted from all coordinates.
    """
    rings = ring_table(regions, ids, geom)
    n = F.size("pts")
    pts = F.col("pts")
    dx, dy = shift
    edges = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            (_pt(pts, i, "x") - dx).alias("x1"), (_pt(pts, i, "y") - dy).alias("y1"),
            (_pt(pts, F.pmod(i + 1, n), "x") - dx).alias("x2"),
            (_pt(pts, F.pmod(i + 1, n), "y") - dy).alias("y2")))
    return (rings.select(*ids, "poly", "ring", "orient", F.explode(edges).alias("e"))
                 .select(*ids, "poly", "ring", "e.*", "orient"))


def _partial_mean_above(lo: Column, hi: Column, c: Column) -> Column:
    """Mean over a clipped edge of max(0, y - c), for y linear from lo to hi."""
    return (F.when(lo >= c, (lo + hi) / 2.0 - c)
             .when(hi <= c, F.lit(0.0))
             .otherwise((hi - c) * (hi - c) / (2.0 * (hi - lo))))


def cell_weights(regions: DataFrame, ids: list[str], cell_deg: float | str,
                 geom: str = "geometry", min_weight: float = MIN_WEIGHT) -> DataFrame:
    """``(ids…, ix, iy, weight)``: the fraction of each grid cell a region covers.

    Cell ``(ix, iy)`` spans longitude ``95 + ix*s`` to ``95 + (ix+1)*s`` and
    latitude ``-10 + iy*s`` onward.  Parts of one region must not overlap
    (they add up); weights are capped at 1.  ``cell_deg`` is the cell size
    in degrees, or the name of one of ``ids`` holding it per row, so that
    several grids are computed in one pass over the boundaries.
    """
    if isinstance(cell_deg, str):
        if cell_deg not in ids:
            raise ValueError(f"the cell size column {cell_deg!r} must be one of the ids")
        s = F.col(cell_deg)
    else:
        s = F.lit(float(cell_deg))
    e = edge_table(regions, ids, geom)
    # Work in cell units.
    X1 = (F.col("x1") - GRID_ORIGIN_LON) / s
    Y1 = (F.col("y1") - GRID_ORIGIN_LAT) / s
    X2 = (F.col("x2") - GRID_ORIGIN_LON) / s
    Y2 = (F.col("y2") - GRID_ORIGIN_LAT) / s
    e = (e.select(*ids, X1.alias("X1"), Y1.alias("Y1"), X2.alias("X2"), Y2.alias("Y2"), "orient")
          .where((F.col("X1") != F.col("X2")) & (F.col("orient") != 0)))
    xmin = F.least("X1", "X2")
    xmax = F.greatest("X1", "X2")
    pieces = e.select(
        "*", F.explode(F.sequence(F.floor(xmin), F.ceil(xmax) - 1)).alias("ix"))
    xa = F.greatest(F.least("X1", "X2"), F.col("ix").cast("double"))
    xb = F.least(F.greatest("X1", "X2"), F.col("ix").cast("double") + 1.0)
    slope = (F.col("Y2") - F.col("Y1")) / (F.col("X2") - F.col("X1"))
    ya = F.col("Y1") + slope * (xa - F.col("X1"))
    yb = F.col("Y1") + slope * (xb - F.col("X1"))
    pieces = pieces.select(
        *ids, F.col("ix").cast("int").alias("ix"),
        (xb - xa).alias("w"), F.least(ya, yb).alias("lo"), F.greatest(ya, yb).alias("hi"),
        (F.signum(F.col("X2") - F.col("X1")) * F.col("orient")).alias("sgn"),
    ).where(F.col("w") > 0)
    pieces = pieces.withColumn("row_lo", F.floor("lo").cast("int")).withColumn(
        "row_hi", F.greatest(F.floor("lo"), F.ceil("hi") - 1).cast("int"))

    # Rows an edge passes through: exact clipped integral.
    lo, hi = F.col("lo"), F.col("hi")
    partial = pieces.select(*ids, "ix", "lo", "hi", "w", "sgn",
                            F.explode(F.sequence("row_lo", "row_hi")).alias("iy"))
    r = F.col("iy").cast("double")
    partial = partial.select(
        *ids, "ix", "iy",
        (-F.col("sgn") * F.col("w") * (_partial_mean_above(lo, hi, r)
                                       - _partial_mean_above(lo, hi, r + 1.0))).alias("val"),
        F.lit(0.0).alias("step"), F.lit(True).alias("touched"))
    # Rows fully below an edge: a constant share, added by a running sum.
    steps = pieces.select(*ids, "ix", (F.col("row_lo") - 1).alias("iy"), F.lit(0.0).alias("val"),
                          (-F.col("sgn") * F.col("w")).alias("step"), F.lit(False).alias("touched"))

    # Summed per cell before anything is shuffled, so a long outline sends one row per cell and task.
    events = (partial.unionByName(steps)
              .groupBy(*ids, "ix", "iy")
              .agg(F.sum("val").alias("val"), F.sum("step").alias("step"),
                   F.max("touched").alias("touched")))
    col_w = Window.partitionBy(*ids, "ix")
    down = col_w.orderBy(F.col("iy").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.select(
        *ids, "ix", "iy", "val", "touched",
        F.sum("step").over(down).alias("full"),
        F.lead("iy").over(col_w.orderBy(F.col("iy").desc())).alias("next_iy"),
        F.min(F.when(F.col("touched"), F.col("iy"))).over(col_w).alias("bottom"))
    # The event row itself, then the untouched rows down to the next event,
    # which all hold the running sum of the rows above.
    gap = F.sequence(F.col("iy"), F.greatest(F.coalesce(F.col("next_iy") + 1, F.col("iy")), F.col("bottom")))
    rows = events.where(F.col("iy") >= F.col("bottom")).select(
        *ids, "ix", "val", "full", "iy", F.explode(gap).alias("row"))
    weight = F.when(F.col("row") == F.col("iy"), F.col("val") + F.col("full")).otherwise(F.col("full"))
    out = rows.select(*ids, "ix", F.col("row").alias("iy"), F.least(weight, F.lit(1.0)).alias("weight"))
    return out.where(F.col("weight") >= min_weight)


def dissolve_weights(weights: DataFrame, new_ids: list[str]) -> DataFrame:
    """Weights of a region made of several non-overlapping parts: sum, capped at 1."""
    return (weights.groupBy(*new_ids, "ix", "iy")
            .agg(F.least(F.sum("weight"), F.lit(1.0)).alias("weight"))
            .where(F.col("weight") >= MIN_WEIGHT))


def centroids(regions: DataFrame, ids: list[str], geom: str = "geometry") -> DataFrame:
    """Area centroid of each region, holes subtracted: ids, latitude, longitude."""
    e = edge_table(regions, ids, geom, shift=(GRID_ORIGIN_LON, GRID_ORIGIN_LAT))
    cross = (F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1")) * F.col("orient")
    agg = e.groupBy(*ids).agg(
        F.sum(cross).alias("a2"),
        F.sum((F.col("x1") + F.col("x2")) * cross).alias("cx6"),
        F.sum((F.col("y1") + F.col("y2")) * cross).alias("cy6"))
    return agg.select(
        *ids,
        (F.try_divide(F.col("cy6"), 3.0 * F.col("a2")) + GRID_ORIGIN_LAT).alias("latitude"),
        (F.try_divide(F.col("cx6"), 3.0 * F.col("a2")) + GRID_ORIGIN_LON).alias("longitude"))


def region_areas(regions: DataFrame, ids: list[str], geom: str = "geometry") -> DataFrame:
    """Plane area in square degrees of each region, holes subtracted."""
    e = edge_table(regions, ids, geom, shift=(GRID_ORIGIN_LON, GRID_ORIGIN_LAT))
    cross = (F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1")) * F.col("orient")
    return e.groupBy(*ids).agg((F.sum(cross) / 2.0).alias("area_deg2"))


def _haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2.0 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _cells_near_edges(edges: DataFrame, ids: list[str], cell_deg: float, buffer_km: float) -> DataFrame:
    """Cells whose centre lies within ``buffer_km`` of some edge."""
    s = float(cell_deg)
    dlat = buffer_km / (EARTH_RADIUS_KM * math.pi / 180.0)
    ymin = F.least("y1", "y2") - dlat
    ymax = F.greatest("y1", "y2") + dlat
    max_abs_lat = F.least(F.greatest(F.abs(ymin), F.abs(ymax)), F.lit(89.0))
    dlon = F.lit(dlat) / F.cos(F.radians(max_abs_lat))
    xmin = F.least("x1", "x2") - dlon
    xmax = F.greatest("x1", "x2") + dlon
    ix_lo = F.ceil((xmin - GRID_ORIGIN_LON) / s - 0.5).cast("int")
    ix_hi = F.floor((xmax - GRID_ORIGIN_LON) / s - 0.5).cast("int")
    iy_lo = F.ceil((ymin - GRID_ORIGIN_LAT) / s - 0.5).cast("int")
    iy_hi = F.floor((ymax - GRID_ORIGIN_LAT) / s - 0.5).cast("int")
    cand = (edges.where(ix_lo <= ix_hi).where(iy_lo <= iy_hi)
            .select(*ids, "x1", "y1", "x2", "y2",
                    F.explode(F.sequence(ix_lo, ix_hi)).alias("ix"), iy_lo.alias("iy_lo"), iy_hi.alias("iy_hi"))
            .select(*ids, "x1", "y1", "x2", "y2", "ix", F.explode(F.sequence("iy_lo", "iy_hi")).alias("iy")))
    cx = F.lit(GRID_ORIGIN_LON) + (F.col("ix") + 0.5) * s
    cy = F.lit(GRID_ORIGIN_LAT) + (F.col("iy") + 0.5) * s
    # Closest point of the segment in a local equirectangular frame, then
    # its great-circle distance to the cell centre.
    k = F.cos(F.radians(cy))
    ax, ay = (F.col("x1") - cx) * k, F.col("y1") - cy
    bx, by = (F.col("x2") - cx) * k, F.col("y2") - cy
    vx, vy = bx - ax, by - ay
    vv = vx * vx + vy * vy
    t = F.when(vv > 0, F.least(F.greatest(-(ax * vx + ay * vy) / vv, F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    px = F.col("x1") + t * (F.col("x2") - F.col("x1"))
    py = F.col("y1") + t * (F.col("y2") - F.col("y1"))
    dist = _haversine_km(cx, cy, px, py)
    return cand.where(dist <= buffer_km).select(*ids, "ix", "iy").distinct()


def _centres_inside(cells: DataFrame, edges: DataFrame, ids: list[str], cell_deg: float) -> DataFrame:
    """Cells whose centre lies inside the region (even-odd ray cast to +x)."""
    s = float(cell_deg)
    ylo = F.least("y1", "y2")
    yhi = F.greatest("y1", "y2")
    r_lo = F.ceil((ylo - GRID_ORIGIN_LAT) / s - 0.5).cast("int")
    r_hi = (F.ceil((yhi - GRID_ORIGIN_LAT) / s - 0.5) - 1).cast("int")
    rows = (edges.where((F.col("y1") != F.col("y2")) & (r_lo <= r_hi))
            .select(*ids, "x1", "y1", "x2", "y2", F.explode(F.sequence(r_lo, r_hi)).alias("iy")))
    cy = F.lit(GRID_ORIGIN_LAT) + (F.col("iy") + 0.5) * s
    xc = F.col("x1") + (cy - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    # The last column whose centre lies left of a crossing; a running sum from the right then
    # counts the crossings beyond every cell without pairing cells and crossings.
    column = (F.ceil((xc - GRID_ORIGIN_LON) / s - 0.5) - 1).cast("int")
    crossings = rows.select(*ids, "iy", column.alias("ix")).groupBy(*ids, "iy", "ix").agg(F.count("*").alias("n"))
    marked = (crossings.withColumn("asked", F.lit(False))
              .unionByName(cells.select(*ids, "iy", "ix", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked"))))
    from_right = Window.partitionBy(*ids, "iy").orderBy(F.desc("ix")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    beyond = marked.withColumn("beyond", F.sum("n").over(from_right))
    return beyond.where(F.col("asked") & (F.col("beyond") % 2 == 1)).select(*ids, "ix", "iy")


def buffered_weights(regions: DataFrame, ids: list[str], cell_deg: float, buffer_km: float,
                     geom: str = "geometry", base: DataFrame | None = None) -> DataFrame:
    """Cell weights of regions grown by ``buffer_km``.

    A cell whose centre lies inside the region or within the buffer distance
    (great-circle, sphere of radius 6371 km) of its boundary gets weight 1;
    every other cell keeps its plain covered fraction.  A buffer of zero or
    less means no buffer.
    """
    w = base if base is not None else cell_weights(regions, ids, cell_deg, geom)
    if buffer_km <= 0:
        return w
    edges = edge_table(regions, ids, geom)
    near = _cells_near_edges(edges, ids, cell_deg, buffer_km)
    partial = w.where(F.col("weight") < 1.0).select(*ids, "ix", "iy")
    inside = _centres_inside(partial.join(near, [*ids, "ix", "iy"], "left_anti"), edges, ids, cell_deg)
    ones = near.unionByName(inside).withColumn("weight", F.lit(1.0))
    return (w.unionByName(ones).groupBy(*ids, "ix", "iy").agg(F.max("weight").alias("weight"))
             .where(F.col("weight") >= MIN_WEIGHT))
