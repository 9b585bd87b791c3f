"""Cell weights of the union of possibly overlapping features.

Most cells need no polygon algebra: a cell touched by one feature of a
region takes that feature's weight, and a cell fully covered by any feature
has weight 1.  Only cells that several features cover partially are sent,
grouped by cell, to a small exact computation: the covered length of vertical
lines is integrated slab by slab between all vertex and crossing abscissae,
where it is linear.  Each such group holds only the edges inside that one
cell, so it does not grow with the length of the outlines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..catalog import GRID_ORIGIN_LAT, GRID_ORIGIN_LON
from ..session import fingerprint, stored_by_content
from .geometry import MIN_WEIGHT, WEIGHTS_FORMAT, cell_weights, edge_table

_FULL = 1.0 - 1e-12


def union_area_in_unit_cell(feature: np.ndarray, x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray,
                            delta: np.ndarray) -> float:
    """Area of the union of features inside the unit square.

    Each edge runs from left to right.  ``delta`` is how often its feature
    covers the points just above it more than those just below.
    """
    feats, fidx = np.unique(feature, return_inverse=True)
    xs = [np.array([0.0, 1.0]), x1, x2]
    # Crossings between edges of different features.
    for i in range(len(feats)):
        a = np.nonzero(fidx == i)[0]
        b = np.nonzero(fidx > i)[0]
        ax1, ay1, ax2, ay2 = x1[a][:, None], y1[a][:, None], x2[a][:, None], y2[a][:, None]
        bx1, by1, bx2, by2 = x1[b][None, :], y1[b][None, :], x2[b][None, :], y2[b][None, :]
        rx, ry = ax2 - ax1, ay2 - ay1
        sx, sy = bx2 - bx1, by2 - by1
        den = rx * sy - ry * sx
        with np.errstate(divide="ignore", invalid="ignore"):
            t = ((bx1 - ax1) * sy - (by1 - ay1) * sx) / den
            u = ((bx1 - ax1) * ry - (by1 - ay1) * rx) / den
        ok = (den != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
        xs.append((ax1 + t * rx)[ok])
    bx = np.unique(np.clip(np.concatenate(xs), 0.0, 1.0))
    area = 0.0
    for a, b in zip(bx[:-1], bx[1:]):
        xm = 0.5 * (a + b)
        act = np.nonzero((x1 < xm) & (x2 > xm))[0]
        y = y1[act] + (y2[act] - y1[act]) * (xm - x1[act]) / (x2[act] - x1[act])
        order = np.argsort(y, kind="stable")
        m = np.zeros((len(y), len(feats)))
        m[np.arange(len(y)), fidx[act][order]] = delta[act][order]
        covered = (np.cumsum(m, axis=0) != 0).any(axis=1)
        # The last edge is followed by the top of the cell.
        area += (b - a) * float(np.sum(np.diff(y[order], append=1.0) * covered))
    return area


def edges_in_cells(features: DataFrame, keys: list[str], cells: DataFrame, cell_deg: float) -> DataFrame:
    """``(keys…, ix, iy, x1, y1, x2, y2, delta)``: what a cell needs to know of each feature.

    ``cells`` lists ``(keys…, ix, iy)``.  A cell receives the parts of edges
    that lie in it, in cell units from its lower left corner.  All edges
    below it are replaced by level ones on its lower side: one for how
    often the corner is covered, and one from each crossing of that side on.
    """
    e = edge_table(features, keys).where("orient <> 0")
    forward = F.col("x1") <= F.col("x2")
    x = [(F.col(c) - GRID_ORIGIN_LON) / cell_deg for c in ("x1", "x2")]
    y = [(F.col(c) - GRID_ORIGIN_LAT) / cell_deg for c in ("y1", "y2")]
    e = e.select(*keys, F.least(*x).alias("xl"), F.greatest(*x).alias("xr"), F.when(forward, y[0]).otherwise(y[1]).alias("yl"),
                 F.when(forward, y[1]).otherwise(y[0]).alias("yr"),
                 F.when(forward, F.col("orient")).otherwise(-F.col("orient")).alias("delta"))
    # Upright edges on a cell border belong to no column: the next column starts beyond them.
    first, last = F.floor("xl").cast("int"), (F.ceil("xr") - 1).cast("int")
    e = e.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("ix"))
    slope = (F.col("yr") - F.col("yl")) / F.nullif(F.col("xr") - F.col("xl"), F.lit(0.0))
    left, right = F.col("ix").cast("double"), F.col("ix") + 1.0
    pieces = e.select(
        *keys, "ix", "delta", F.greatest("xl", left).alias("xa"), F.least("xr", right).alias("xb"),
        F.when(F.col("xl") < left, F.col("yl") + slope * (left - F.col("xl"))).otherwise(F.col("yl")).alias("ya"),
        F.when(F.col("xr") > right, F.col("yl") + slope * (right - F.col("xl"))).otherwise(F.col("yr")).alias("yb"))

    # How often a corner is covered: edges that pass below it, counted per row first.
    passing = pieces.where("xa = ix AND xb > xa").groupBy(*keys, "ix", F.floor("ya").alias("row")).agg(F.sum("delta").alias("delta"))
    corners = cells.join(passing, [*keys, "ix"]).where("row < iy").groupBy(*keys, "ix", "iy").agg(F.sum("delta").alias("delta"))
    zero, one = F.lit(0.0), F.lit(1.0)
    corners = corners.select(*keys, "ix", "iy", zero.alias("x1"), zero.alias("y1"), one.alias("x2"), zero.alias("y2"), "delta")

    rows = F.sequence(F.floor(F.least("ya", "yb")).cast("int"), F.floor(F.greatest("ya", "yb")).cast("int"))
    inside = pieces.select("*", F.explode(rows).alias("iy")).join(cells, [*keys, "ix", "iy"], "left_semi")
    run = (F.col("xb") - F.col("xa")) / F.nullif(F.col("yb") - F.col("ya"), F.lit(0.0))

    def x_at(level: Column) -> Column:
        return F.least(F.greatest(F.col("xa") + run * (level - F.col("ya")), F.col("xa")), F.col("xb")) - F.col("ix")

    def end(px: str, py: str) -> tuple[Column, Column]:
        level = F.least(F.greatest(F.col(py), F.col("iy")), F.col("iy") + 1.0)
        return F.when(level == F.col(py), F.col(px) - F.col("ix")).otherwise(x_at(level)), level - F.col("iy")

    (x1, y1), (x2, y2) = end("xa", "ya"), end("xb", "yb")
    part = F.struct(x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"), F.col("delta").alias("delta"))
    crosses = (F.least("ya", "yb") < F.col("iy")) & (F.greatest("ya", "yb") >= F.col("iy"))
    level = F.struct(x_at(F.col("iy")).alias("x1"), zero.alias("y1"), one.alias("x2"), zero.alias("y2"),
                     (-F.col("delta") * F.signum(F.col("yb") - F.col("ya"))).alias("delta"))
    parts = inside.select(*keys, "ix", "iy", F.explode(F.array(part, F.when(crosses, level))).alias("e")).select(
        *keys, "ix", "iy", "e.*").where("x1 < x2")
    return parts.unionByName(corners)


def union_cell_weights(features: DataFrame, ids: list[str], feature_col: str, cell_deg: float,
                       geom: str = "geometry") -> DataFrame:
    """``(ids…, ix, iy, weight)`` of the union of each region's features."""
    s = float(cell_deg)
    spark = features.sparkSession
    # Used twice below (cell statistics and the exact cells): stored once,
    # keyed by the features' content, so reruns over the same features reuse it.
    per = stored_by_content(
        spark, lambda: cell_weights(features, [*ids, feature_col], cell_deg, geom), "feature-weights",
        [WEIGHTS_FORMAT, f"deg{float(cell_deg)}", ",".join([*ids, feature_col, geom]),
         fingerprint(features, [*ids, feature_col, geom])])
    stats = per.groupBy(*ids, "ix", "iy").agg(
        F.count("*").alias("n"), F.max("weight").alias("mx"), F.sum("weight").alias("sw"))
    simple = stats.where((F.col("n") == 1) | (F.col("mx") >= _FULL)).select(
        *ids, "ix", "iy", F.when(F.col("n") == 1, F.least(F.col("sw"), F.lit(1.0))).otherwise(1.0).alias("weight"))
    hard = stats.where((F.col("n") > 1) & (F.col("mx") < _FULL)).select(*ids, "ix", "iy")
    cells = hard.join(per.select(*ids, feature_col, "ix", "iy"), [*ids, "ix", "iy"])
    edges = edges_in_cells(features.withColumnRenamed(geom, "geometry"), [*ids, feature_col], cells, s)
    out_schema = T.StructType(
        [features.schema[c] for c in ids]
        + [T.StructField("ix", T.IntegerType()), T.StructField("iy", T.IntegerType()),
           T.StructField("weight", T.DoubleType())])

    def per_cell(pdf: pd.DataFrame) -> pd.DataFrame:
        feature = pd.factorize(pdf[feature_col], use_na_sentinel=False)[0]
        w = min(1.0, union_area_in_unit_cell(feature, *[pdf[c].to_numpy(float) for c in ("x1", "y1", "x2", "y2", "delta")]))
        out = {c: [pdf[c].iloc[0]] for c in ids}
        out.update({"ix": [pdf["ix"].iloc[0]], "iy": [pdf["iy"].iloc[0]], "weight": [w]})
        return pd.DataFrame(out)

    exact = edges.groupBy(*ids, "ix", "iy").applyInPandas(per_cell, out_schema)
    return simple.unionByName(exact).where(F.col("weight") >= MIN_WEIGHT)
