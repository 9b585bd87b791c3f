"""Cell weights, unions, centroids and buffers against independent exact geometry."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import types as T

from tessera.operators.geometry import buffered_weights, cell_weights, centroids
from tessera.operators.union import union_cell_weights

from .geometry_reference import (distance_to_rings_km, point_in_rings, polygon_cell_area, square)

GEOM = T.ArrayType(T.ArrayType(T.ArrayType(T.StructType(
    [T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]))))
LON0, LAT0 = 95.0, -10.0


def regions_df(spark, shapes, cell=1.0):
    """shapes: {region_id: [polygon: [ring: [(X, Y) in cell units]]]}."""
    rows = []
    for rid, polys in shapes.items():
        geom = [[[(LON0 + x * cell, LAT0 + y * cell) for x, y in ring] for ring in poly] for poly in polys]
        rows.append((rid, geom))
    schema = T.StructType([T.StructField("region_id", T.StringType()), T.StructField("geometry", GEOM)])
    return spark.createDataFrame(rows, schema)


def weights_of(df, key="region_id"):
    return {(r[key], r["ix"], r["iy"]): r["weight"] for r in df.collect()}


def test_worked_examples(spark):
    shapes = {
        "triangle": [[[(0, 0), (2, 0), (0, 2), (0, 0)]]],
        "holed": [[[(0, 0), (2, 0), (2, 2), (0, 2)], [(0.5, 0.5), (1.5, 0.5), (1.5, 1.5), (0.5, 1.5)]]],
        "tiny": [[[(0.125, 0.125), (0.25, 0.125), (0.25, 0.25), (0.125, 0.25)]]],
    }
    w = weights_of(cell_weights(regions_df(spark, shapes), ["region_id"], 1.0))
    assert w[("triangle", 0, 0)] == pytest.approx(1.0)
    assert w[("triangle", 1, 0)] == pytest.approx(0.5)
    assert w[("triangle", 0, 1)] == pytest.approx(0.5)
    assert ("triangle", 1, 1) not in w
    for ix in (0, 1):
        for iy in (0, 1):
            assert w[("holed", ix, iy)] == pytest.approx(0.75)
    assert w[("tiny", 0, 0)] == pytest.approx(0.015625)
    assert len([k for k in w if k[0] == "tiny"]) == 1


def test_orientation_and_repeated_closing_vertex_do_not_matter(spark):
    ccw = [(0.2, 0.3), (2.7, 0.1), (1.9, 2.2), (0.4, 1.6)]
    shapes = {"ccw": [[ccw]], "cw": [[list(reversed(ccw))]], "closed": [[ccw + [ccw[0]]]],
              "cw_hole": [[[(0, 0), (3, 0), (3, 3), (0, 3)], [(1, 1), (2, 1), (2, 2), (1, 2)]]],
              "ccw_hole": [[[(0, 0), (3, 0), (3, 3), (0, 3)], [(1, 1), (1, 2), (2, 2), (2, 1)]]]}
    w = weights_of(cell_weights(regions_df(spark, shapes), ["region_id"], 1.0))
    for key in [k for k in w if k[0] == "ccw"]:
        assert w[("cw", key[1], key[2])] == pytest.approx(w[key], abs=1e-12)
        assert w[("closed", key[1], key[2])] == pytest.approx(w[key], abs=1e-12)
    for key in [k for k in w if k[0] == "cw_hole"]:
        assert w[("ccw_hole", key[1], key[2])] == pytest.approx(w[key], abs=1e-12)
    assert ("cw_hole", 1, 1) not in w


def _random_polygon(rng, cx, cy, r, n):
    """A star-shaped (hence simple) polygon around (cx, cy)."""
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
    radii = [r * rng.uniform(0.3, 1.0) for _ in angles]
    return [(cx + q * math.cos(a), cy + q * math.sin(a)) for a, q in zip(angles, radii)]


def test_random_polygons_match_clipping(spark):
    rng = random.Random(7)
    shapes = {}
    for i in range(25):
        outer = _random_polygon(rng, rng.uniform(2, 8), rng.uniform(2, 8), rng.uniform(0.2, 3), rng.randint(3, 40))
        shapes[f"r{i}"] = [[outer]]
    cell = 0.25
    w = weights_of(cell_weights(regions_df(spark, shapes, cell=1.0), ["region_id"], cell))
    for rid, polys in shapes.items():
        ring = [(LON0 + x, LAT0 + y) for x, y in polys[0][0]]
        xs = [p[0] for p in ring]
        ys = [p[1] for p in ring]
        for ix in range(int((min(xs) - LON0) / cell) - 1, int((max(xs) - LON0) / cell) + 2):
            for iy in range(int((min(ys) - LAT0) / cell) - 1, int((max(ys) - LAT0) / cell) + 2):
                c = square(LON0 + ix * cell, LAT0 + iy * cell, LON0 + (ix + 1) * cell, LAT0 + (iy + 1) * cell)
                expect = polygon_cell_area([ring], c) / (cell * cell)
                got = w.get((rid, ix, iy), 0.0)
                assert got == pytest.approx(expect, abs=1e-9), (rid, ix, iy)


def test_multipolygon_parts_add_up(spark):
    shapes = {"two": [[[(0, 0), (1, 0), (1, 1), (0, 1)]], [[(3.5, 3.5), (4, 3.5), (4, 4), (3.5, 4)]]]}
    w = weights_of(cell_weights(regions_df(spark, shapes), ["region_id"], 1.0))
    assert w == {("two", 0, 0): pytest.approx(1.0), ("two", 3, 3): pytest.approx(0.25)}


def test_union_counts_overlap_once(spark):
    # Two overlapping squares and a triangle, all parts of one region.
    a = [(0.2, 0.2), (1.6, 0.2), (1.6, 1.4), (0.2, 1.4)]
    b = [(1.0, 0.8), (2.5, 0.8), (2.5, 2.3), (1.0, 2.3)]
    c = [(0.5, 1.0), (2.0, 1.2), (1.2, 2.8)]
    rows = [("u", 1, [[[(LON0 + x, LAT0 + y) for x, y in a]]]),
            ("u", 2, [[[(LON0 + x, LAT0 + y) for x, y in b]]]),
            ("u", 3, [[[(LON0 + x, LAT0 + y) for x, y in c]]])]
    schema = T.StructType([T.StructField("region_id", T.StringType()), T.StructField("feature_no", T.LongType()),
                           T.StructField("geometry", GEOM)])
    df = spark.createDataFrame(rows, schema)
    w = weights_of(union_cell_weights(df, ["region_id"], "feature_no", 1.0))
    # Reference by fine sampling of the union (exactness is checked by the
    # two-square case below; this bounds the three-way overlap).
    n = 400
    for ix in range(0, 3):
        for iy in range(0, 3):
            hit = 0
            for i in range(n):
                for j in range(0, n, 4):
                    x, y = ix + (i + 0.5) / n, iy + (j + 0.5) / n
                    if any(point_in_rings(x, y, [r]) for r in (a, b, c)):
                        hit += 1
            expect = hit / (n * n / 4)
            assert w.get(("u", ix, iy), 0.0) == pytest.approx(expect, abs=5e-3)


def test_union_of_shapes_along_cell_borders_is_exact(spark):
    # Corners lie on a quarter lattice, so many sides run along cell borders or each other.
    rng = random.Random(3)
    rows, covered = [], {}
    for region in range(6):
        for feature in range(7):
            x0, y0 = rng.randrange(12), rng.randrange(12)
            x1, y1 = x0 + rng.randrange(3, 9), y0 + rng.randrange(3, 9)
            hole = (x0 + 1, y0 + 1, x1 - 1, y1 - 1) if feature % 2 else (0, 0, 0, 0)
            rings = [square(x0, y0, x1, y1)] + ([square(*hole)] if feature % 2 else [])
            rows.append((str(region), feature, [[[(LON0 + x / 4, LAT0 + y / 4) for x, y in ring[::rng.choice([1, -1])]] for ring in rings]]))
            covered.setdefault(str(region), set()).update(
                (x, y) for x in range(x0, x1) for y in range(y0, y1) if not (hole[0] <= x < hole[2] and hole[1] <= y < hole[3]))
    schema = T.StructType([T.StructField("region_id", T.StringType()), T.StructField("feature_no", T.LongType()),
                           T.StructField("geometry", GEOM)])
    got = weights_of(union_cell_weights(spark.createDataFrame(rows, schema), ["region_id"], "feature_no", 1.0))
    want = Counter((region, x // 4, y // 4) for region, squares in covered.items() for x, y in squares)
    assert got == {cell: pytest.approx(n / 16, abs=1e-9) for cell, n in want.items()}


def test_union_of_two_rectangles_is_exact(spark):
    a = [(0.2, 0.2), (1.6, 0.2), (1.6, 1.4), (0.2, 1.4)]
    b = [(1.0, 0.8), (2.5, 0.8), (2.5, 2.3), (1.0, 2.3)]
    rows = [("u", 1, [[[(LON0 + x, LAT0 + y) for x, y in a]]]), ("u", 2, [[[(LON0 + x, LAT0 + y) for x, y in b]]])]
    schema = T.StructType([T.StructField("region_id", T.StringType()), T.StructField("feature_no", T.LongType()),
                           T.StructField("geometry", GEOM)])
    w = weights_of(union_cell_weights(spark.createDataFrame(rows, schema), ["region_id"], "feature_no", 1.0))
    inter = [(1.0, 0.8), (1.6, 0.8), (1.6, 1.4), (1.0, 1.4)]
    for ix in range(3):
        for iy in range(3):
            c = square(ix, iy, ix + 1, iy + 1)
            expect = (polygon_cell_area([a], c) + polygon_cell_area([b], c) - polygon_cell_area([inter], c))
            assert w.get(("u", ix, iy), 0.0) == pytest.approx(expect, abs=1e-9)


def test_centroids(spark):
    shapes = {"triangle": [[[(0, 0), (2, 0), (0, 2)]]],
              "holed": [[[(0, 0), (2, 0), (2, 2), (0, 2)], [(0.5, 0.5), (1.5, 0.5), (1.5, 1.5), (0.5, 1.5)]]],
              "tiny": [[[(0.125, 0.125), (0.25, 0.125), (0.25, 0.25), (0.125, 0.25)]]]}
    got = {r["region_id"]: (r["longitude"] - LON0, r["latitude"] - LAT0)
           for r in centroids(regions_df(spark, shapes), ["region_id"]).collect()}
    assert got["triangle"] == pytest.approx((2 / 3, 2 / 3))
    assert got["holed"] == pytest.approx((1.0, 1.0))
    assert got["tiny"] == pytest.approx((0.1875, 0.1875))


def test_buffer_matches_brute_force(spark):
    # A coastal-looking district, about 0.6 x 0.5 degrees, on the wave grid.
    ring = [(105.1, -8.2), (105.7, -8.25), (105.65, -7.7), (105.3, -7.6), (105.05, -7.9)]
    schema = T.StructType([T.StructField("region_id", T.StringType()), T.StructField("geometry", GEOM)])
    df = spark.createDataFrame([("d", [[ring]])], schema)
    s, buf = 0.25, 50.0
    base = weights_of(cell_weights(df, ["region_id"], s))
    got = weights_of(buffered_weights(df, ["region_id"], s, buf))
    for ix in range(int((104 - LON0) / s), int((107 - LON0) / s)):
        for iy in range(int((-9.5 - LAT0) / s), int((-6.5 - LAT0) / s)):
            cx, cy = LON0 + (ix + 0.5) * s, LAT0 + (iy + 0.5) * s
            d = distance_to_rings_km(cx, cy, [ring], steps=200)
            if abs(d - buf) < 1.0:
                continue
            inside = point_in_rings(cx, cy, [ring])
            expect = 1.0 if (inside or d <= buf) else base.get(("d", ix, iy), 0.0)
            assert got.get(("d", ix, iy), 0.0) == pytest.approx(expect, abs=1e-9), (ix, iy, d)


def test_zero_buffer_is_plain_weights(spark):
    ring = [(105.1, -8.2), (105.7, -8.25), (105.65, -7.7)]
    schema = T.StructType([T.StructField("region_id", T.StringType()), T.StructField("geometry", GEOM)])
    df = spark.createDataFrame([("d", [[ring]])], schema)
    assert weights_of(buffered_weights(df, ["region_id"], 0.25, 0)) == weights_of(cell_weights(df, ["region_id"], 0.25))
