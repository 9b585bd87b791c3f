"""Common areas of regions, and cases restated for new districts."""

from __future__ import annotations

import math
import random

import pytest

from tessera.functions.text import normalize_name
from tessera.operators.overlay import common_areas
from tessera.plans import case_jobs
from tessera.sources.boundaries import admin_regions
from tests.geometry_reference import polygon_cell_area, square

GEOMETRY = "array<array<array<struct<x:double,y:double>>>>"


def star(rng, x, y, size, corners):
    """A closed ring that does not cross itself, in a random direction."""
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(corners))
    ring = [(x + rng.uniform(0.4, 1) * size * math.cos(a), y + rng.uniform(0.4, 1) * size * math.sin(a)) for a in angles]
    ring = ring[::rng.choice([1, -1])]
    return ring + ring[:1]


def test_common_areas_equal_clipped_areas(spark):
    rng = random.Random(5)
    stars = {}
    for i in range(12):
        x, y = rng.uniform(100, 103), rng.uniform(-2, 1)
        # Angles spread evenly keep the centre inside, so the hole lies inside too.
        outer = [(x + r * math.cos(k * math.pi / 12), y + r * math.sin(k * math.pi / 12)) for k in range(24) for r in [rng.uniform(0.5, 1)]]
        stars[f"s{i}"] = [outer + outer[:1], star(rng, x, y, 0.3, 7)] if i % 2 else [outer]
    windows = {f"w{i}": square(x, y, x + rng.uniform(0.1, 2), y + rng.uniform(0.1, 2))
               for i in range(12) for x, y in [(rng.uniform(99, 103), rng.uniform(-3, 1))]}
    a = spark.createDataFrame([(k, [rings]) for k, rings in stars.items()], f"a string, geometry {GEOMETRY}")
    b = spark.createDataFrame([(k, [[w + w[:1]]]) for k, w in windows.items()], f"b string, geometry {GEOMETRY}")
    got = {(r.a, r.b): r.area for r in common_areas(a, b, "a", "b").collect()}
    want = {(i, j): polygon_cell_area(rings, w) for i, rings in stars.items() for j, w in windows.items()}
    assert sum(v > 0 for v in want.values()) > 20
    for pair, area in want.items():
        assert got.get(pair, 0.0) == pytest.approx(area, abs=1e-9), pair


def test_parts_holes_and_empty_geometries(spark):
    def ring(*corners):
        points = square(*map(float, corners))
        return points + points[:1]

    old = spark.createDataFrame([("x", [[ring(0, 0, 1, 1)]]), ("x", [[ring(1, 0, 2, 1)]]), ("none", None), ("empty", [])],
                                f"a string, geometry {GEOMETRY}")
    new = spark.createDataFrame([("whole", [[ring(0, 0, 2, 1)]]), ("holed", [[ring(0, 0, 2, 1), ring(0.5, 0.25, 1.5, 0.75)]]),
                                 ("beside", [[ring(0, 1, 2, 2)]])], f"b string, geometry {GEOMETRY}")
    got = {r.b: r.area for r in common_areas(old, new, "a", "b").collect()}
    assert got["whole"] == pytest.approx(2) and got["holed"] == pytest.approx(1.5) and got.get("beside", 0) == pytest.approx(0)


def test_restated_cases_add_up(spark, sf001):
    rows = case_jobs.restate_cases_new_districts(spark, sf001).toPandas()
    assert not rows.duplicated(["region_id", "period_start"]).any() and rows["period_start"].nunique() == 24
    old = case_jobs.cases_by_region_period(spark, sf001, frequency="monthly").toPandas()
    old["place"] = old["region_name"].map(lambda n: " ".join(n.lower().split()))
    want = old.drop_duplicates(["place", "period_start"]).groupby("period_start")["dengue_cases"].sum()
    got = rows.groupby("period_start")["dengue_cases"].sum()
    assert got.to_dict() == pytest.approx(want.to_dict())


def test_shares_of_each_old_name_add_up(spark, sf001):
    country = case_jobs.D.COUNTRY
    old = admin_regions(spark, sf001, country, 2)
    shares = case_jobs.land_shares(old, admin_regions(spark, sf001, country, 2, stored_as={"gaul_level2": "gaul_level2_split"}))
    totals = {r.region_name_key: r["sum(share)"] for r in shares.groupBy("region_name_key").sum("share").collect()}
    names = {r[0] for r in old.select(normalize_name(old.region_name)).collect()}
    assert set(totals) == names and all(t == pytest.approx(1) for t in totals.values())
    # The same edition gives every district back to itself.
    same = case_jobs.land_shares(old, old).groupBy("region_id").count().collect()
    assert {r["count"] for r in same} == {1}
