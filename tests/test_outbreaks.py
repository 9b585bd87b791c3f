"""Outbreaks traced over district borders, against a plain search."""

from __future__ import annotations

import os

from tessera.plans import case_jobs, outbreak_jobs, panel_jobs
from tests.conftest import data_root


def test_outbreaks_equal_a_plain_search(spark):
    folder = os.path.join(data_root(), "sf0.1")
    clean = " ".join
    sides: dict[str, set] = {}
    for r in panel_jobs.districts(spark, folder).collect():
        for polygon in r.geometry:
            for ring in polygon:
                points = [(p.x, p.y) for p in ring]
                sides.setdefault(clean(r.region_name.lower().split()), set()).update(map(frozenset, zip(points, points[1:])))
    cases = case_jobs.cases_by_region_period(spark, folder).toPandas().fillna({"dengue_cases": 0.0})
    cases["place"] = cases["region_name"].map(lambda n: clean(n.lower().split()))
    cases = cases.drop_duplicates(["place", "period_start"])
    hit = {}
    for place, rows in cases.groupby("place"):
        for r in rows.itertuples():
            if r.dengue_cases > 0 and (rows["dengue_cases"] >= r.dengue_cases).sum() <= 10:
                hit[place, r.period_start] = r.dengue_cases
    want, left = set(), set(hit)
    while left:
        outbreak, todo = set(), [left.pop()]
        while todo:
            place, week = todo.pop()
            outbreak.add((place, week))
            near = {k for k in left if abs((k[1] - week).days) <= 7 and (k[0] == place or sides[k[0]] & sides[place])}
            left -= near
            todo += near
        week, place = min((w, p) for p, w in outbreak)
        want.add((week, place, max(w for _, w in outbreak), len({p for p, _ in outbreak}), len(outbreak), sum(hit[k] for k in outbreak)))
    got = {tuple(r) for r in outbreak_jobs.trace_dengue_outbreaks(spark, folder).collect()}
    assert got == want and any(w[3] > 1 for w in want)
