"""Custom-area requests, the panel refresh, the strategy switch and lagged correlations."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import outbreak_jobs, panel_jobs, refresh
from tessera.plans.panel import PanelRequest, group_panel, stored_weights
from tessera.sources.observations import read_observations

JAN = (dt.date(2023, 1, 1), dt.date(2023, 1, 31))


def box(x: float, y: float, w: float, h: float) -> dict:
    ring = [[x, y], [x + w, y], [x + w, y + h], [x, y + h], [x, y]]
    return {"type": "Polygon", "coordinates": json.dumps([ring])}


@pytest.fixture
def made_tables(spark, tmp_path):
    """Made-up villages around the cells (0, 0) and (1, 0) of each grid, with one observation per cell."""
    villages = [
        # Two overlapping halves: together the cells (0, 0) and (1, 0) of the climate grid, once each.
        (1, "North", " Ana ", box(95.0, -10.0, 0.3, 0.25)), (2, "North", "Ana", box(95.2, -10.0, 0.3, 0.25)),
        (3, "North\t", "Bea", box(95.0, -10.0, 0.25, 0.25)),
        # One unusable feature refuses the whole district and its own name, not the other name.
        (4, "South", "Cora", box(95.25, -10.0, 0.25, 0.25)), (5, "South", "Dora", {"type": "Point", "coordinates": "[1, 2]"}),
        (6, "South", None, box(95.0, -10.0, 0.1, 0.1)), (7, " ", "Eve", box(95.0, -10.0, 0.1, 0.1))]
    rows = [(n, "file", {"nama_kecamatan": d, "nama_kelurahan": v}, g) for n, d, v, g in villages]
    spark.createDataFrame(rows, "feature_no long, source_file string, properties map<string,string>, "
                                "geometry struct<type:string,coordinates:string>").write.parquet(f"{tmp_path}/village_features.parquet")
    day = dt.datetime(2023, 1, 5)
    climate = [(x, 0, day, 273.15 + 10 * (x + 1), 280.0, 1.0, 1.0, 1e5, 100.0 * (x + 1), day) for x in (0, 1)]
    bands = ("temperature_2m", "dewpoint_temperature_2m", "u_component_of_wind_10m", "v_component_of_wind_10m",
             "mean_sea_level_pressure", "mean_surface_downward_short_wave_radiation_flux")
    keys = "ix int, iy int, ts timestamp_ntz"
    spark.createDataFrame(climate, f"{keys}, {', '.join(f'{b} double' for b in bands)}, ingest_ts timestamp_ntz").write.parquet(
        f"{tmp_path}/era5_climate.parquet")
    rain = [(x, y, day, float(x), day) for x in range(10) for y in range(5)]
    spark.createDataFrame(rain, f"{keys}, precipitation double, ingest_ts timestamp_ntz").write.parquet(f"{tmp_path}/chirps_rain.parquet")
    spark.createDataFrame([], f"{keys}, sur_refl_b01 int, sur_refl_b02 int, state_1km int").write.parquet(
        f"{tmp_path}/modis_reflectance.parquet")
    return str(tmp_path)


def test_refreshed_panel_equals_a_full_run(spark, sf001, tmp_path):
    got = refresh.refresh_rainfall_panel(spark, sf001, out_dir=str(tmp_path)).toPandas().set_index(["region_id", "period_start"])
    regions = panel_jobs.districts(spark, sf001)
    start, end = dt.date(2023, 1, 1), dt.date(2024, 12, 31)
    full = group_panel(spark, sf001, regions, "rainfall", PanelRequest(start, end, "monthly"), "daily_first").toPandas()
    full = full.set_index(["region_id", "period_start"]).loc[got.index]
    assert len(got) == len(full) == regions.count() * 24
    np.testing.assert_allclose(got["rainfall_chirps_mm"], full["rainfall_chirps_mm"], rtol=1e-9)
    assert (got["rainfall_chirps_mm_valid_days"] == full["rainfall_chirps_mm_valid_days"]).all()
    same = got[~got["refreshed"]]
    assert len(same) and got["refreshed"].any()
    assert (same["published_mm"] == same["rainfall_chirps_mm"]).all()


def test_refresh_leaves_untouched_months_as_published(spark, sf001, tmp_path):
    start, end = dt.date(2023, 1, 1), dt.date(2023, 3, 31)
    regions = panel_jobs.districts(spark, sf001)
    rows = read_observations(spark, sf001, "chirps_rain", start, end)
    panel = refresh.RainfallPanel(spark, str(tmp_path), regions, stored_weights(spark, regions, "rainfall"), start, end)
    panel.publish(rows)
    before = panel.table.read().toPandas()
    february = rows.where("month(ts) = 2")
    cell = february.join(panel.weights, ["ix", "iy"]).orderBy("ix", "iy").first()
    touched = panel.touched(february.where((F.col("ix") == cell.ix) & (F.col("iy") == cell.iy)))
    # Without any rows of other months, computing these again would give 0.
    panel.refresh(february, touched)
    after = panel.table.read().toPandas()
    columns = ["region_id", "period_start", "rainfall_chirps_mm", "rainfall_chirps_mm_valid_days"]
    pd.testing.assert_frame_equal(*[f[columns].sort_values(columns[:2], ignore_index=True) for f in (before, after)])
    assert 0 < after["refreshed"].sum() == touched.count()
    assert set(after.loc[after["refreshed"], "period_start"]) == {dt.date(2023, 2, 1)}


@pytest.mark.parametrize("districts", [74, 75])
def test_many_districts_switch_to_whole_periods(spark, sf001, tmp_path, districts):
    for name in os.listdir(sf001):
        if name != "gaul_level2_split.parquet":
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    edition = spark.read.parquet(f"{sf001}/gaul_level2_split.parquet").where("ADM0_NAME = 'Republik Sundara'")
    edition.orderBy("ADM2_CODE").limit(districts).write.parquet(f"{tmp_path}/gaul_level2_split.parquet")
    rows = panel_jobs.panel_all_groups_direct_many_regions(spark, str(tmp_path), start=JAN[0], end=JAN[1])
    counts = rows.agg(F.count("*").alias("n"), F.count("valid_days").alias("days"), F.count_distinct("metric").alias("metrics")).first()
    assert (counts.n, counts.metrics) == (districts * 16, 16)
    assert (counts.days == 0) == (districts == 75)


def test_lagged_correlation_equals_numpy(spark):
    rng = np.random.default_rng(2)
    weeks = [dt.date(2023, 1, 1) + dt.timedelta(days=7 * i) for i in range(30)]
    rain, cases = rng.normal(size=30).tolist(), rng.poisson(4, 30).astype(float).tolist()
    rain[4] = cases[9] = None
    series = [("a", "rain", w, v) for w, v in zip(weeks, rain)] + [("a", "flat", w, 1.0) for w in weeks]
    series += [("b", "rain", w, None) for w in weeks]
    got = outbreak_jobs.lagged_correlation(
        spark.createDataFrame([("a", w, c) for w, c in zip(weeks, cases)], "region_id string, period_start date, dengue_cases double"),
        spark.createDataFrame(series, "region_id string, variable string, period_start date, value double"), 28).collect()
    assert len(got) == 3 * 29
    for r in got:
        if r.region_id == "b":
            assert (r.pair_count, r.correlation) == (0, None)
            continue
        values = rain if r.variable == "rain" else [1.0] * 30
        pairs = [(v, c) for v, c in zip(values, cases[r.lag_weeks:]) if v is not None and c is not None]
        assert r.pair_count == len(pairs)
        if r.variable == "flat" or len(pairs) < 3:
            assert r.correlation is None
        else:
            assert r.correlation == pytest.approx(np.corrcoef(*zip(*pairs))[0, 1])
