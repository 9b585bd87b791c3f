"""Weekly province panel, weekly mean-case export and village workbook against pandas."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest

from tessera.operators.geometry import cell_weights
from tessera.plans import case_jobs, export_jobs, panel_jobs
from tessera.sources.boundaries import admin_regions
from tests.test_brute_force import _current, _zonal

START, END = dt.date(2023, 1, 1), dt.date(2024, 12, 31)
COUNTRY = "Republik Sundara"


def _week(d: dt.date) -> dt.date:
    return START + dt.timedelta(days=((d - START).days // 7) * 7)


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _daily_rain_cells(data_dir: str) -> pd.DataFrame:
    rain = _current(pd.read_parquet(os.path.join(data_dir, "chirps_rain.parquet")), ["precipitation"])
    rain["source_date"] = rain["ts"].dt.date
    rain = rain[(rain["source_date"] >= START) & (rain["source_date"] <= END)]
    return rain.groupby(["ix", "iy", "source_date"])["precipitation"].sum(min_count=1).reset_index()


def test_province_weekly_panel_rolls_up_daily_rainfall(spark, sf001):
    rows = panel_jobs.province_panel_all_groups_weekly(spark, sf001).toPandas()
    assert len(rows) == rows["region_id"].nunique() * 105 * 16
    assert (rows["frequency"] == "weekly").all() and (rows["admin_level"] == 1).all()
    w = cell_weights(admin_regions(spark, sf001, COUNTRY, 1), ["region_id"], 0.05).toPandas()
    daily = _zonal(_daily_rain_cells(sf001), w, ["precipitation"], "source_date")
    daily["period_start"] = daily["source_date"].map(_week)
    exp = daily.groupby(["region_id", "period_start"])["precipitation"].agg(["sum", "mean", "min", "max", "count"])
    rain = rows[rows["metric"] == "rainfall_chirps_mm"]
    checked = 0
    for r in rain.itertuples():
        key = (r.region_id, r.period_start)
        if key not in exp.index:
            continue
        e = exp.loc[key]
        assert r.valid_days == e["count"]
        if e["count"]:
            assert r.value == pytest.approx(e["sum"], rel=1e-9)
            assert r.daily_mean == pytest.approx(e["mean"], rel=1e-9)
            assert r.daily_min == pytest.approx(e["min"], rel=1e-9)
            assert r.daily_max == pytest.approx(e["max"], rel=1e-9)
            checked += 1
    assert checked > 0


def test_weekly_export_merges_mean_of_report_counts(spark, sf001):
    reports = case_jobs.ingest_case_reports(spark, sf001).toPandas()
    r = reports[(reports["source_date"] >= START) & (reports["source_date"] <= END)
                & reports["region_name_key"].notna()].copy()
    r["period_start"] = r["source_date"].map(_week)
    exp = r.groupby(["region_name_key", "period_start"])["dengue_cases"].mean()
    merged = export_jobs.export_panel_bundle_weekly_cases_mean(spark, sf001).toPandas()
    assert list(merged.columns[:9]) == ["country", "region_name", "region_id", "gaul_code", "admin_level",
                                        "frequency", "period_start", "period_end", "period_label"]
    assert merged["period_start"].nunique() == 105
    matched = 0
    for row in merged.itertuples():
        key = (" ".join(row.region_name.split()).lower(), row.period_start)
        e = exp.get(key)
        if _missing(e):
            assert _missing(row.dengue_cases)
        else:
            assert row.dengue_cases == pytest.approx(e, rel=1e-9)
            matched += 1
    assert matched > 0
