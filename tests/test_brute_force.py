"""Panels and streams against plain pandas recomputations and batch results."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import observation_jobs, panel_jobs, region_jobs
from tessera.streaming import jobs as stream_jobs


def _current(df: pd.DataFrame, bands: list[str]) -> pd.DataFrame:
    df = df.sort_values("ingest_ts").drop_duplicates(["ix", "iy", "ts"], keep="last")
    for b in bands:
        df[b] = df[b].astype(float)
    return df


def _weights(spark, data_dir, cell_deg):
    w = region_jobs.region_cell_weights(spark, data_dir).where(F.col("cell_deg") == cell_deg).toPandas()
    return w[["region_id", "ix", "iy", "weight"]]


def _zonal(values: pd.DataFrame, w: pd.DataFrame, cols: list[str], bucket: str) -> pd.DataFrame:
    j = values.merge(w, on=["ix", "iy"])
    out = []
    for (rid, b), g in j.groupby(["region_id", bucket]):
        row = {"region_id": rid, bucket: b}
        for c in cols:
            ok = g[c].notna()
            row[c] = (g.loc[ok, c] * g.loc[ok, "weight"]).sum() / g.loc[ok, "weight"].sum() if ok.any() else np.nan
        out.append(row)
    return pd.DataFrame(out)


def test_weekly_rainfall_daily_first_by_hand(spark, sf001):
    rain = pd.read_parquet(os.path.join(sf001, "chirps_rain.parquet"))
    rain = _current(rain, ["precipitation"])
    rain["precipitation"] = rain["precipitation"].where(~rain["precipitation"].isna())
    rain["source_date"] = rain["ts"].dt.date
    cells = rain.groupby(["ix", "iy", "source_date"])["precipitation"].sum(min_count=1).reset_index()
    daily = _zonal(cells, _weights(spark, sf001, 0.05), ["precipitation"], "source_date")
    start = dt.date(2023, 1, 1)
    daily["period_start"] = daily["source_date"].map(lambda d: start + dt.timedelta(days=((d - start).days // 7) * 7))
    got = panel_jobs.weekly_rainfall_daily_first(spark, sf001).toPandas()
    assert len(got) == got["region_id"].nunique() * 105
    exp = daily.groupby(["region_id", "period_start"])["precipitation"].agg(["sum", "mean", "min", "max", "count"])
    for r in got.itertuples():
        key = (r.region_id, r.period_start)
        if key in exp.index:
            e = exp.loc[key]
            assert r.rainfall_chirps_mm == pytest.approx(e["sum"], rel=1e-9)
            assert r.rainfall_chirps_mm_valid_days == e["count"]
            if e["count"]:
                assert r.rainfall_chirps_mm_daily_mean == pytest.approx(e["mean"], rel=1e-9)
                assert r.rainfall_chirps_mm_daily_min == pytest.approx(e["min"], rel=1e-9)
                assert r.rainfall_chirps_mm_daily_max == pytest.approx(e["max"], rel=1e-9)
        else:
            assert r.rainfall_chirps_mm == 0.0 and r.rainfall_chirps_mm_valid_days == 0


def test_direct_period_climate_by_hand(spark, sf001):
    bands = ["temperature_2m", "dewpoint_temperature_2m"]
    clim = _current(pd.read_parquet(os.path.join(sf001, "era5_climate.parquet")), bands)
    clim["t"] = clim["temperature_2m"] - 273.15
    clim["period_start"] = clim["ts"].dt.date.map(lambda d: d.replace(day=1))
    cells = clim.groupby(["ix", "iy", "period_start"]).agg(tmin=("t", "min"), tmean=("t", "mean")).reset_index()
    exp = _zonal(cells, _weights(spark, sf001, 0.25), ["tmin", "tmean"], "period_start").set_index(
        ["region_id", "period_start"])
    got = panel_jobs.panel_direct_period_climate(spark, sf001).toPandas()
    for r in got.itertuples():
        key = (r.region_id, r.period_start)
        if key in exp.index and not np.isnan(exp.loc[key, "tmin"]):
            assert r.climate_temp_min_c == pytest.approx(exp.loc[key, "tmin"], rel=1e-9)
            assert r.climate_temp_mean_c == pytest.approx(exp.loc[key, "tmean"], rel=1e-9)
        else:
            assert r.climate_temp_min_c is None or np.isnan(r.climate_temp_min_c)
        assert r.climate_temp_min_c_valid_days is None or np.isnan(r.climate_temp_min_c_valid_days)


@pytest.fixture()
def landing(spark, sf001):
    """The rain deliveries split into files by ingest month, written in arrival order."""
    root = tempfile.mkdtemp(prefix="tessera-landing-")
    folder = os.path.join(root, "chirps_rain.parquet")
    os.makedirs(folder)
    raw = spark.read.parquet(os.path.join(sf001, "chirps_rain.parquet"))
    months = [r[0] for r in raw.select(F.trunc("ingest_ts", "month").alias("m")).distinct().orderBy("m").collect()]
    staged = os.path.join(root, "staged")
    for i, m in enumerate(months):
        part = raw.where(F.trunc("ingest_ts", "month") == F.lit(m))
        part.coalesce(1).write.parquet(os.path.join(staged, f"{i:03d}"))
    return root, folder, staged, len(months)


def _release(staged: str, folder: str, lo: int, hi: int) -> None:
    for i in range(lo, hi):
        src = os.path.join(staged, f"{i:03d}")
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(src, name), os.path.join(folder, f"{i:03d}-{name}"))


def _rows(df):
    return sorted(tuple(None if (isinstance(v, float) and v != v) else v for v in r) for r in df.collect())


def test_stream_upsert_restarts_without_changing_the_result(spark, sf001, landing):
    root, folder, staged, n = landing
    target, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    _release(staged, folder, 0, n // 2)
    stream_jobs.stream_rain_upsert(spark, root, target, ckpt)
    _release(staged, folder, n // 2, n)
    out = stream_jobs.stream_rain_upsert(spark, root, target, ckpt)
    expect = observation_jobs.current_table(spark, sf001, "chirps_rain")
    assert _rows(out) == _rows(expect.select(*out.columns))


def test_stream_case_counts_restart_without_double_counting(spark, sf001):
    root = tempfile.mkdtemp(prefix="tessera-cases-")
    folder = os.path.join(root, "dengue_reports.parquet")
    raw = spark.read.parquet(os.path.join(sf001, "dengue_reports.parquet"))
    cut = raw.approxQuantile("report_id", [0.5], 0.0)[0]
    raw.where(F.col("report_id") <= cut).coalesce(1).write.parquet(os.path.join(root, "a"))
    raw.where(F.col("report_id") > cut).coalesce(1).write.parquet(os.path.join(root, "b"))
    os.makedirs(folder)
    target, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    for i, part in enumerate(("a", "a", "b")):
        # The second round re-offers no new file: a restart must not add anything.
        src = os.path.join(root, part)
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(folder, f"{part}-{name}")):
                shutil.copy(os.path.join(src, name), os.path.join(folder, f"{part}-{name}"))
        out = stream_jobs.stream_weekly_case_counts(spark, root, target, ckpt)
    from tessera.operators.cases import aggregate_cases
    from tessera.sources.cases import load_reports
    clean, _ = load_reports(spark, sf001)
    expect = aggregate_cases(clean, dt.date(2023, 1, 1), dt.date(2024, 12, 31), "weekly", True, "sum")
    got = {(r["region_name_key"], r["period_start"]): r["dengue_cases"] for r in out.collect()}
    exp = {(r["region_name_key"], r["period_start"]): r["dengue_cases"] for r in expect.collect()}
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        assert got[k] == pytest.approx(v)


def test_stream_case_counts_parse_before_copies_meet(spark, tmp_path):
    # Made-up reports: an id sent again with another date, rows without id, malformed and missing values.
    rows = [(1, "2024-13-01", " Uji ", "9"), (1, "2024-01-02", "Uji", "9"), (2, "2024-01-02", "UJI", "2"),
            (2, "2024-01-02", "UJI", "2"), (3, "2024-01-03", "uji", "many"), (4, "2024-01-03", None, "9"),
            (5, None, "Uji", "9"), (None, "2024-01-02", "Uji", "4"), (None, "2024-01-02", "Uji", "9"), (6, "2024-02-01", "Uji", None)]
    reports = spark.createDataFrame([(i, 1, *r) for i, *r in rows],
                                    "report_id long, facility_id long, date string, district string, dengue_cases string")
    reports.coalesce(1).write.parquet(str(tmp_path / "dengue_reports.parquet"))
    out = stream_jobs.stream_weekly_case_counts(spark, str(tmp_path), str(tmp_path / "table"), str(tmp_path / "ckpt"))
    # The first row of an id counts, even if its date is malformed.
    assert {tuple(r) for r in out.collect()} == {("uji", dt.date(2023, 12, 31), dt.date(2024, 1, 6), 6.0),
                                                 ("uji", dt.date(2024, 1, 28), dt.date(2024, 2, 3), 0.0)}
    # Copies are dropped among parsed rows, so texts of dates and counts are not shuffled.
    plan = stream_jobs.weekly_case_totals_stream(reports)._jdf.queryExecution().analyzed().toString()
    assert plan.index("Deduplicate") < plan.index("AS source_date")


def test_stream_district_rainfall_matches_batch_after_restart(spark, sf001, landing):
    root, folder, staged, n = landing
    src = os.path.join(sf001, "gaul_level2.parquet")
    dst = os.path.join(root, "gaul_level2.parquet")
    if os.path.isdir(src):
        shutil.copytree(src, dst)
    else:
        shutil.copy(src, dst)
    target, ckpt = os.path.join(root, "district"), os.path.join(root, "district-ckpt")
    _release(staged, folder, 0, n // 2)
    stream_jobs.stream_district_daily_rainfall(spark, root, target, ckpt)
    _release(staged, folder, n // 2, n)
    out = stream_jobs.stream_district_daily_rainfall(spark, root, target, ckpt)
    expect = panel_jobs.zonal_daily_rainfall(spark, sf001)
    got = {(r["region_id"], r["source_date"]): r["rainfall_chirps_mm"] for r in out.collect()}
    exp = {(r["region_id"], r["source_date"]): r["rainfall_chirps_mm"] for r in expect.collect()}
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        if v is None:
            assert got[k] is None
        else:
            assert got[k] == pytest.approx(v, rel=1e-9)
