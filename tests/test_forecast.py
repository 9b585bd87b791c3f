"""Forecasts rest only on what was known when they were issued, and beat the mean."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tessera.plans import case_jobs, forecast_jobs


@pytest.fixture(scope="module")
def forecasts(spark, sf001):
    return forecast_jobs.forecast_dengue_cases(spark, sf001).toPandas()


def test_final_figures_and_baseline(spark, sf001, forecasts):
    final = case_jobs.cases_by_region_period(spark, sf001).toPandas().fillna({"dengue_cases": 0.0})
    both = forecasts.merge(final, on=["region_id", "period_start"], suffixes=("", "_final"))
    assert len(both) == len(forecasts) == forecasts["region_id"].nunique() * 51
    assert (both["dengue_cases"] == both["dengue_cases_final"]).all()
    reports = spark.read.parquet(f"{sf001}/dengue_reports.parquet").toPandas().drop_duplicates("report_id")
    reports["day"] = pd.to_datetime(reports["date"], format="%Y-%m-%d", errors="coerce")
    reports["cases"] = pd.to_numeric(reports["dengue_cases"], errors="coerce")
    reports["place"] = reports["district"].fillna("").map(lambda n: " ".join(n.lower().split()))
    for r in forecasts.iloc[::17].itertuples():
        issued = pd.Timestamp(r.issued_on)
        known = reports[(reports["place"] == " ".join(r.region_name.lower().split())) & (reports["received_ts"] < issued)
                        & (reports["day"] >= "2023-01-01") & (reports["day"] < issued)]
        weeks = (issued - pd.Timestamp("2023-01-01")).days / 7
        assert r.baseline_cases == pytest.approx(known["cases"].sum() / weeks)
        assert (pd.Timestamp(r.period_start) - issued).days == 28


def test_forecasts_beat_the_mean(forecasts):
    error = (forecasts["predicted_cases"] - forecasts["dengue_cases"]).abs().mean()
    assert error <= 0.9 * (forecasts["baseline_cases"] - forecasts["dengue_cases"]).abs().mean()
    assert (forecasts["predicted_cases"] >= 0).all()


def test_later_deliveries_change_no_forecast(spark, sf001, forecasts, tmp_path):
    day = "2024-06-02"
    for table, arrived in (("dengue_reports", "received_ts"), ("chirps_rain", "ingest_ts"), ("era5_climate", "ingest_ts")):
        rows = spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
        rows.where(f"{arrived} < TIMESTAMP_NTZ '{day} 00:00:00'").write.parquet(f"{tmp_path}/{table}.parquet")
    spark.read.parquet(f"{sf001}/gaul_level2.parquet").write.parquet(f"{tmp_path}/gaul_level2.parquet")
    early = forecast_jobs.forecast_dengue_cases(spark, str(tmp_path)).toPandas()
    both = forecasts.merge(early, on=["region_id", "period_start"], suffixes=("", "_early"))
    both = both[both["issued_on"] <= pd.Timestamp(day).date()]
    assert both["issued_on"].max() == pd.Timestamp(day).date()
    for column in ("baseline_cases", "predicted_cases"):
        assert both[column].tolist() == pytest.approx(both[f"{column}_early"].tolist(), rel=1e-6)
