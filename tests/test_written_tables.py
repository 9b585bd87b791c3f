"""Tables that jobs write beside their result, limits to requested cells, and merged custom regions."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.operators.composites import composite
from tessera.plans import case_jobs, export_jobs, panel_jobs, village_jobs
from tessera.sources.boundaries import Scope
from tessera.sources.cases import CaseFile

D1, D2 = dt.date(2023, 1, 1), dt.date(2023, 3, 31)
COUNTRY = "Republik Sundara"


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_case_ingest_writes_reports_and_quarantine(spark, sf001, tmp_path):
    reports = case_jobs.ingest_case_reports(spark, sf001, str(tmp_path))
    assert reports.count() == spark.read.parquet(f"{tmp_path}/case_reports").count() > 0
    quarantine = spark.read.parquet(f"{tmp_path}/case_quarantine")
    assert _rows(quarantine) == _rows(case_jobs.case_quarantine(spark, sf001)) != []
    assert {r["reason"] for r in quarantine.collect()} == {"malformed date"}


def test_case_join_writes_names_without_a_district(spark, sf001, tmp_path):
    case_jobs.cases_by_region_period(spark, sf001, out_dir=str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/unmatched_names")
    assert _rows(written) == _rows(case_jobs.unmatched_case_districts(spark, sf001))


def test_village_jobs_write_regions_quarantine_and_repeated_ids(spark, sf001, tmp_path):
    regions = village_jobs.ingest_village_features(spark, sf001, f"{tmp_path}/ingest").toPandas()
    problems = village_jobs.village_boundary_problems(spark, sf001, f"{tmp_path}/problems")
    assert _rows(spark.read.parquet(f"{tmp_path}/ingest/village_quarantine")) == _rows(problems) != []
    counts = regions["region_id"].value_counts()
    repeated = spark.read.parquet(f"{tmp_path}/ingest/repeated_region_ids").collect()
    assert {r["region_id"]: r["feature_count"] for r in repeated} == counts[counts > 1].to_dict()
    assert _rows(spark.read.parquet(f"{tmp_path}/problems/repeated_ids")) == _rows(
        village_jobs.village_repeated_ids(spark, sf001))


def test_composites_of_requested_cells_only(spark, sf001):
    whole = composite(spark, sf001, "rainfall", D1, D2)
    rows = _rows(whole)
    wanted = {rows[0][:2], rows[-1][:2]}
    cells = spark.createDataFrame([*wanted, *wanted, (5000, 5000)], "ix int, iy int")
    some = composite(spark, sf001, "rainfall", D1, D2, cells=cells)
    assert _rows(some) == [r for r in rows if r[:2] in wanted] != []
    assert composite(spark, sf001, "rainfall", D1, D2, cells=cells.limit(0)).count() == 0


def test_long_panel_holds_the_values_of_the_metric_rows(spark, sf001):
    args = {"start": D1, "end": D2}
    long = {(r["region_id"], r["period_start"], r["metric"]): r["value"]
            for r in panel_jobs.panel_long_form(spark, sf001, **args).collect()}
    rows = panel_jobs.panel_all_groups(spark, sf001, **args).collect()
    assert rows
    for r in rows:
        for column, suffix in (("value", ""), ("daily_min", "_daily_min"), ("valid_days", "_valid_days")):
            got, expected = long[r["region_id"], r["period_start"], r["metric"] + suffix], r[column]
            assert got == (None if expected is None else pytest.approx(expected, rel=1e-9))


def test_export_merges_a_case_file_with_and_without_regions(spark, sf001, tmp_path):
    district = panel_jobs.districts(spark, sf001).first()["region_name"]
    # Made-up counts.
    (tmp_path / "cases.csv").write_text(
        f"day,place,sick\n2023-01-05,{district.upper()},2\n2023-01-06,{district},3\n2023-02-01,Nowhere,7\n")
    totals = {}
    for place in ("place", None):
        case_file = CaseFile(str(tmp_path / "cases.csv"), "day", "sick", place)
        tables = export_jobs.export_bundle(spark, sf001, f"{tmp_path}/{place}", Scope(COUNTRY, 2, all_regions=True),
                                           D1, dt.date(2023, 2, 28), case_file=case_file)
        totals[place] = {(r["region_name"], r["period_start"].month): r["dengue_cases"]
                         for r in tables["merged_dengue"].collect()}
    assert {k: v for k, v in totals["place"].items() if v is not None} == {(district, 1): 5.0}
    assert {(month, v) for (_, month), v in totals[None].items()} == {(1, 5.0), (2, 7.0)}


def test_merged_bands_are_shuffled_as_one_column(spark, tmp_path):
    # Made-up observations: copies, revisions that lose or gain a band, NaN, a cloudy and a fill value, a missing state.
    def at(hour: int, day: int = 1) -> dt.datetime:
        return dt.datetime(2024, 1, day, hour)

    nan = float("nan")
    winds = [(at(0), 3.0, 4.0, 2), (at(0), 3.0, 4.0, 2), (at(1), 6.0, 8.0, 2), (at(1), None, 8.0, 3),
             (at(2), nan, 1.0, 2), (at(2), 9.0, 12.0, 4), (at(3), 5.0, nan, 2), (at(0, 2), None, None, 3)]
    spark.createDataFrame(
        [(1, 1, ts, 300.0, 290.0, u, v, 1e5, 200.0, at(0, arrived)) for ts, u, v, arrived in winds],
        "ix int, iy int, ts timestamp_ntz, temperature_2m double, dewpoint_temperature_2m double, u_component_of_wind_10m double, "
        "v_component_of_wind_10m double, mean_sea_level_pressure double, mean_surface_downward_short_wave_radiation_flux double, "
        "ingest_ts timestamp_ntz").write.parquet(f"{tmp_path}/era5_climate.parquet")
    colours = [(at(0), 1000, 3000, 0), (at(0), 1000, 3000, 0), (at(1), 1000, 1000, 0), (at(2), 1000, 3000, 1),
               (at(3), -28672, 3000, 0), (at(4), 1000, 3000, None), (at(0, 2), None, 3000, 0)]
    spark.createDataFrame([(1, 1, *c) for c in colours], "ix int, iy int, ts timestamp_ntz, sur_refl_b01 int, sur_refl_b02 int, "
                          "state_1km int").write.parquet(f"{tmp_path}/modis_reflectance.parquet")
    expected = {"climate": ("climate_wind_speed_10m_ms", 10.0, "u_component"), "ndvi": ("ndvi_mean", 0.25, "sur_refl_b01")}
    for group, (column, first_day, band) in expected.items():
        cells = composite(spark, str(tmp_path), group, D1, dt.date(2024, 12, 31))
        assert {r.bucket.day: r[column] for r in cells.collect()} == {1: pytest.approx(first_day), 2: None}
        picks = [line for line in cells._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
        assert len(picks) == 2 and not any(f" AS {band}" in line for line in picks)
