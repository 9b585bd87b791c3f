"""Panel semantics on tiny tables written by the test: strategies, calendars, cases, villages."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import types as T

from tessera.functions.periods import calendar
from tessera.plans.panel import PanelRequest, group_panel
from tessera.sources.boundaries import admin_regions

GEOM = T.ArrayType(T.ArrayType(T.ArrayType(T.StructType(
    [T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]))))
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def ts(day: dt.date, hour: int) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour)


@pytest.fixture(scope="module")
def two_cell_dir(spark):
    """One district covering climate cells (0,0) and (1,0); two rain cells inside it.

    Climate: cell a has 20, 30 C on day 1 and 24, 32 C on day 2; cell b has
    22, 26 C on day 1 and is masked on day 2.  Rain: a has 10 and 4 mm, b
    has 2 mm and is masked on day 2.
    """
    root = tempfile.mkdtemp(prefix="tessera-panel-")
    k = 273.15
    none = None
    clim = []
    for day, temps_a, temps_b in ((D1, (20, 30), (22, 26)), (D2, (24, 32), (none, none))):
        for h, (ta, tb) in enumerate(zip(temps_a, temps_b)):
            for ix, t in ((0, ta), (1, tb)):
                tk = None if t is None else t + k
                clim.append((ix, 0, ts(day, h), tk, tk, 1.0, 0.0, 101000.0, 200.0, ts(day, 23)))
    # A revised delivery that must replace the preliminary value of cell a, hour 0, day 1.
    clim.append((0, 0, ts(D1, 0), 10 + k, 10 + k, 1.0, 0.0, 101000.0, 200.0, dt.datetime(2024, 3, 1)))
    cschema = ("ix int, iy int, ts timestamp_ntz, temperature_2m double, dewpoint_temperature_2m double, "
               "u_component_of_wind_10m double, v_component_of_wind_10m double, mean_sea_level_pressure double, "
               "mean_surface_downward_short_wave_radiation_flux double, ingest_ts timestamp_ntz")
    spark.createDataFrame(clim, cschema).write.parquet(os.path.join(root, "era5_climate.parquet"))
    rain = [(1, 1, ts(D1, 0), 10.0, ts(D1, 5)), (1, 1, ts(D2, 0), 4.0, ts(D2, 5)),
            (6, 1, ts(D1, 0), 2.0, ts(D1, 5)), (6, 1, ts(D2, 0), float("nan"), ts(D2, 5)),
            (1, 1, ts(D1, 0), 10.0, ts(D1, 5))]
    spark.createDataFrame(rain, "ix int, iy int, ts timestamp_ntz, precipitation double, ingest_ts timestamp_ntz") \
        .write.parquet(os.path.join(root, "chirps_rain.parquet"))
    ring = [(95.0, -10.0), (95.5, -10.0), (95.5, -9.75), (95.0, -9.75), (95.0, -10.0)]
    l2 = [(1001.0, "Kabupaten Uji", 1.0, "Provinsi Uji", "Negeri Uji", [[ring]])]
    spark.createDataFrame(l2, T.StructType([
        T.StructField("ADM2_CODE", T.DoubleType()), T.StructField("ADM2_NAME", T.StringType()),
        T.StructField("ADM1_CODE", T.DoubleType()), T.StructField("ADM1_NAME", T.StringType()),
        T.StructField("ADM0_NAME", T.StringType()), T.StructField("geometry", GEOM)])) \
        .write.parquet(os.path.join(root, "gaul_level2.parquet"))
    return root


def _panel(spark, root, group, strategy, frequency="weekly"):
    regions = admin_regions(spark, root, "Negeri Uji", 2)
    req = PanelRequest(D1, D2, frequency, strategy, admin_level=2)
    return group_panel(spark, root, regions, group, req, strategy).collect()


def test_direct_period_reduces_cells_over_the_period(spark, two_cell_dir):
    (row,) = _panel(spark, two_cell_dir, "climate", "direct_period")
    # Cell a after the revision: 10, 30, 24, 32 -> mean 24, min 10, max 32; b: 24, 22, 26.
    assert row["climate_temp_mean_c"] == pytest.approx((24 + 24) / 2)
    assert row["climate_temp_min_c"] == pytest.approx((10 + 22) / 2)
    assert row["climate_temp_max_c"] == pytest.approx((32 + 26) / 2)
    assert row["climate_temp_min_c_daily_min"] is None
    assert row["climate_temp_mean_c_valid_days"] is None
    (rain,) = _panel(spark, two_cell_dir, "rainfall", "direct_period")
    assert rain["rainfall_chirps_mm"] == pytest.approx((14 + 2) / 2)
    assert rain["rainfall_chirps_mm_daily_mean"] is None
    assert rain["rainfall_chirps_mm_valid_days"] is None


def test_daily_first_rolls_daily_regional_values_up(spark, two_cell_dir):
    (row,) = _panel(spark, two_cell_dir, "climate", "daily_first")
    # Day 1: a (10, 30) b (22, 26); day 2: a (24, 32), b masked.
    d1_mean, d2_mean = (20 + 24) / 2, 28
    assert row["climate_temp_mean_c"] == pytest.approx((d1_mean + d2_mean) / 2)
    assert row["climate_temp_min_c"] == pytest.approx(((10 + 22) / 2 + 24) / 2)
    assert row["climate_temp_max_c"] == pytest.approx(((30 + 26) / 2 + 32) / 2)
    assert row["climate_temp_mean_c_valid_days"] == 2
    (rain,) = _panel(spark, two_cell_dir, "rainfall", "daily_first")
    assert rain["rainfall_chirps_mm"] == pytest.approx(10.0)
    assert rain["rainfall_chirps_mm_daily_mean"] == pytest.approx(5.0)
    assert rain["rainfall_chirps_mm_daily_min"] == pytest.approx(4.0)
    assert rain["rainfall_chirps_mm_daily_max"] == pytest.approx(6.0)
    assert rain["rainfall_chirps_mm_valid_days"] == 2


def test_direct_daily_fills_summaries_and_empty_days(spark, two_cell_dir):
    regions = admin_regions(spark, two_cell_dir, "Negeri Uji", 2)
    req = PanelRequest(D1, dt.date(2024, 1, 3), "daily", "direct_period", admin_level=2)
    rows = {r["period_start"]: r for r in group_panel(spark, two_cell_dir, regions, "rainfall", req,
                                                      "direct_period").collect()}
    assert rows[D1]["rainfall_chirps_mm"] == pytest.approx(6.0)
    assert rows[D1]["rainfall_chirps_mm_daily_max"] == pytest.approx(6.0)
    assert rows[D1]["rainfall_chirps_mm_valid_days"] == 1
    empty = rows[dt.date(2024, 1, 3)]
    assert empty["rainfall_chirps_mm"] is None and empty["rainfall_chirps_mm_valid_days"] == 0


def test_daily_first_empty_week_sums_to_zero(spark, two_cell_dir):
    regions = admin_regions(spark, two_cell_dir, "Negeri Uji", 2)
    req = PanelRequest(D1, dt.date(2024, 1, 10), "weekly", "daily_first", admin_level=2)
    rows = sorted(group_panel(spark, two_cell_dir, regions, "rainfall", req, "daily_first").collect(),
                  key=lambda r: r["period_start"])
    assert [r["period_label"] for r in rows] == ["2024-01-01__2024-01-07", "2024-01-08__2024-01-10"]
    assert rows[1]["rainfall_chirps_mm"] == 0.0 and rows[1]["rainfall_chirps_mm_valid_days"] == 0
    assert rows[1]["rainfall_chirps_mm_daily_mean"] is None


@pytest.mark.parametrize("start,end,freq,labels", [
    ("2024-01-03", "2024-01-18", "weekly",
     ["2024-01-03__2024-01-09", "2024-01-10__2024-01-16", "2024-01-17__2024-01-18"]),
    ("2024-01-31", "2024-03-05", "monthly",
     ["2024-01-31__2024-01-31", "2024-02-01__2024-02-29", "2024-03-01__2024-03-05"]),
    ("2024-01-01", "2024-01-01", "daily", ["2024-01-01__2024-01-01"]),
])
def test_calendar_examples(spark, start, end, freq, labels):
    got = [r["period_label"] for r in calendar(spark, start, end, freq).orderBy("period_start").collect()]
    assert got == labels


def test_calendar_rejects_reversed_range(spark):
    with pytest.raises(ValueError):
        calendar(spark, "2024-01-02", "2024-01-01", "daily")


def test_calendar_counts_for_two_years(spark):
    counts = {f: calendar(spark, "2023-01-01", "2024-12-31", f).count() for f in ("daily", "weekly", "monthly")}
    assert counts == {"daily": 731, "weekly": 105, "monthly": 24}


def test_formulas_worked_examples(spark):
    from pyspark.sql import functions as F

    from tessera.functions import formulas as fx
    df = spark.createDataFrame([(30.0, 24.0), (25.0, 25.0), (20.0, 22.0)], "t double, d double")
    rh = [r[0] for r in df.select(fx.relative_humidity(F.col("t"), F.col("d"))).collect()]
    assert rh == pytest.approx([70.293061, 100.0, 113.075591], abs=1e-6)
    nd = spark.createDataFrame([(1000, 3000, 0), (0, 0, 0), (-100, 300, 0), (1000, 3000, 1), (-28672, 10, 0)],
                               "r int, n int, s int")
    got = [r[0] for r in nd.select(fx.ndvi(F.col("r"), F.col("n"), F.col("s"))).collect()]
    assert got[0] == pytest.approx(0.5) and got[1] is None and got[2] == pytest.approx(1.0)
    assert got[3] is None and got[4] is None
    states = spark.range(65536).select(F.col("id").cast("int").alias("s"))
    assert states.where(fx.cloud_clear(F.col("s"))).count() == 2048
    kept = {r[0] for r in spark.createDataFrame([(v,) for v in (0, 3, 8, 256, 1, 2, 4, 512, 768, 1024, 8192)], "s int")
            .where(fx.cloud_clear(F.col("s"))).collect()}
    assert kept == {0, 3, 8, 256}
    w = spark.createDataFrame([(2.0, 8.0), (0.0, 8.0)], "h double, t double")
    out = w.select(*fx.runup_proxy(F.col("h"), F.col("t"), 0.1)).collect()
    assert out[0][0] == pytest.approx(99.923839, abs=1e-6) and out[0][1] == pytest.approx(1.307266, abs=1e-6)
    assert out[1][0] is None and out[1][1] is None


def test_name_normalisation(spark):
    from pyspark.sql import functions as F

    from tessera.functions.text import normalize_name
    df = spark.createDataFrame([("\tKota   BANDUNG ",), ("kota bandung",), (None,)], "s string")
    assert [r[0] for r in df.select(normalize_name(F.col("s"))).collect()] == ["kota bandung", "kota bandung", None]


def test_case_cleaning(spark):
    from tessera.sources.cases import clean_reports
    # Made-up case reports covering the untidy inputs the loader must handle.
    rows = [(1, 1, "2024-01-05", " Kota  X", "3"), (2, 1, "2024-01-05", "kota x", "5"),
            (3, 1, "2024-01-05", "KOTA X", "unknown"), (4, 1, "2024-02-30", "Kota X", "1"),
            (5, 1, "31/12/2023", "Kota X", "1"), (6, 1, None, "Kota X", "1"), (7, 1, "2024-01-06", None, " 2 "),
            (8, 1, "2024-01-06", "Kota X", "1.0"), (9, 1, "2024-01-06", "Kota X", "-1"), (9, 1, "2024-01-06", "Kota X", "-1"),
            (10, 1, "2024-01-06", "Kota X", "")]
    raw = spark.createDataFrame(rows, "report_id long, facility_id long, date string, district string, dengue_cases string")
    clean, quarantine = clean_reports(raw)
    c = {r["report_id"]: r for r in clean.collect()}
    assert sorted(c) == [1, 2, 3, 7, 8, 9, 10]
    assert c[1]["region_name_key"] == "kota x" and c[3]["dengue_cases"] is None
    assert c[7]["dengue_cases"] == 2.0 and c[8]["dengue_cases"] == 1.0 and c[9]["dengue_cases"] == -1.0
    assert c[10]["dengue_cases"] is None and c[7]["region_name_key"] is None
    assert sorted(r["report_id"] for r in quarantine.collect()) == [4, 5]


def test_village_parsing(spark):
    from tessera.sources.villages import parse_features, repeated_ids, standardize_features
    # Made-up village features covering every validation rule.
    sq = "[[[96.0,-8.0],[96.1,-8.0],[96.1,-7.9],[96.0,-8.0]]]"
    rows = [
        (1, "a.geojson", {"nama_kelurahan": " Desa A ", "id_kelurahan": "11", "nama_kecamatan": " Kec "}, ("Polygon", sq)),
        (2, "a.geojson", {"nama_kelurahan": "Desa B", "id_kelurahan": "  "}, ("MultiPolygon", "[" + sq + "]")),
        (3, "a.geojson", {"nama_kelurahan": "Desa C", "id_kelurahan": "11"},
         ("Polygon", "[[[96.0,-8.0,5.0],[96.1,-8.0,5.0],[96.1,-7.9,5.0],[96.0,-8.0,5.0]]]")),
        (4, "a.geojson", {"nama_kelurahan": "Desa D"}, ("Point", "[96.0,-8.0]")),
        (5, "a.geojson", {"nama_kelurahan": "Desa E"}, ("Polygon", "[[[96.0],[96.1,-8.0],[96.1,-7.9],[96.0,-8.0]]]")),
        (6, "a.geojson", {"nama_kelurahan": "Desa F"}, None),
        (7, "a.geojson", None, ("Polygon", sq)),
        (8, "a.geojson", {"nama_kelurahan": "   "}, ("Polygon", sq)),
    ]
    schema = ("feature_no long, source_file string, properties map<string,string>, "
              "geometry struct<type:string, coordinates:string>")
    parsed = parse_features(spark.createDataFrame(rows, schema))
    reasons = {r["feature_no"]: r["reason"] for r in parsed.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "unsupported geometry type", 5: "position with one ordinate",
                       6: "missing geometry", 7: "blank name", 8: "blank name"}
    std = {r["feature_no"]: r for r in standardize_features(parsed, "Negeri Uji").collect()}
    assert std[1]["region_name"] == "Desa A" and std[1]["region_id"] == "11" and std[1]["parent_name"] == "Kec"
    assert std[2]["region_id"] == "Desa B" and std[2]["parent_name"] is None
    assert len(std[3]["geometry"][0][0]) == 4 and std[3]["geometry"][0][0][0]["x"] == 96.0
    assert [(r["region_id"], r["feature_count"]) for r in repeated_ids(parsed).collect()] == [("11", 2)]


def test_spine_has_one_row_for_each_region_and_period(spark):
    from tessera.operators.zonal import spine
    row = ("Negeri Uji", "Negeri Uji", "Negeri Uji", None, 0)
    regions = spark.createDataFrame([row + (1,), row + (2,)], "country string, region_name string, region_id string, "
                                    "gaul_code string, admin_level int, part int")
    assert spine(regions, dt.date(2023, 1, 1), dt.date(2023, 3, 31), "monthly").count() == 3


def test_automatic_strategy_rules():
    from tessera.plans.panel import PanelRequest, resolve_strategy
    a, b = dt.date(2023, 1, 1), dt.date(2023, 12, 31)
    monthly = PanelRequest(a, b, "monthly", "auto", admin_level=2)
    assert resolve_strategy(monthly, 74) == "daily_first"
    assert resolve_strategy(monthly, 75) == "direct_period"
    assert resolve_strategy(PanelRequest(a, b, "daily", "auto", admin_level=1), 3) == "direct_period"
    assert resolve_strategy(PanelRequest(a, b, "weekly", "auto", custom_boundaries=True), 3) == "direct_period"
    assert resolve_strategy(PanelRequest(a, b, "weekly", "auto", admin_level=3), 3) == "direct_period"
    # An explicit choice always wins, whatever the region count.
    assert resolve_strategy(PanelRequest(a, b, "monthly", "daily_first", admin_level=2), 500) == "daily_first"
    assert resolve_strategy(PanelRequest(a, b, "monthly", "direct_period", admin_level=2), 1) == "direct_period"
    with pytest.raises(ValueError):
        resolve_strategy(PanelRequest(a, b, "monthly", "fastest", admin_level=2), 1)


def test_wave_runup_on_a_coastal_and_an_inland_district(spark):
    """Run-up from the buffered regional wave means; inland districts stay NULL.

    The coastal district covers wave cells (0,0) and (1,0), which carry no
    wave values (land); the offshore cell (2,0) lies within 50 km of its
    east edge.  Its current values are H = 1, 2, 3 m and T = 8, 10, 12 s
    (a preliminary 9 m is revised to 1 m), so the month's H is 2 m and T is
    10 s.  The inland district lies about 100 km from any wave cell.
    """
    from tessera.plans.panel_jobs import wave_runup_monthly
    root = tempfile.mkdtemp(prefix="tessera-wave-")
    early, late = dt.datetime(2024, 1, 3), dt.datetime(2024, 2, 1)
    wave = [(0, 0, ts(D1, 0), None, None, early), (1, 0, ts(D1, 0), None, None, early),
            (2, 0, ts(D1, 0), 9.0, 8.0, early), (2, 0, ts(D1, 0), 1.0, 8.0, late),
            (2, 0, ts(D1, 1), 2.0, 10.0, early), (2, 0, ts(D2, 0), 3.0, 12.0, early)]
    spark.createDataFrame(wave, "ix int, iy int, ts timestamp_ntz, "
                                "significant_height_of_combined_wind_waves_and_swell double, "
                                "mean_wave_period double, ingest_ts timestamp_ntz") \
        .write.parquet(os.path.join(root, "era5_wave.parquet"))
    coast = [(95.0, -10.0), (95.5, -10.0), (95.5, -9.75), (95.0, -9.75), (95.0, -10.0)]
    inland = [(96.5, -10.0), (97.0, -10.0), (97.0, -9.75), (96.5, -9.75), (96.5, -10.0)]
    l2 = [(1001.0, "Kabupaten Pantai", 1.0, "Provinsi Uji", "Negeri Uji", [[coast]]),
          (1002.0, "Kabupaten Darat", 1.0, "Provinsi Uji", "Negeri Uji", [[inland]])]
    spark.createDataFrame(l2, T.StructType([
        T.StructField("ADM2_CODE", T.DoubleType()), T.StructField("ADM2_NAME", T.StringType()),
        T.StructField("ADM1_CODE", T.DoubleType()), T.StructField("ADM1_NAME", T.StringType()),
        T.StructField("ADM0_NAME", T.StringType()), T.StructField("geometry", GEOM)])) \
        .write.parquet(os.path.join(root, "gaul_level2.parquet"))
    rows = {r["region_id"]: r for r in wave_runup_monthly(spark, root, "Negeri Uji", D1, D2).collect()}
    assert set(rows) == {"1001", "1002"}
    c = rows["1001"]
    assert c["period_start"] == D1
    assert c["wave_sig_height_m"] == pytest.approx(2.0)
    assert c["wave_mean_period_s"] == pytest.approx(10.0)
    length = 9.81 * 10.0 ** 2 / (2 * 3.141592653589793)
    beta = 0.1
    runup = 1.1 * (0.35 * beta * (2.0 * length) ** 0.5 + (2.0 * length * (0.563 * beta ** 2 + 0.004)) ** 0.5 / 2)
    assert c["wave_deepwater_wavelength_m"] == pytest.approx(length, rel=1e-12)
    assert c["runup_stockdon_proxy_m"] == pytest.approx(runup, rel=1e-12)
    i = rows["1002"]
    assert all(i[k] is None for k in ("wave_sig_height_m", "wave_mean_period_s",
                                      "wave_deepwater_wavelength_m", "runup_stockdon_proxy_m"))
