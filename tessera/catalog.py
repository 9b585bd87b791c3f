"""Metric registry: groups, their source tables, grids and output columns.

Everything downstream (composites, panels, long form, coverage, workbook
selection) is driven from these tables, so adding a metric means adding a
row here.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Keys that identify one panel row.
KEY_COLUMNS = [
    "country", "region_name", "region_id", "gaul_code", "admin_level",
    "frequency", "period_start", "period_end", "period_label",
]

FREQUENCIES = ("daily", "weekly", "monthly")
STRATEGIES = ("auto", "daily_first", "direct_period")

# With this many regions or more, the automatic strategy reduces each cell
# over the whole period instead of rolling daily regional values up.
DIRECT_PERIOD_REGION_THRESHOLD = 75

# Grid origin of every observation grid, in degrees.
GRID_ORIGIN_LON = 95.0
GRID_ORIGIN_LAT = -10.0


@dataclass(frozen=True)
class Metric:
    key: str        # variable key a user selects
    column: str     # output column of the wide panel
    label: str      # human label used in coverage reports
    group: str


@dataclass(frozen=True)
class Group:
    name: str
    cell_deg: float            # grid cell size in degrees
    scale_m: int               # nominal reduction scale in metres
    first_date: dt.date        # first day the source has data
    tables: tuple[str, ...]    # observation tables feeding the group
    metrics: tuple[Metric, ...] = field(default_factory=tuple)
    summed: bool = False       # period value is a sum of daily values

    @property
    def columns(self) -> list[str]:
        return [m.column for m in self.metrics]


def _metrics(group: str, rows: list[tuple[str, str, str]]) -> tuple[Metric, ...]:
    return tuple(Metric(key, column, label, group) for key, column, label in rows)


# Variable keys, output columns and labels of the sixteen metrics.
CLIMATE = Group(
    "climate", 0.25, 27830, dt.date(1940, 1, 1), ("era5_climate",),
    _metrics("climate", [
        ("temp_mean", "climate_temp_mean_c", "Suhu rata-rata"),
        ("temp_min", "climate_temp_min_c", "Suhu minimum"),
        ("temp_max", "climate_temp_max_c", "Suhu maksimum"),
        ("dewpoint", "climate_dewpoint_mean_c", "Dew point"),
        ("humidity", "climate_relative_humidity_pct", "Kelembaban relatif"),
        ("wind_speed", "climate_wind_speed_10m_ms", "Kecepatan angin 10m"),
        ("pressure", "climate_mean_sea_level_pressure_pa", "Tekanan permukaan laut"),
        ("solar_radiation", "climate_solar_radiation_flux_w_m2", "Radiasi matahari"),
    ]),
)
WAVE = Group(
    "wave", 0.25, 27830, dt.date(1940, 1, 1), ("era5_wave",),
    _metrics("wave", [
        ("wave_height", "wave_sig_height_m", "Tinggi gelombang signifikan"),
        ("wave_period", "wave_mean_period_s", "Periode gelombang"),
    ]),
)
RAINFALL = Group(
    "rainfall", 0.05, 5566, dt.date(1981, 1, 1), ("chirps_rain",),
    _metrics("rainfall", [("rainfall", "rainfall_chirps_mm", "Curah hujan")]),
    summed=True,
)
NDVI = Group(
    "ndvi", 0.01, 1000, dt.date(2000, 2, 24), ("modis_reflectance",),
    _metrics("ndvi", [("ndvi", "ndvi_mean", "NDVI")]),
)
EVI = Group(
    "evi", 0.005, 500, dt.date(2000, 2, 24), ("modis_evi",),
    _metrics("evi", [("evi", "evi_mean", "EVI")]),
)
POLLUTION = Group(
    "pollution", 0.05, 5000, dt.date(2018, 7, 4), ("s5p_no2", "s5p_co", "s5p_aerosol"),
    _metrics("pollution", [
        ("no2", "pollution_no2_tropo_mol_m2", "NO2 troposfer"),
        ("co", "pollution_co_mol_m2", "CO"),
        ("aerosol", "pollution_aerosol_index", "Aerosol index"),
    ]),
)

# Command-line group order; the workbook moves wave to the end.
GROUPS: dict[str, Group] = {g.name: g for g in (CLIMATE, WAVE, RAINFALL, NDVI, EVI, POLLUTION)}
WORKBOOK_GROUP_ORDER = ["climate", "rainfall", "ndvi", "evi", "pollution", "wave"]

METRICS: dict[str, Metric] = {m.key: m for g in GROUPS.values() for m in g.metrics}
METRICS_BY_COLUMN: dict[str, Metric] = {m.column: m for m in METRICS.values()}

# Descriptions of the source tables written into export bundles.
DATASETS = [
    ("climate", "era5_climate", "ERA5 hourly reanalysis: temperature, dew point, wind, pressure, radiation"),
    ("wave", "era5_wave", "ERA5 hourly waves: significant height and mean period"),
    ("rainfall", "chirps_rain", "CHIRPS daily precipitation"),
    ("ndvi", "modis_reflectance", "MODIS daily surface reflectance, cloud-masked NDVI"),
    ("evi", "modis_evi", "MODIS daily enhanced vegetation index"),
    ("pollution", "s5p_no2", "Sentinel-5P tropospheric NO2 column"),
    ("pollution", "s5p_co", "Sentinel-5P CO column"),
    ("pollution", "s5p_aerosol", "Sentinel-5P absorbing aerosol index"),
    ("boundaries", "gaul_level1 / gaul_level2", "Administrative boundaries, levels 1 and 2"),
]


def metric_family(metric: Metric) -> list[str]:
    """Wide-panel columns of one metric, in output order."""
    col = metric.column
    family = [col]
    if GROUPS[metric.group].summed:
        family.append(f"{col}_daily_mean")
    family += [f"{col}_daily_min", f"{col}_daily_max", f"{col}_valid_days"]
    return family


def group_value_columns(group: Group) -> list[str]:
    return [c for m in group.metrics for c in metric_family(m)]


def wide_value_columns(groups: list[str] | None = None) -> list[str]:
    names = groups or list(GROUPS)
    return [c for n in names for c in group_value_columns(GROUPS[n])]


def groups_for_variables(keys: list[str]) -> list[str]:
    """Groups needed by the selected variable keys, in first-use order."""
    out: list[str] = []
    for key in keys:
        if key not in METRICS:
            raise ValueError(f"unknown variable {key!r}")
        g = METRICS[key].group
        if g not in out:
            out.append(g)
    return out
