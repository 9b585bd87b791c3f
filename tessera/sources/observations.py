"""Observation tables: one row per cell and acquisition time, bands as columns.

Readers filter the raw ``ts`` column with literal bounds, so the predicate
reaches the Parquet scan, and select only the bands a job needs, so the
scan reads only those columns.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bands of each observation table.
TABLE_BANDS: dict[str, list[str]] = {
    "era5_climate": [
        "temperature_2m", "dewpoint_temperature_2m", "u_component_of_wind_10m",
        "v_component_of_wind_10m", "mean_sea_level_pressure",
        "mean_surface_downward_short_wave_radiation_flux",
    ],
    "era5_wave": ["significant_height_of_combined_wind_waves_and_swell", "mean_wave_period"],
    "chirps_rain": ["precipitation"],
    "modis_reflectance": ["sur_refl_b01", "sur_refl_b02", "state_1km"],
    "modis_evi": ["EVI"],
    "s5p_no2": ["tropospheric_NO2_column_number_density"],
    "s5p_co": ["CO_column_number_density"],
    "s5p_aerosol": ["absorbing_aerosol_index"],
}

# Tables delivered more than once per cell and time: the latest delivery
# (greatest ingest_ts) is the current value.
DELIVERY_TABLES = {"era5_climate", "era5_wave", "chirps_rain"}

OBSERVATION_KEYS = ["ix", "iy", "ts"]


def table_path(data_dir: str, name: str) -> str:
    """Where a table lies: in the data folder, unless ``name`` is a path of its own."""
    if "/" in name:
        return name
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def ts_literal(day: dt.date) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def time_range_filter(start: dt.date | None, end_exclusive: dt.date | None) -> Column | None:
    cond = None
    if start is not None:
        cond = F.col("ts") >= ts_literal(start)
    if end_exclusive is not None:
        c = F.col("ts") < ts_literal(end_exclusive)
        cond = c if cond is None else cond & c
    return cond


def cell_range_filter(cells: DataFrame) -> Column:
    """Literal bounds of a table of grid cells, so that a scan skips all row groups outside of them."""
    low_x, high_x, low_y, high_y = cells.agg(F.min("ix"), F.max("ix"), F.min("iy"), F.max("iy")).first()
    if low_x is None:
        return F.lit(False)
    return F.col("ix").between(low_x, high_x) & F.col("iy").between(low_y, high_y)


def read_observations(spark: SparkSession, data_dir: str, table: str,
                      start: dt.date | None = None, end: dt.date | None = None,
                      bands: list[str] | None = None, stored_as: str | None = None) -> DataFrame:
    """Raw rows of one observation table for days ``start`` to ``end`` inclusive.

    ``stored_as`` names another table of the same layout to read instead.

    Only the keys, the wanted bands and (for delivery tables) ``ingest_ts``
    are read.
    """
    cols = list(OBSERVATION_KEYS)
    cols += bands if bands is not None else TABLE_BANDS[table]
    if table in DELIVERY_TABLES:
        cols.append("ingest_ts")
    df = read_table(spark, data_dir, stored_as or table).select(*cols)
    cond = time_range_filter(start, end + dt.timedelta(days=1) if end else None)
    return df.where(cond) if cond is not None else df
