"""Per-cell reduction over time: the composite of each metric group.

For a time bucket (a day, or a whole period) every cell gets one value per
metric: means of the per-observation formulas, extremes of temperature, the
sum of rainfall.  Time is always reduced before space.

All source tables of a group are read in one union, tagged by table.  The
current-row selection groups by the full observation key, so repeated
deliveries collapse in the map-side partial aggregate before the only
shuffle of raw rows; the composite aggregate then shuffles one partial row
per cell, bucket and task.  No single cell, bucket or group of copies can
pile up in one task, however large it is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import GROUPS, Group
from ..functions import formulas as fx
from ..sources.observations import DELIVERY_TABLES, TABLE_BANDS, cell_range_filter, read_observations

# Derived per-observation columns of each group, from current band values.
def _climate_obs() -> dict[str, Column]:
    t = fx.celsius(F.col("temperature_2m"))
    d = fx.celsius(F.col("dewpoint_temperature_2m"))
    return {
        "temp_c": t,
        "dewpoint_c": d,
        "relative_humidity_pct": fx.relative_humidity(t, d),
        "wind_speed_ms": fx.wind_speed(F.col("u_component_of_wind_10m"), F.col("v_component_of_wind_10m")),
        "pressure_pa": F.col("mean_sea_level_pressure"),
        "solar_w_m2": F.col("mean_surface_downward_short_wave_radiation_flux"),
    }


def _climate_agg() -> dict[str, Column]:
    return {
        "climate_temp_mean_c": F.avg("temp_c"),
        "climate_temp_min_c": F.min("temp_c"),
        "climate_temp_max_c": F.max("temp_c"),
        "climate_dewpoint_mean_c": F.avg("dewpoint_c"),
        # Clamped after the time mean, never per hour.
        "climate_relative_humidity_pct": fx.clamp(F.avg("relative_humidity_pct"), 0.0, 100.0),
        "climate_wind_speed_10m_ms": F.avg("wind_speed_ms"),
        "climate_mean_sea_level_pressure_pa": F.avg("pressure_pa"),
        "climate_solar_radiation_flux_w_m2": F.avg("solar_w_m2"),
    }


def _wave_obs() -> dict[str, Column]:
    return {
        "height_m": F.col("significant_height_of_combined_wind_waves_and_swell"),
        "period_s": F.col("mean_wave_period"),
    }


def _wave_agg() -> dict[str, Column]:
    return {"wave_sig_height_m": F.avg("height_m"), "wave_mean_period_s": F.avg("period_s")}


def _rain_obs() -> dict[str, Column]:
    return {"precipitation_mm": F.col("precipitation")}


def _rain_agg() -> dict[str, Column]:
    return {"rainfall_chirps_mm": F.sum("precipitation_mm")}


def _ndvi_obs() -> dict[str, Column]:
    # Clamped per observation, before the time mean.
    return {"ndvi": fx.ndvi(F.col("sur_refl_b01"), F.col("sur_refl_b02"), F.col("state_1km"))}


def _ndvi_agg() -> dict[str, Column]:
    return {"ndvi_mean": F.avg("ndvi")}


def _evi_obs() -> dict[str, Column]:
    return {"evi_value": F.col("EVI")}


def _evi_agg() -> dict[str, Column]:
    return {"evi_mean": F.avg("evi_value")}


def _pollution_obs() -> dict[str, Column]:
    return {
        "no2": F.col("tropospheric_NO2_column_number_density"),
        "co": F.col("CO_column_number_density"),
        "aerosol": F.col("absorbing_aerosol_index"),
    }


def _pollution_agg() -> dict[str, Column]:
    # Each product is averaged over its own rows only: the other products'
    # rows carry NULL in this column and avg ignores them.
    return {
        "pollution_no2_tropo_mol_m2": F.avg("no2"),
        "pollution_co_mol_m2": F.avg("co"),
        "pollution_aerosol_index": F.avg("aerosol"),
    }


OBSERVATION_FORMULAS: dict[str, Callable[[], dict[str, Column]]] = {
    "climate": _climate_obs, "wave": _wave_obs, "rainfall": _rain_obs,
    "ndvi": _ndvi_obs, "evi": _evi_obs, "pollution": _pollution_obs,
}
# Formulas that make one column of several bands which no other formula reads.
# They are applied before the current rows are picked, so that only their
# result is shuffled and not the bands.
MERGED_BANDS = {"climate": ["wind_speed_ms"], "ndvi": ["ndvi"]}
COMPOSITE_AGGREGATES: dict[str, Callable[[], dict[str, Column]]] = {
    "climate": _climate_agg, "wave": _wave_agg, "rainfall": _rain_agg,
    "ndvi": _ndvi_agg, "evi": _evi_agg, "pollution": _pollution_agg,
}


def _group_observations(spark: SparkSession, data_dir: str, group: Group,
                        start: dt.date | None, end: dt.date | None, stored_as: dict[str, str]) -> DataFrame:
    """Raw rows of every table of the group, tagged with their table name."""
    parts = []
    for table in group.tables:
        df = read_observations(spark, data_dir, table, start, end, stored_as=stored_as.get(table))
        if table not in DELIVERY_TABLES:
            df = df.withColumn("ingest_ts", F.lit(None).cast("timestamp_ntz"))
        parts.append(df.withColumn("src", F.lit(table)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def current_observations(spark: SparkSession, data_dir: str, group: Group,
                         start: dt.date | None, end: dt.date | None,
                         bucket: Callable[[Column], Column] | None = None,
                         cells: DataFrame | None = None,
                         stored_as: dict[str, str] | None = None) -> DataFrame:
    """Current rows of a group with its per-observation formulas applied.

    ``bucket`` maps the observation date to a time bucket (a day or a
    period start).  ``cells`` limits the rows to the grid cells that it
    lists in ``ix`` and ``iy``.  ``stored_as`` maps a source table to the
    table to read in its place.
    """
    raw = _group_observations(spark, data_dir, group, start, end, stored_as or {})
    if cells is not None:
        raw = raw.where(cell_range_filter(cells))
    day = F.to_date("ts")
    raw = raw.withColumn("bucket", bucket(day) if bucket else day)
    bands = [c for t in group.tables for c in TABLE_BANDS[t]]
    types = dict(raw.dtypes)
    raw = raw.withColumns({b: fx.nan_to_null(F.col(b)) for b in bands if types[b] == "double"})
    derived = OBSERVATION_FORMULAS[group.name]()
    merged = {n: derived.pop(n) for n in MERGED_BANDS.get(group.name, [])}
    raw = raw.withColumns(merged)
    picked = [*bands, *merged]
    # Per-column picks keep the aggregation buffers primitive (hash
    # aggregate); rows tied on ingest_ts are copies.
    if all(t in DELIVERY_TABLES for t in group.tables):
        picks = [F.max_by(F.col(b), F.col("ingest_ts")).alias(b) for b in picked]
    else:
        picks = [F.first(b).alias(b) for b in picked]
    cur = raw.groupBy("ix", "iy", "bucket", "src", "ts").agg(*picks)
    if cells is not None:
        # Spark moves this join below the aggregate, before any shuffle, when the cells are few
        # enough to broadcast; otherwise copies collapse first.
        cur = cur.join(cells.select("ix", "iy"), ["ix", "iy"], "left_semi")
    return cur.select("ix", "iy", "bucket", "src", "ts", *picked,
                      *[c.alias(n) for n, c in derived.items()])


def composite(spark: SparkSession, data_dir: str, group_name: str,
              start: dt.date | None, end: dt.date | None,
              bucket: Callable[[Column], Column] | None = None,
              bucket_name: str = "bucket", cells: DataFrame | None = None,
              stored_as: dict[str, str] | None = None) -> DataFrame:
    """``(ix, iy, <bucket_name>, metric columns…)``: one row per cell and bucket with data.

    With ``cells``, only for the grid cells listed there.
    """
    group = GROUPS[group_name]
    obs = current_observations(spark, data_dir, group, start, end, bucket, cells, stored_as)
    aggs = COMPOSITE_AGGREGATES[group_name]()
    out = obs.groupBy("ix", "iy", "bucket").agg(*[c.alias(n) for n, c in aggs.items()])
    return out.withColumnRenamed("bucket", bucket_name)


def composite_of_current(current: DataFrame, group_name: str, bucket: Column,
                         bucket_name: str = "bucket") -> DataFrame:
    """Composite of rows that are already current (one per cell and time)."""
    derived = OBSERVATION_FORMULAS[group_name]()
    aggs = COMPOSITE_AGGREGATES[group_name]()
    obs = current.select("ix", "iy", bucket.alias(bucket_name), *[c.alias(n) for n, c in derived.items()])
    return obs.groupBy("ix", "iy", bucket_name).agg(*[c.alias(n) for n, c in aggs.items()])
