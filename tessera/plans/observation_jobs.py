"""Packaged jobs over observation tables: current rows, formulas, composites, availability."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import GROUPS
from ..functions import formulas as fx
from ..functions.periods import calendar, calendar_from, day_span, period_end_of, period_start_of
from ..operators.composites import composite
from ..operators.deliveries import latest_per_key
from ..session import scratch_path
from ..sources.observations import (OBSERVATION_KEYS, TABLE_BANDS, read_observations, read_table)
from . import defaults as D
from .store import CurrentTable


def _ntz(value: dt.datetime):
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def current_table(spark: SparkSession, data_dir: str, table: str,
                  start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Current row per (ix, iy, ts): the latest delivery, NaN as NULL."""
    df = read_observations(spark, data_dir, table, start, end)
    return latest_per_key(df, OBSERVATION_KEYS, "ingest_ts")


def merge_deliveries(spark: SparkSession, data_dir: str, table: str, target: str | None = None,
                     batches: int = 2) -> DataFrame:
    """Upsert a delivery table into a current table and return it.

    The deliveries are merged in ``batches`` slices of ingest time, each an
    upsert into the table written before, which is how new deliveries are
    merged in production.  The final table does not depend on the slicing.
    """
    target = target or scratch_path(spark, "current", f"{table}-{uuid.uuid4().hex[:12]}")
    store = CurrentTable(spark, target, OBSERVATION_KEYS, "ingest_ts")
    raw = read_table(spark, data_dir, table)
    if batches <= 1:
        store.merge(raw)
    else:
        bounds = raw.agg(F.min("ingest_ts").alias("lo"), F.max("ingest_ts").alias("hi")).first()
        if bounds["lo"] is None:
            store.merge(raw)
        else:
            lo, hi = bounds["lo"], bounds["hi"]
            step = (hi - lo) / batches
            for i in range(batches):
                a = lo + step * i
                sl = raw.where(F.col("ingest_ts") >= _ntz(a)) if i else raw
                if i < batches - 1:
                    b = lo + step * (i + 1)
                    sl = sl.where(F.col("ingest_ts") < _ntz(b))
                store.merge(sl)
    return store.read()


def merge_climate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current hourly climate table from preliminary and revised deliveries."""
    return merge_deliveries(spark, data_dir, "era5_climate")


def merge_wave_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current hourly wave table from preliminary and revised deliveries."""
    return merge_deliveries(spark, data_dir, "era5_wave")


def merge_rain_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily rainfall table from preliminary and final deliveries."""
    return merge_deliveries(spark, data_dir, "chirps_rain")


def scan_climate_range(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 3, 1),
                       end_exclusive: dt.date = dt.date(2024, 4, 1),
                       bands: tuple[str, ...] = ("temperature_2m", "dewpoint_temperature_2m")) -> DataFrame:
    """Current hourly climate rows for a half-open time range, only the needed bands."""
    df = read_observations(spark, data_dir, "era5_climate", start,
                           end_exclusive - dt.timedelta(days=1), list(bands))
    return latest_per_key(df, OBSERVATION_KEYS, "ingest_ts").select(*OBSERVATION_KEYS, *bands)


def climate_hourly_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current hourly observation: Celsius temperatures, humidity (unclamped), wind speed."""
    cur = current_table(spark, data_dir, "era5_climate")
    t = fx.celsius(F.col("temperature_2m"))
    d = fx.celsius(F.col("dewpoint_temperature_2m"))
    return cur.select(
        *OBSERVATION_KEYS, t.alias("temp_c"), d.alias("dewpoint_c"),
        fx.relative_humidity(t, d).alias("relative_humidity_pct"),
        fx.wind_speed(F.col("u_component_of_wind_10m"), F.col("v_component_of_wind_10m")).alias("wind_speed_ms"))


def ndvi_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reflectance observation: cloud-mask verdict and NDVI."""
    df = read_table(spark, data_dir, "modis_reflectance").dropDuplicates(OBSERVATION_KEYS)
    return df.select(*OBSERVATION_KEYS, fx.cloud_clear(F.col("state_1km")).alias("clear"),
                     fx.ndvi(F.col("sur_refl_b01"), F.col("sur_refl_b02"), F.col("state_1km")).alias("ndvi"))


def monthly_composite(spark: SparkSession, data_dir: str, group: str,
                      start: dt.date = D.START, end: dt.date = D.END) -> DataFrame:
    """Per cell and calendar month: the group's composite metrics."""
    return composite(spark, data_dir, group, start, end,
                     bucket=lambda d: period_start_of(d, start, "monthly"), bucket_name="period_start")


def composite_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight climate metrics per climate cell and month."""
    return monthly_composite(spark, data_dir, "climate")


def composite_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wave height and period per wave cell and month."""
    return monthly_composite(spark, data_dir, "wave")


def composite_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rainfall per rainfall cell and month."""
    return monthly_composite(spark, data_dir, "rainfall")


def composite_ndvi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cloud-free NDVI per reflectance cell and month."""
    return monthly_composite(spark, data_dir, "ndvi")


def composite_evi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean EVI per cell and month."""
    return monthly_composite(spark, data_dir, "evi")


def composite_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NO2, CO and aerosol index per cell and month, three products aligned."""
    return monthly_composite(spark, data_dir, "pollution")


def source_availability(spark: SparkSession, data_dir: str, start: dt.date = D.START,
                        end: dt.date = D.END, frequency: str = "monthly") -> DataFrame:
    """Per dataset and period: distinct observations and whether there is any."""
    tables = list(TABLE_BANDS)
    parts = None
    for t in tables:
        df = (read_observations(spark, data_dir, t, start, end, bands=[])
              .select(F.lit(t).alias("dataset"), *OBSERVATION_KEYS))
        parts = df if parts is None else parts.unionByName(df)
    counted = (parts.dropDuplicates(["dataset", *OBSERVATION_KEYS])
               .withColumn("period_start", period_start_of(F.to_date("ts"), start, frequency))
               .groupBy("dataset", "period_start").agg(F.count("*").alias("observation_count")))
    cal = calendar(spark, start, end, frequency).select("period_start")
    grid = cal.select(F.explode(F.array(*[F.lit(t) for t in tables])).alias("dataset"), "period_start")
    out = grid.join(counted, ["dataset", "period_start"], "left")
    n = F.coalesce(F.col("observation_count"), F.lit(0).cast("long"))
    return out.select("dataset", "period_start", n.alias("observation_count"), (n > 0).alias("has_data"))


def calendar_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly periods spanning the days of the rainfall table."""
    span = day_span(read_table(spark, data_dir, "chirps_rain").select("ts"))
    parts = [calendar_from(span, F.col("first_day"), F.col("last_day"), f)
             for f in ("daily", "weekly", "monthly")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def calendar_day_membership(spark: SparkSession, data_dir: str, start: dt.date = D.START,
                            end: dt.date = D.END) -> DataFrame:
    """Each observed rainfall day with its weekly and monthly period."""
    days = (read_observations(spark, data_dir, "chirps_rain", start, end, bands=[])
            .select(F.to_date("ts").alias("source_date")).distinct())
    parts = []
    for f in ("weekly", "monthly"):
        ps = period_start_of(F.col("source_date"), start, f)
        parts.append(days.select(F.lit(f).alias("frequency"), ps.alias("period_start"),
                                 period_end_of(ps, end, f).alias("period_end"), "source_date"))
    return parts[0].unionByName(parts[1])
