"""Packaged panel jobs over a folder of tables.

Each function takes the session and the folder holding the tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import KEY_COLUMNS
from ..functions import formulas as fx
from ..operators.composites import composite
from ..operators.zonal import spine, zonal_mean
from ..sources.boundaries import Scope, admin_regions, dissolve_by_name, resolve_scope
from . import defaults as D
from .panel import (PanelRequest, all_groups_metric_rows, group_panel, group_panels, order_panel,
                    outer_join_groups, resolve_strategy, stored_weights)


def districts(spark: SparkSession, data_dir: str, country: str = D.COUNTRY) -> DataFrame:
    return admin_regions(spark, data_dir, country, 2)


def zonal_daily_rainfall(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                         start: dt.date = D.START, end: dt.date = D.END) -> DataFrame:
    """Daily rainfall per district: area-weighted mean of current cell values."""
    regions = districts(spark, data_dir, country)
    w = stored_weights(spark, regions, "rainfall")
    cells = composite(spark, data_dir, "rainfall", start, end, bucket_name="source_date", cells=w)
    return zonal_mean(cells, w, ["rainfall_chirps_mm"], "source_date")


def _district_group_panel(spark, data_dir, group: str, frequency: str, strategy: str,
                          country: str = D.COUNTRY, start: dt.date = D.START,
                          end: dt.date = D.END) -> DataFrame:
    regions = districts(spark, data_dir, country)
    req = PanelRequest(start, end, frequency, strategy, admin_level=2)
    used = resolve_strategy(req, None if strategy != "auto" else regions.count())
    return order_panel(group_panel(spark, data_dir, regions, group, req, used))


def weekly_rainfall_daily_first(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Weekly district rainfall rolled up from daily district means."""
    return _district_group_panel(spark, data_dir, "rainfall", "weekly", "daily_first", **kw)


def panel_daily_first_climate(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Monthly district climate from daily district values (minima are means of daily minima)."""
    return _district_group_panel(spark, data_dir, "climate", "monthly", "daily_first", **kw)


def panel_direct_period_climate(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Monthly district climate from each cell's whole-month composite."""
    return _district_group_panel(spark, data_dir, "climate", "monthly", "direct_period", **kw)


def panel_direct_daily_rainfall(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Daily district rainfall with summary columns filled from the day's value."""
    return _district_group_panel(spark, data_dir, "rainfall", "daily", "direct_period", **kw)


def district_pollution_weekly(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Weekly district air quality from three products, rolled up from daily values."""
    return _district_group_panel(spark, data_dir, "pollution", "weekly", "daily_first", **kw)


def district_vegetation_monthly(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                                start: dt.date = D.START, end: dt.date = D.END) -> DataFrame:
    """Monthly district NDVI and EVI, each on its own fine grid, direct strategy."""
    regions = districts(spark, data_dir, country)
    req = PanelRequest(start, end, "monthly", "direct_period", admin_level=2)
    sp = spine(regions, start, end, "monthly")
    parts = [group_panel(spark, data_dir, regions, g, req, "direct_period", spine_df=sp)
             for g in ("ndvi", "evi")]
    return order_panel(outer_join_groups(parts))


def panel_all_groups(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                     start: dt.date = D.START, end: dt.date = D.END,
                     frequency: str = "monthly", strategy: str = "auto") -> DataFrame:
    """All sixteen metrics per district and month, one row per metric."""
    regions = districts(spark, data_dir, country)
    req = PanelRequest(start, end, frequency, strategy, D.WAVE_BUFFER_KM, admin_level=2)
    rows = all_groups_metric_rows(spark, data_dir, regions, req)
    return rows.orderBy("region_name", "period_start", "region_id", "_g").drop("_g")


def panel_all_groups_direct_many_regions(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                                         start: dt.date = D.START, end: dt.date = D.END, strategy: str = "auto",
                                         edition: str = "gaul_level2_split", waves: str = "era5_wave_coast") -> DataFrame:
    """All sixteen metrics per month for a finer district edition, with waves of offshore cells.

    From 75 districts on, the automatic strategy reduces every cell over the
    whole month; with fewer it starts from daily values, as in
    ``panel_all_groups``.
    """
    stored_as = {"gaul_level2": edition, "era5_wave": waves}
    regions = admin_regions(spark, data_dir, country, 2, stored_as=stored_as)
    req = PanelRequest(start, end, "monthly", strategy, D.WAVE_BUFFER_KM, admin_level=2, stored_as=stored_as)
    rows = all_groups_metric_rows(spark, data_dir, regions, req)
    return rows.orderBy("region_name", "period_start", "region_id", "_g").drop("_g")


def province_panel_all_groups_weekly(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                                     start: dt.date = D.START, end: dt.date = D.END,
                                     strategy: str = "daily_first") -> DataFrame:
    """All sixteen metrics per province and week, one row per metric.

    With few provinces and weekly periods the automatic strategy is
    daily-first, so weekly minima and maxima are means of daily extremes.
    """
    regions = admin_regions(spark, data_dir, country, 1)
    req = PanelRequest(start, end, "weekly", strategy, D.WAVE_BUFFER_KM, admin_level=1)
    rows = all_groups_metric_rows(spark, data_dir, regions, req)
    return rows.orderBy("region_name", "period_start", "region_id", "_g").drop("_g")


def panel_long_form(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                    start: dt.date = D.START, end: dt.date = D.END,
                    frequency: str = "monthly", strategy: str = "auto") -> DataFrame:
    """The wide panel unpivoted: one row per region, period and wide column."""
    req = PanelRequest(start, end, frequency, strategy, D.WAVE_BUFFER_KM, admin_level=2)
    panels = group_panels(spark, data_dir, districts(spark, data_dir, country), req)
    return reduce(DataFrame.unionByName, map(wide_to_long, panels.values()))


def long_rows_to_wide(rows: DataFrame, extra_metrics: list[str] | None = None) -> DataFrame:
    """Pivot metric rows back to one column per metric and statistic."""
    from ..catalog import METRICS_BY_COLUMN, metric_family
    metrics = list(METRICS_BY_COLUMN)
    metrics = [m for m in metrics] + list(extra_metrics or [])
    stat_of = {"value": "", "daily_mean": "_daily_mean", "daily_min": "_daily_min",
               "daily_max": "_daily_max", "valid_days": "_valid_days"}
    aggs = []
    order = []
    for m in metrics:
        fam = metric_family(METRICS_BY_COLUMN[m]) if m in METRICS_BY_COLUMN else [m]
        for stat, suffix in stat_of.items():
            name = m + suffix
            if name not in fam:
                continue
            aggs.append(F.first(F.when(F.col("metric") == m, F.col(stat)), ignorenulls=True).alias(name))
            order.append(name)
    return rows.groupBy(*KEY_COLUMNS).agg(*aggs).select(*KEY_COLUMNS, *order)


def wide_to_long(wide: DataFrame) -> DataFrame:
    """Every non-key column becomes a ``(metric, value)`` row; NULL values are kept."""
    values = [c for c in wide.columns if c not in KEY_COLUMNS]
    return wide.unpivot(KEY_COLUMNS, values, "metric", "value").select(
        *KEY_COLUMNS, "metric", F.col("value").cast("double").alias("value"))


def country_daily_climate(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                          start: dt.date = D.START, end: dt.date = D.END) -> DataFrame:
    """Daily climate for the whole country as one dissolved region."""
    regions = resolve_scope(spark, data_dir, Scope(country, admin_level=0))
    req = PanelRequest(start, end, "daily", "auto", admin_level=0)
    strategy = resolve_strategy(req, 1)
    return order_panel(group_panel(spark, data_dir, regions, "climate", req, strategy))


def wave_runup_monthly(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                       start: dt.date = D.START, end: dt.date = D.END,
                       beta: float = D.BEACH_SLOPE, buffer_km: float = D.WAVE_BUFFER_KM) -> DataFrame:
    """Monthly district wave conditions with deep-water wavelength and run-up proxy."""
    regions = districts(spark, data_dir, country)
    req = PanelRequest(start, end, "monthly", "direct_period", buffer_km, admin_level=2)
    wide = group_panel(spark, data_dir, regions, "wave", req, "direct_period")
    length, runup = fx.runup_proxy(F.col("wave_sig_height_m"), F.col("wave_mean_period_s"), beta)
    return wide.select("region_id", "period_start", "wave_sig_height_m", "wave_mean_period_s",
                       length.alias("wave_deepwater_wavelength_m"),
                       runup.alias("runup_stockdon_proxy_m"))


def name_dissolved_rainfall_monthly(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                                    start: dt.date = D.START, end: dt.date = D.END) -> DataFrame:
    """Monthly rainfall per district name, same-named districts merged into one region."""
    regions = dissolve_by_name(districts(spark, data_dir, country))
    req = PanelRequest(start, end, "monthly", "daily_first", admin_level=2)
    sp = spine(regions.select("country", "region_name", "region_id", "gaul_code", "admin_level")
               .distinct(), start, end, "monthly")
    return order_panel(group_panel(spark, data_dir, regions, "rainfall", req, "daily_first",
                                   spine_df=sp))


def select_variables_panel(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                           start: dt.date = D.START, end: dt.date = D.END,
                           variables: tuple[str, ...] = ("rainfall", "no2", "wave_height")) -> DataFrame:
    """Province panel of only the chosen variables, groups outer-joined on the keys."""
    from .workbook import selected_panel
    regions = resolve_scope(spark, data_dir, Scope(country, admin_level=1, all_regions=True))
    req = PanelRequest(start, end, "monthly", "daily_first", D.WAVE_BUFFER_KM, admin_level=1)
    return order_panel(selected_panel(spark, data_dir, regions, req, list(variables)))


