"""Command-line style export: the full panel written wide, long and merged with cases.

The metric rows are computed once and written; every other output (wide,
long, merged with cases) is derived from that written table, so the
expensive plan runs exactly once and later steps start from stored data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import DATASETS, KEY_COLUMNS, METRICS_BY_COLUMN
from ..functions import formulas as fx
from ..functions.periods import calendar
from ..operators.cases import aggregate_cases, join_cases_by_period, join_cases_by_region
from ..session import new_scratch_folder, write_tables
from ..sources.boundaries import Scope, check_scope_exists, resolve_scope
from ..sources.cases import CaseFile, load_reports, read_case_csv
from ..sources.observations import TABLE_BANDS
from . import defaults as D
from .panel import PanelRequest, all_groups_metric_rows
from .panel_jobs import long_rows_to_wide, wide_to_long

RUNUP_METRICS = ["wave_deepwater_wavelength_m", "runup_stockdon_proxy_m"]
ROW_COLUMNS = KEY_COLUMNS + ["metric", "value", "daily_mean", "daily_min", "daily_max", "valid_days"]


def runup_rows(rows: DataFrame, beta: float) -> DataFrame:
    """Run-up metric rows from each region-period's wave height and period."""
    wave = (rows.where(F.col("metric").isin("wave_sig_height_m", "wave_mean_period_s"))
                .groupBy(*KEY_COLUMNS)
                .agg(F.first(F.when(F.col("metric") == "wave_sig_height_m", F.col("value")), True).alias("h"),
                     F.first(F.when(F.col("metric") == "wave_mean_period_s", F.col("value")), True).alias("t")))
    length, runup = fx.runup_proxy(F.col("h"), F.col("t"), beta)
    none_d = F.lit(None).cast("double")
    structs = [F.struct(F.lit(name).alias("metric"), col.cast("double").alias("value"))
               for name, col in zip(RUNUP_METRICS, (length, runup))]
    return (wave.select(*KEY_COLUMNS, F.explode(F.array(*structs)).alias("r"))
                .select(*KEY_COLUMNS, "r.metric", "r.value", none_d.alias("daily_mean"),
                        none_d.alias("daily_min"), none_d.alias("daily_max"),
                        F.lit(None).cast("long").alias("valid_days")))


def metadata_rows(spark: SparkSession, country: str, scope: Scope, frequency: str, start: dt.date,
                  end: dt.date, buffer_km: float, beta: float | None, case_source: str) -> DataFrame:
    rows = [("country", country), ("region_name", scope.region_name or ""),
            ("parent_region_name", scope.parent_region_name or ""), ("admin_level", str(scope.admin_level)),
            ("all_regions", str(scope.all_regions)), ("frequency", frequency),
            ("start_date", start.isoformat()), ("end_date", end.isoformat()),
            ("wave_buffer_km", str(buffer_km)), ("beach_slope_beta", "" if beta is None else str(beta)),
            ("dengue_file", case_source)]
    return spark.createDataFrame(rows, "key string, value string")


def export_bundle(spark: SparkSession, data_dir: str, out_dir: str, scope: Scope, start: dt.date,
                  end: dt.date, frequency: str = "monthly", strategy: str = "daily_first",
                  buffer_km: float = D.WAVE_BUFFER_KM, beta: float | None = D.BEACH_SLOPE,
                  with_cases: bool = True, case_aggregate: str = "sum",
                  case_file: CaseFile | None = None) -> dict[str, DataFrame]:
    """Write data_wide, data_long, merged_dengue, periods, metadata and datasets under ``out_dir``.

    Case rows with an unreadable date are written to ``rejected_cases``.

    ``case_aggregate`` (sum, mean, max or min) reduces the case counts of
    each district and period before they are merged.  Cases come from
    ``case_file`` or else from the table ``dengue_reports``.
    """
    check_scope_exists(spark, data_dir, scope)
    regions = resolve_scope(spark, data_dir, scope)
    req = PanelRequest(start, end, frequency, strategy, buffer_km, admin_level=scope.admin_level)
    if beta is not None and not 0 < beta <= 1:
        raise ValueError("beach slope must be in (0, 1]")
    out = write_tables(spark, out_dir, {"metric_rows": all_groups_metric_rows(spark, data_dir, regions, req).drop("_g")})
    rows = out["metric_rows"]
    if beta is not None:
        out |= write_tables(spark, out_dir, {"runup_rows": runup_rows(rows, beta)})
        rows = rows.unionByName(out["runup_rows"])

    extra = RUNUP_METRICS if beta is not None else []
    wide = long_rows_to_wide(rows, extra)

    def write(name: str, df: DataFrame, small: bool = False) -> None:
        out.update(write_tables(spark, out_dir, {name: df.coalesce(1) if small else df}))

    write("data_wide", wide.orderBy("region_name", "period_start", "region_id"))
    write("data_long", wide_to_long(out["data_wide"]))
    if with_cases:
        if case_file:
            clean, rejected = read_case_csv(spark, case_file.path, case_file.date_column, case_file.cases_column,
                                            case_file.region_column)
        else:
            clean, rejected = load_reports(spark, data_dir)
        write("rejected_cases", rejected)
        by_region = case_file is None or case_file.region_column is not None
        agg = aggregate_cases(clean, start, end, frequency, by_region, case_aggregate)
        join = join_cases_by_region if by_region else join_cases_by_period
        write("merged_dengue", join(out["data_wide"], agg).select(*out["data_wide"].columns, "dengue_cases")
              .orderBy("region_name", "period_start", "region_id"))
    write("periods", calendar(spark, start, end, frequency).drop("frequency"), small=True)
    meta = metadata_rows(spark, scope.country, scope, frequency, start, end, buffer_km, beta,
                         (case_file.path if case_file else "dengue_reports") if with_cases else "")
    if with_cases and case_aggregate != "sum":
        meta = meta.unionByName(spark.createDataFrame([("dengue_aggregate", case_aggregate)], meta.schema))
    write("metadata", meta, small=True)
    datasets = spark.createDataFrame(
        [(g, t, ", ".join(TABLE_BANDS.get(t, [])), note) for g, t, note in DATASETS],
        "group string, dataset string, variables string, notes string")
    write("datasets", datasets, small=True)
    metric_order = F.array(*[F.lit(m) for m in list(METRICS_BY_COLUMN) + extra])
    out["metric_rows"] = rows.orderBy("region_name", "period_start", "region_id",
                                      F.array_position(metric_order, F.col("metric"))).select(*ROW_COLUMNS)
    return out


def export_panel_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly district export of all metrics with run-up and case merge; returns the metric rows."""
    out_dir = out_dir or new_scratch_folder(spark, "exports")
    scope = Scope(D.COUNTRY, admin_level=2, all_regions=True)
    return export_bundle(spark, data_dir, out_dir, scope, D.START, D.END, "monthly", "auto",
                         D.WAVE_BUFFER_KM, D.BEACH_SLOPE)["metric_rows"]


def export_panel_bundle_weekly_cases_mean(spark: SparkSession, data_dir: str,
                                          out_dir: str | None = None) -> DataFrame:
    """Weekly district export with the mean of reported case counts; returns the case merge.

    The same bundle as the monthly export, with weekly periods counted from
    the start date, and each district-week's case figure the mean of its
    reports' counts instead of their sum.
    """
    out_dir = out_dir or new_scratch_folder(spark, "exports")
    scope = Scope(D.COUNTRY, admin_level=2, all_regions=True)
    tables = export_bundle(spark, data_dir, out_dir, scope, D.START, D.END, "weekly", "daily_first",
                           D.WAVE_BUFFER_KM, D.BEACH_SLOPE, case_aggregate="mean")
    merged = tables["merged_dengue"]
    rest = [c for c in merged.columns if c not in KEY_COLUMNS]
    return merged.select(*KEY_COLUMNS, *rest).orderBy("region_name", "period_start", "region_id")
