"""Packaged case-report jobs: cleaning, period assignment, joins onto districts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_name
from ..operators.cases import (aggregate_cases, assign_periods, join_cases_by_period,
                               join_cases_by_region, unmatched_case_names)
from ..operators.overlay import common_areas
from ..operators.zonal import spine
from ..session import new_scratch_folder, write_tables
from ..sources.boundaries import admin_regions
from ..sources.cases import load_reports, load_uploads
from ..sources.observations import read_table
from . import defaults as D
from .panel_jobs import weekly_rainfall_daily_first

LEAST_COMMON_AREA = 1e-6  # square degrees; less is a border drawn in two ways


def ingest_case_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned case reports: parsed dates and counts, normalised names, repeats once.

    Writes ``case_reports``, which is returned, and ``case_quarantine``: rows
    with an unreadable date, with the reason.
    """
    clean, quarantine = load_reports(spark, data_dir)
    return write_tables(spark, out_dir or new_scratch_folder(spark, "case-reports"),
                        {"case_reports": clean, "case_quarantine": quarantine})["case_reports"]


def case_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case rows whose date is present but unreadable, with the reason."""
    _, quarantine = load_reports(spark, data_dir)
    return quarantine


def import_uploads(spark: SparkSession, reports: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Case uploads of health facilities, one per facility and month of arrival, each in its own date style.

    Returns one row per upload.  Writes ``loaded_cases`` with their dates,
    and ``rejected_cases``: every row of a refused upload and every row
    without a readable date, with the reason.  Both, and the result, are
    read from ``dated_cases``: all rows with the style of their upload.
    """
    month = F.trunc(F.to_date("received_ts"), "month").alias("upload_month")
    rows = reports.select("report_id", "facility_id", month, "date", "district", "dengue_cases").distinct()
    out_dir = out_dir or new_scratch_folder(spark, "case-uploads")
    uploads, loaded, rejected = load_uploads(
        rows, ["facility_id", "upload_month"], lambda dated: write_tables(spark, out_dir, {"dated_cases": dated})["dated_cases"])
    write_tables(spark, out_dir, {"loaded_cases": loaded, "rejected_cases": rejected})
    return uploads.select("facility_id", "upload_month", "status", "date_style", "row_count", "loaded_count", "dengue_cases")


def normalize_case_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How free-text district spellings collapse to join keys, with report counts."""
    raw = read_table(spark, data_dir, "dengue_reports").select("report_id", "district").distinct()
    return (raw.select(normalize_name(F.col("district")).alias("region_name_key"), "district")
               .groupBy("region_name_key", "district").agg(F.count("*").alias("report_count")))


def assign_cases_to_weeks(spark: SparkSession, data_dir: str, start: dt.date = D.START,
                          end: dt.date = D.END) -> DataFrame:
    """Each kept report with the weekly period holding its onset date."""
    clean, _ = load_reports(spark, data_dir)
    return assign_periods(clean, start, end, "weekly").select(
        "report_id", "source_date", "period_start", "period_end")


def _district_spine(spark, data_dir, country, start, end, frequency) -> DataFrame:
    regions = admin_regions(spark, data_dir, country, 2)
    return spine(regions, start, end, frequency)


def cases_by_region_period(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                           start: dt.date = D.START, end: dt.date = D.END,
                           frequency: str = "weekly", out_dir: str | None = None) -> DataFrame:
    """Weekly case totals on every district-week, matched by normalised name.

    Writes ``case_totals`` by name and period, and ``unmatched_names``: case
    names that match no district, with their case totals.
    """
    clean, _ = load_reports(spark, data_dir)
    agg = aggregate_cases(clean, start, end, frequency, by_region=True, how="sum")
    regions = admin_regions(spark, data_dir, country, 2)
    out_dir = out_dir or new_scratch_folder(spark, "case-names")
    agg = write_tables(spark, out_dir, {"case_totals": agg})["case_totals"]
    write_tables(spark, out_dir, {"unmatched_names": unmatched_case_names(agg, regions)})
    sp = spine(regions, start, end, frequency)
    return join_cases_by_region(sp, agg).select("region_id", "region_name", "period_start", "dengue_cases")


def unmatched_case_districts(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                             start: dt.date = D.START, end: dt.date = D.END,
                             frequency: str = "weekly") -> DataFrame:
    """Case district names that match no district, with their case totals."""
    clean, _ = load_reports(spark, data_dir)
    agg = aggregate_cases(clean, start, end, frequency, by_region=True, how="sum")
    regions = admin_regions(spark, data_dir, country, 2)
    return unmatched_case_names(agg, regions)


def cases_by_period_all_regions(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                                start: dt.date = D.START, end: dt.date = D.END) -> DataFrame:
    """Country-wide weekly case totals given to every district."""
    clean, _ = load_reports(spark, data_dir)
    agg = aggregate_cases(clean, start, end, "weekly", by_region=False, how="sum")
    sp = _district_spine(spark, data_dir, country, start, end, "weekly")
    return join_cases_by_period(sp, agg).select("region_id", "period_start", "dengue_cases")


def case_aggregate_modes(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                         start: dt.date = D.START, end: dt.date = D.END) -> DataFrame:
    """Monthly per-district mean, maximum and minimum of reported counts."""
    clean, _ = load_reports(spark, data_dir)
    agg = aggregate_cases(clean, start, end, "monthly", by_region=True, how=["mean", "max", "min"])
    sp = _district_spine(spark, data_dir, country, start, end, "monthly")
    return join_cases_by_region(sp, agg).select(
        "region_id", "period_start", "dengue_cases_mean", "dengue_cases_max", "dengue_cases_min")


def merged_dengue_panel(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                        start: dt.date = D.START, end: dt.date = D.END) -> DataFrame:
    """Weekly district rainfall panel with dengue cases alongside."""
    panel = weekly_rainfall_daily_first(spark, data_dir, country=country, start=start, end=end)
    clean, _ = load_reports(spark, data_dir)
    agg = aggregate_cases(clean, start, end, "weekly", by_region=True, how="sum")
    cols = panel.columns + ["dengue_cases"]
    return join_cases_by_region(panel, agg).select(*cols).orderBy("region_name", "period_start", "region_id")


def land_shares(old: DataFrame, new: DataFrame, least_area: float = LEAST_COMMON_AREA) -> DataFrame:
    """``(region_name_key, region_id, share)``: how the land of each old name is spread over the new regions.

    Old regions of one normalised name count as one.  Shares of a name add
    up to 1 over the new regions with which it has land in common.
    """
    named = old.select(normalize_name(F.col("region_name")).alias("region_name_key"), "geometry")
    common = common_areas(named, new.select("region_id", "geometry"), "region_name_key", "region_id")
    whole = Window.partitionBy("region_name_key")
    return common.where(F.col("area") >= least_area).select(
        "region_name_key", "region_id", (F.col("area") / F.sum("area").over(whole)).alias("share"))


def restate_cases_new_districts(spark: SparkSession, data_dir: str, country: str = D.COUNTRY, start: dt.date = D.START,
                                end: dt.date = D.END, edition: str = "gaul_level2_split", out_dir: str | None = None) -> DataFrame:
    """Monthly cases, reported under old district names, for the districts of a newer edition.

    Each name's total is shared out by area.  A new district without any
    total in a month has NULL.  Writes the shares (``land_shares``).
    """
    new = admin_regions(spark, data_dir, country, 2, stored_as={"gaul_level2": edition})
    shares = land_shares(admin_regions(spark, data_dir, country, 2), new)
    shares = write_tables(spark, out_dir or new_scratch_folder(spark, "new-districts"), {"land_shares": shares})["land_shares"]
    clean, _ = load_reports(spark, data_dir)
    totals = aggregate_cases(clean, start, end, "monthly")
    cases = totals.join(shares, "region_name_key").groupBy("region_id", "period_start").agg(
        F.sum(F.col("dengue_cases") * F.col("share")).alias("dengue_cases"))
    return spine(new, start, end, "monthly").join(cases, ["region_id", "period_start"], "left").select(
        "region_id", "region_name", "period_start", "dengue_cases")
