"""Case aggregation per period (and region name) and its joins onto panels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.periods import period_end_of, period_start_of
from ..functions.text import normalize_name

AGGREGATES = ("sum", "mean", "max", "min")


def in_range(cases: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return cases.where((F.col("source_date") >= F.lit(start)) & (F.col("source_date") <= F.lit(end)))


def assign_periods(cases: DataFrame, start: dt.date, end: dt.date, frequency: str) -> DataFrame:
    """Cases inside the range with the start and end of their period."""
    c = in_range(cases, start, end)
    ps = period_start_of(F.col("source_date"), start, frequency)
    return c.withColumn("period_start", ps).withColumn(
        "period_end", period_end_of(F.col("period_start"), end, frequency))


def _agg(how: str, v: Column) -> Column:
    if how == "sum":
        # Records that are all non-numeric sum to 0; no records gives no row.
        return F.coalesce(F.sum(v), F.lit(0.0))
    if how == "mean":
        return F.avg(v)
    if how == "max":
        return F.max(v)
    if how == "min":
        return F.min(v)
    raise ValueError(f"unknown case aggregate {how!r}; expected one of {AGGREGATES}")


def aggregate_cases(cases: DataFrame, start: dt.date, end: dt.date, frequency: str,
                    by_region: bool = True, how: str | list[str] = "sum") -> DataFrame:
    """Case figures per period and, if ``by_region``, per normalised region name.

    Output columns are ``dengue_cases`` for one aggregate, or
    ``dengue_cases_<how>`` for several.  Cases without a region name are
    left out of the per-region figures.
    """
    c = assign_periods(cases, start, end, frequency)
    keys = ["period_start"]
    if by_region:
        c = c.where(F.col("region_name_key").isNotNull())
        keys = ["region_name_key", "period_start"]
    hows = [how] if isinstance(how, str) else list(how)
    v = F.col("dengue_cases")
    names = ["dengue_cases"] if isinstance(how, str) else [f"dengue_cases_{h}" for h in hows]
    return c.groupBy(*keys).agg(*[_agg(h, v).alias(n) for h, n in zip(hows, names)])


def join_cases_by_region(panel: DataFrame, case_agg: DataFrame) -> DataFrame:
    """Left join on normalised region name and period start; no match gives NULL.

    Regions sharing a name all receive the same figures.
    """
    p = panel.withColumn("_key", normalize_name(F.col("region_name")))
    c = case_agg.withColumnRenamed("region_name_key", "_key")
    return p.join(c, ["_key", "period_start"], "left").drop("_key")


def join_cases_by_period(panel: DataFrame, case_agg: DataFrame) -> DataFrame:
    """Left join on period start alone: every region gets the same figure.

    The case table has at most one row per period of the calendar, a bound
    fixed by the date range, so it is broadcast.
    """
    return panel.join(F.broadcast(case_agg), ["period_start"], "left")


def unmatched_case_names(case_agg: DataFrame, regions: DataFrame) -> DataFrame:
    """Case names that match no region, with their case totals."""
    keys = regions.select(normalize_name(F.col("region_name")).alias("region_name_key")).distinct()
    value = [c for c in case_agg.columns if c.startswith("dengue_cases")][0]
    return (case_agg.join(keys, ["region_name_key"], "left_anti")
            .groupBy("region_name_key").agg(F.sum(value).alias("dengue_cases"),
                                             F.count("*").alias("periods")))
