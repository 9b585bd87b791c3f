"""Space after time: zonal means, period roll-ups and the region-by-period spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..catalog import GROUPS, KEY_COLUMNS
from ..functions.periods import period_end_of, period_label, period_start_of, period_starts


def zonal_mean(values: DataFrame, weights: DataFrame, metrics: list[str],
               bucket: str, region: str = "region_id", keys: tuple[str, ...] = ()) -> DataFrame:
    """Area-weighted mean of each metric over each region, per time bucket.

    ``sum(w*v) / sum(w)`` over the region's cells whose value is non-NULL;
    NULL when there is none.  The spatial reducer is always the mean, also
    for minima, maxima and rainfall totals.  The join is on integer cell keys;
    Spark broadcasts the weight table only when its measured size is below
    the broadcast threshold and otherwise shuffles both sides.  ``keys``
    names further columns of both tables that must agree.
    """
    on = ["ix", "iy", *keys]
    j = values.join(weights.select(region, *on, "weight"), on)
    w = F.col("weight")
    aggs = [F.try_divide(F.sum(w * F.col(m)), F.sum(F.when(F.col(m).isNotNull(), w))).alias(m)
            for m in metrics]
    return j.groupBy(region, bucket).agg(*aggs)


def rollup_daily(daily: DataFrame, group_name: str, metrics: list[str], start: dt.date,
                 end: dt.date, frequency: str) -> DataFrame:
    """Daily regional values to periods: value, (daily mean), min, max, valid days.

    The value is the mean of the daily values, or their sum for summed
    groups (rainfall), whose daily mean is reported as well.
    """
    summed = GROUPS[group_name].summed
    d = daily.withColumn("period_start", period_start_of(F.col("source_date"), start, frequency))
    aggs: list[Column] = []
    for m in metrics:
        v = F.col(m)
        if summed:
            aggs += [F.sum(v).alias(m), F.avg(v).alias(f"{m}_daily_mean")]
        else:
            aggs.append(F.avg(v).alias(m))
        aggs += [F.min(v).alias(f"{m}_daily_min"), F.max(v).alias(f"{m}_daily_max"),
                 F.count(v).alias(f"{m}_valid_days")]
    return d.groupBy("region_id", "period_start").agg(*aggs)


def direct_summary(per_period: DataFrame, group_name: str, metrics: list[str],
                   frequency: str) -> DataFrame:
    """Summary columns without a daily pass.

    Daily output copies the value into min, max (and daily mean) and counts
    it as one valid day; longer periods leave them NULL.
    """
    summed = GROUPS[group_name].summed
    cols: list[Column] = [F.col("region_id"), F.col("period_start")]
    for m in metrics:
        v = F.col(m)
        daily = frequency == "daily"
        same = v if daily else F.lit(None).cast("double")
        cols.append(v.alias(m))
        if summed:
            cols.append(same.alias(f"{m}_daily_mean"))
        cols += [same.alias(f"{m}_daily_min"), same.alias(f"{m}_daily_max"),
                 (v.isNotNull().cast("long") if daily else F.lit(None).cast("long")).alias(f"{m}_valid_days")]
    return per_period.select(*cols)


def spine(regions: DataFrame, start: dt.date, end: dt.date, frequency: str) -> DataFrame:
    """Every region times every period, with the nine panel keys.

    Generated by exploding each region's period array, so no join is
    involved and the row count is exactly regions x periods.  A region made
    of several boundary rows (a dissolved scope, a name held twice) counts
    once.
    """
    ps = F.explode(period_starts(start, end, frequency)).alias("period_start")
    keys = regions.select("country", "region_name", "region_id", "gaul_code", "admin_level").distinct()
    base = keys.select("*", ps)
    pe = period_end_of(F.col("period_start"), end, frequency)
    return base.select(
        "country", "region_name", "region_id", "gaul_code", F.col("admin_level").cast("int"),
        F.lit(frequency).alias("frequency"), "period_start", pe.alias("period_end"),
        period_label(F.col("period_start"), pe).alias("period_label"))


def attach(spine_df: DataFrame, values: DataFrame, columns: list[str], group_name: str,
           strategy: str, frequency: str) -> DataFrame:
    """Left join a group's period values onto the spine; gaps stay as rows.

    Under daily-first, valid days default to 0 and summed values to 0.0 once
    the source has started; so do valid days of direct daily output.
    """
    j = spine_df.join(values, ["region_id", "period_start"], "left")
    group = GROUPS[group_name]
    started = F.col("period_end") >= F.lit(group.first_date)
    out = []
    for c in columns:
        col = F.col(c)
        if c.endswith("_valid_days") and (strategy == "daily_first" or frequency == "daily"):
            col = F.when(started, F.coalesce(col, F.lit(0).cast("long"))).otherwise(col)
        elif strategy == "daily_first" and group.summed and c in group.columns:
            col = F.when(started, F.coalesce(col, F.lit(0.0))).otherwise(col)
        out.append(col.alias(c))
    return j.select(*KEY_COLUMNS, *out)
