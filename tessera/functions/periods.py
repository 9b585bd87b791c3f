"""Calendars: days, 7-day blocks counted from the start date, calendar months.

A period is half-open ``[period_start, period_end + 1 day)`` and published
with its inclusive end and a label ``<start>__<end>``.  Assigning a date to
its period is plain date arithmetic, so no range join is ever needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import FREQUENCIES


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def check_range(start: dt.date, end: dt.date, frequency: str) -> None:
    """Reject an empty range or an unknown frequency before any work."""
    if frequency not in FREQUENCIES:
        raise ValueError(f"unknown frequency {frequency!r}; expected one of {FREQUENCIES}")
    if end < start:
        raise ValueError(f"end date {end} is before start date {start}")


def period_start_of(day: Column, start, frequency: str) -> Column:
    """Start of the period holding ``day`` (a date column)."""
    s = _date(start)
    if frequency == "daily":
        return day
    if frequency == "weekly":
        return F.date_add(s, (F.floor(F.datediff(day, s) / 7) * 7).cast("int"))
    if frequency == "monthly":
        return F.greatest(F.trunc(day, "month"), s)
    raise ValueError(f"unknown frequency {frequency!r}")


def period_end_of(period_start: Column, end, frequency: str) -> Column:
    """Inclusive last day of the period starting at ``period_start``."""
    e = _date(end)
    if frequency == "daily":
        return period_start
    if frequency == "weekly":
        return F.least(F.date_add(period_start, 6), e)
    if frequency == "monthly":
        return F.least(F.last_day(period_start), e)
    raise ValueError(f"unknown frequency {frequency!r}")


def period_label(period_start: Column, period_end: Column) -> Column:
    return F.concat(F.date_format(period_start, "yyyy-MM-dd"), F.lit("__"),
                    F.date_format(period_end, "yyyy-MM-dd"))


def period_starts(start, end, frequency: str) -> Column:
    """Array of all period starts of the range, in order."""
    s, e = _date(start), _date(end)
    if frequency == "daily":
        return F.sequence(s, e, F.expr("INTERVAL 1 DAY"))
    if frequency == "weekly":
        return F.sequence(s, e, F.expr("INTERVAL 7 DAYS"))
    if frequency == "monthly":
        months = F.sequence(F.trunc(s, "month"), F.trunc(e, "month"), F.expr("INTERVAL 1 MONTH"))
        return F.transform(months, lambda m: F.greatest(m, s))
    raise ValueError(f"unknown frequency {frequency!r}")


def with_period(df: DataFrame, day_col: str, start, end, frequency: str,
                prefix: str = "period") -> DataFrame:
    """Add ``period_start``/``period_end`` of the period holding ``day_col``."""
    ps = period_start_of(F.col(day_col), start, frequency)
    return (df.withColumn(f"{prefix}_start", ps)
              .withColumn(f"{prefix}_end", period_end_of(F.col(f"{prefix}_start"), end, frequency)))


def calendar(spark: SparkSession, start, end, frequency: str) -> DataFrame:
    """One row per period: frequency, period_start, period_end, period_label.

    The row count is bounded by the number of days in the range, so the
    table is generated from one seed row and never grows with the data.
    """
    if not isinstance(start, Column) and not isinstance(end, Column):
        s = dt.date.fromisoformat(start) if isinstance(start, str) else start
        e = dt.date.fromisoformat(end) if isinstance(end, str) else end
        check_range(s, e, frequency)
        start, end = s, e
    return calendar_from(spark.range(1), F.lit(start) if not isinstance(start, Column) else start,
                         F.lit(end) if not isinstance(end, Column) else end, frequency)


def calendar_from(bounds: DataFrame, start: Column, end: Column, frequency: str) -> DataFrame:
    """Calendar for bounds held as columns of a one-row DataFrame."""
    return (bounds
            .select(start.alias("_s"), end.alias("_e"))
            .where(F.col("_e") >= F.col("_s"))
            .select("_s", "_e", F.explode(period_starts(F.col("_s"), F.col("_e"), frequency))
                    .alias("period_start"))
            .withColumn("period_end", period_end_of(F.col("period_start"), F.col("_e"), frequency))
            .select(F.lit(frequency).alias("frequency"), "period_start", "period_end",
                    period_label(F.col("period_start"), F.col("period_end")).alias("period_label")))


def day_span(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """One row with the first and last calendar day of a timestamp column."""
    return df.agg(F.min(F.to_date(ts_col)).alias("first_day"),
                  F.max(F.to_date(ts_col)).alias("last_day"))
