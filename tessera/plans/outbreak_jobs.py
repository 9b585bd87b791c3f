"""Dengue outbreaks: the weather before them, and their way across district borders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_name
from ..operators.cases import aggregate_cases
from ..operators.components import connected_components
from ..session import new_scratch_folder, write_tables
from ..sources.cases import load_reports
from . import defaults as D
from .case_jobs import cases_by_region_period
from .panel_jobs import _district_group_panel, districts, weekly_rainfall_daily_first

MAX_LAG = 12
PEAK_WEEKS = 10  # weeks of a place that can count as outbreaks; its other weeks had fewer cases
WEEKLY = {"rainfall": "rainfall_chirps_mm", "temp_mean": "climate_temp_mean_c", "humidity": "climate_relative_humidity_pct"}


def lagged_correlation(cases: DataFrame, weather: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Pearson's correlation of weekly cases with earlier weather, per region, variable and delay in weeks.

    ``cases`` has ``region_id, period_start, dengue_cases``; ``weather`` has
    ``region_id, variable, period_start, value`` with a row for every week.
    Only weeks with both values form pairs.  Fewer than three pairs, or a
    side with a single value, give no correlation.
    """
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_weeks")
    earlier = weather.select("region_id", "variable", "period_start", "value", lags).withColumn(
        "period_start", F.date_add("period_start", F.col("lag_weeks") * 7))
    both = F.col("value").isNotNull() & F.col("dengue_cases").isNotNull()
    x, y = F.when(both, F.col("value")), F.when(both, F.col("dengue_cases"))
    varies = (F.count(x) >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # Not F.corr, which raises an error when a side does not vary.
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return earlier.join(cases.select("region_id", "period_start", "dengue_cases"), ["region_id", "period_start"], "left").groupBy(
        "region_id", "variable", "lag_weeks").agg(
        F.count(x).alias("pair_count"), F.when(varies, correlation).alias("correlation"))


def outbreak_weather_lags(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                          start: dt.date = D.START, end: dt.date = D.END) -> DataFrame:
    """How closely weekly cases of every district follow its rain, temperature and humidity of up to twelve weeks before.

    A week without valid rain days has no rainfall, rather than none fallen.
    """
    span = {"country": country, "start": start, "end": end}
    rain = weekly_rainfall_daily_first(spark, data_dir, **span).withColumn(
        WEEKLY["rainfall"], F.when(F.col("rainfall_chirps_mm_valid_days") > 0, F.col(WEEKLY["rainfall"])))
    climate = _district_group_panel(spark, data_dir, "climate", "weekly", "daily_first", **span)
    keys = ["region_id", "region_name", "period_start"]
    weather = rain.select(*keys, WEEKLY["rainfall"]).join(
        climate.select("region_id", "period_start", WEEKLY["temp_mean"], WEEKLY["humidity"]), ["region_id", "period_start"])
    series = weather.select(*keys, *[F.col(column).alias(name) for name, column in WEEKLY.items()]).unpivot(
        keys, list(WEEKLY), "variable", "value")
    found = lagged_correlation(cases_by_region_period(spark, data_dir, **span), series)
    names = weather.select("region_id", "region_name").distinct()
    return found.join(names, "region_id").select("region_id", "region_name", "variable", "lag_weeks", "pair_count", "correlation")


def outbreak_weeks(figures: DataFrame, most: int = PEAK_WEEKS) -> DataFrame:
    """Weeks with cases that at most ``most`` weeks of the place reach, themselves included."""
    as_high = Window.partitionBy("place").orderBy(F.col("dengue_cases").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return figures.where("dengue_cases > 0").withColumn("_reached", F.count("*").over(as_high)).where(
        F.col("_reached") <= most).drop("_reached")


def neighbouring_places(areas: DataFrame) -> DataFrame:
    """Pairs of places, in both orders, whose outlines share a side: two successive vertices in either direction."""
    ring = F.explode(F.flatten("geometry")).alias("ring")
    ends = areas.select("place", ring).select("place", F.explode(F.arrays_zip(
        F.slice("ring", 1, F.greatest(F.size("ring") - 1, F.lit(0))).alias("p"),
        F.slice("ring", 2, F.greatest(F.size("ring") - 1, F.lit(0))).alias("q"))).alias("s"))
    sides = ends.select("place", F.least("s.p", "s.q").alias("low"), F.greatest("s.p", "s.q").alias("high")).distinct()
    return sides.join(sides.withColumnRenamed("place", "neighbour"), ["low", "high"]).where(
        "place <> neighbour").select("place", "neighbour").distinct()


def link_outbreaks(weeks: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Outbreaks: outbreak weeks linked by time (the same or the next week) and place (the same or a neighbour).

    ``weeks`` has a unique ``id``, ``place``, ``period_start`` and ``dengue_cases``.
    """
    after = F.explode(F.array(F.lit(0), F.lit(7)))
    near = neighbours.union(weeks.select("place", F.col("place").alias("neighbour")).distinct())
    reached = weeks.join(near, "place").select(F.col("id").alias("a"), F.col("neighbour").alias("place"), "period_start",
                                               after.alias("days")).withColumn("period_start", F.date_add("period_start", F.col("days")))
    edges = reached.join(weeks, ["place", "period_start"]).select("a", F.col("id").alias("b"))
    linked = weeks.join(connected_components(edges).withColumnRenamed("node", "id"), "id", "left")
    return linked.groupBy(F.coalesce("component", "id").alias("outbreak")).agg(
        F.min(F.struct("period_start", "place")).alias("first"), F.max("period_start").alias("last_week"),
        F.count_distinct("place").alias("place_count"), F.count("*").alias("place_weeks"),
        F.sum("dengue_cases").alias("dengue_cases")).select(
        F.col("first.period_start").alias("first_week"), F.col("first.place").alias("origin"), "last_week", "place_count",
        "place_weeks", "dengue_cases")


def trace_dengue_outbreaks(spark: SparkSession, data_dir: str, country: str = D.COUNTRY, start: dt.date = D.START,
                           end: dt.date = D.END, out_dir: str | None = None) -> DataFrame:
    """Outbreaks across district borders: where and when each began, how long it lasted, and its cases.

    Districts that share a name are one place, since reports name no other
    key.  Writes the outbreak weeks of every place (``outbreak_weeks``).
    """
    areas = districts(spark, data_dir, country).select(normalize_name(F.col("region_name")).alias("place"), "geometry")
    clean, _ = load_reports(spark, data_dir)
    figures = aggregate_cases(clean, start, end, "weekly").withColumnRenamed("region_name_key", "place")
    weeks = outbreak_weeks(figures.join(areas.select("place").distinct(), "place")).withColumn("id", F.monotonically_increasing_id())
    weeks = write_tables(spark, out_dir or new_scratch_folder(spark, "outbreaks"), {"outbreak_weeks": weeks})["outbreak_weeks"]
    return link_outbreaks(weeks, neighbouring_places(areas))
