"""Early warning: weekly dengue cases forecast from earlier cases and weather.

Reports and weather arrive late and are revised.  So that every forecast
rests on what was known on its day of issue, both are kept as changes: an
amount, the week that it counts for, and the first week start after it
arrived.  What was known at a week start is then a sum of changes, and no
delivery has to be looked at once per forecast.

Weeks are numbered from the first day of the period.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.formulas import celsius
from ..functions.text import normalize_name
from ..operators.cases import in_range
from ..session import new_scratch_folder, write_tables
from ..sources.cases import parse_count, parse_iso_date
from ..sources.observations import OBSERVATION_KEYS, cell_range_filter, read_observations, read_table
from . import defaults as D
from .panel import stored_weights
from .panel_jobs import districts

WEEKS_AHEAD = 4
SETTLED_AFTER = 4  # weeks from the start of a week until its cases are learned from
FIRST_ISSUE = 10  # forecasts of earlier weeks have too little history to learn from
PRIOR = 30.0  # ridge penalty: weighs as much as this many reported cases
TESTED_FROM = dt.date(2024, 1, 1)
RAIN = ["rain_0", "rain_1", "rain_2"]  # mean of the last four weeks, of the four before, and so on
FEATURES = ["mean_cases", "recent_cases", *[f"cases_x_{r}" for r in RAIN], "cases_x_temp"]


def week_of(day: Column, start: dt.date) -> Column:
    return F.floor(F.datediff(day, F.lit(start)) / 7).cast("int")


def case_changes(reports: DataFrame, regions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``(region_id, week, known, cases)``; regions that share a name all get its cases."""
    rows = reports.select("report_id", "date", "district", "dengue_cases", "received_ts").distinct().select(
        parse_iso_date(F.col("date")).alias("source_date"), normalize_name(F.col("district")).alias("key"),
        parse_count(F.col("dengue_cases")).alias("cases"), (week_of(F.to_date("received_ts"), start) + 1).alias("known"))
    sums = in_range(rows, start, end).groupBy("key", week_of(F.col("source_date"), start).alias("week"), "known").agg(
        F.sum("cases").alias("cases"))
    names = regions.select("region_id", normalize_name(F.col("region_name")).alias("key"))
    return sums.where("cases <> 0").join(names, "key").select("region_id", "week", "known", "cases")


def weather_changes(deliveries: DataFrame, value: Column, weights: DataFrame, start: dt.date) -> DataFrame:
    """``(region_id, week, known, total, weight)``: a delivery adds its value and takes back that of the one before.

    NULL and NaN are no value.
    """
    value = F.when(~F.isnan(value), value)
    before = Window.partitionBy(*OBSERVATION_KEYS).orderBy("ingest_ts")
    rows = deliveries.select(*OBSERVATION_KEYS, "ingest_ts", F.coalesce(value, F.lit(0.0)).alias("v"),
                             value.isNotNull().cast("int").alias("n"))
    changes = rows.select(
        "ix", "iy", week_of(F.to_date("ts"), start).alias("week"), (week_of(F.to_date("ingest_ts"), start) + 1).alias("known"),
        (F.col("v") - F.lag("v", 1, 0.0).over(before)).alias("v"), (F.col("n") - F.lag("n", 1, 0).over(before)).alias("n"))
    cells = changes.groupBy("ix", "iy", "week", "known").agg(F.sum("v").alias("v"), F.sum("n").alias("n"))
    return cells.join(weights, ["ix", "iy"]).groupBy("region_id", "week", "known").agg(
        F.sum(F.col("v") * F.col("weight")).alias("total"), F.sum(F.col("n") * F.col("weight")).alias("weight"))


def _at_issues(changes: DataFrame, last: int, weeks: int | None = None) -> DataFrame:
    """Each change once for every issue week that knows it, at most ``weeks`` after the week it counts for."""
    since = F.greatest("known", F.col("week") + 1)
    until = F.least(F.col("week") + weeks, F.lit(last)) if weeks else F.lit(last)
    return changes.where(since <= until).select("*", F.explode(F.sequence(since, until)).alias("issue"))


def features(regions: DataFrame, cases: DataFrame, rain: DataFrame, temperature: DataFrame, last: int) -> DataFrame:
    """``FEATURES`` of every region and issue week, from what was known then.

    Weather acts in proportion to a region's mean cases.  A region without
    weather takes the mean of the others.
    """
    recent = F.col("week").between(F.col("issue") - 6, F.col("issue") - 3)  # the last two weeks are still incomplete
    known_cases = _at_issues(cases, last).groupBy("region_id", "issue").agg(
        (F.sum("cases") / F.col("issue")).alias("mean_cases"), (F.sum(F.when(recent, F.col("cases"))) / 4).alias("recent_cases"))

    def mean_of(block: int) -> Column:
        inside = F.floor((F.col("issue") - 1 - F.col("week")) / 4) == block
        weight = F.sum(F.when(inside, F.col("weight")))
        return F.when(weight > 1e-9, F.sum(F.when(inside, F.col("total"))) / weight)

    known_rain = _at_issues(rain, last, 12).groupBy("region_id", "issue").agg(*[mean_of(i).alias(r) for i, r in enumerate(RAIN)])
    known_temp = _at_issues(temperature, last, 4).groupBy("region_id", "issue").agg(mean_of(0).alias("temp"))
    rows = regions.select("region_id", F.explode(F.sequence(F.lit(FIRST_ISSUE), F.lit(last))).alias("issue"))
    for part in (known_cases, known_rain, known_temp):
        rows = rows.join(part, ["region_id", "issue"], "left")
    others = Window.partitionBy("issue")
    # Both are brought to about -1 to 1, so that the penalty treats them alike.
    scaled = {r: F.col(r) / 10 - 0.5 for r in RAIN} | {"temp": (F.col("temp") - 25) / 5}
    rows = rows.fillna(0.0, ["mean_cases", "recent_cases"]).withColumns(
        {c: F.coalesce(v, F.avg(v).over(others), F.lit(0.0)) for c, v in scaled.items()})
    return rows.select("region_id", "issue", "mean_cases", "recent_cases",
                       *[(F.col("mean_cases") * F.col(c)).alias(f"cases_x_{c}") for c in scaled])


def learn(rows: DataFrame, cases: DataFrame) -> DataFrame:
    """``(issue, coefficients)``: a ridge regression for every issue week on all weeks that had settled by then.

    Spark sums the products of features for each week; only these sums, one
    row a week, meet in one task.
    """
    settled = cases.where(F.col("known") <= F.col("week") + SETTLED_AFTER).groupBy(
        "region_id", (F.col("week") - WEEKS_AHEAD).alias("issue")).agg(F.sum("cases").alias("target"))
    examples = rows.join(settled, ["region_id", "issue"], "left").fillna(0.0, ["target"])
    # Counts vary in proportion to their size, so large regions weigh less per case.
    weight = 1 / (F.col("mean_cases") + 1)
    size = len(FEATURES)
    sums = examples.groupBy("issue").agg(
        F.array(*[F.sum(F.col(a) * F.col(b) * weight) for a in FEATURES for b in FEATURES]).alias("products"),
        F.array(*[F.sum(F.col(a) * F.col("target") * weight) for a in FEATURES]).alias("targets"))

    def solve(weeks: pd.DataFrame) -> pd.DataFrame:
        out = []
        for issue in sorted(weeks["issue"]):
            past = weeks[weeks["issue"] + WEEKS_AHEAD + SETTLED_AFTER <= issue].sort_values("issue")
            products, targets = np.eye(size) * PRIOR, np.zeros(size)
            for p, t in zip(past["products"], past["targets"]):
                products, targets = products + np.reshape(p, (size, size)), targets + t
            # Without any past, the mean is the forecast.
            found = np.linalg.solve(products, targets) if len(past) else np.eye(size)[0]
            out.append((issue, found.tolist()))
        return pd.DataFrame(out, columns=["issue", "coefficients"])

    return sums.groupBy().applyInPandas(solve, "issue int, coefficients array<double>")


def forecast_dengue_cases(spark: SparkSession, data_dir: str, country: str = D.COUNTRY, start: dt.date = D.START,
                          end: dt.date = D.END, tested_from: dt.date = TESTED_FROM, out_dir: str | None = None) -> DataFrame:
    """Each district's weekly cases as forecast four weeks before, beside the final figure and the plain mean.

    Covers all full weeks that start from ``tested_from`` on.  Writes the
    changes of cases and weather and the learned coefficients.
    """
    regions = districts(spark, data_dir, country)
    last_week = ((end - start).days + 1) // 7 - 1
    tables = {"case_changes": case_changes(read_table(spark, data_dir, "dengue_reports"), regions, start, end)}
    for name, table, band, value, group in (
            ("rain_changes", "chirps_rain", "precipitation", F.col("precipitation"), "rainfall"),
            ("temperature_changes", "era5_climate", "temperature_2m", celsius(F.col("temperature_2m")), "climate")):
        weights = stored_weights(spark, regions, group)
        rows = read_observations(spark, data_dir, table, start, end, [band]).where(cell_range_filter(weights))
        tables[name] = weather_changes(rows, value, weights, start)
    out_dir = out_dir or new_scratch_folder(spark, "case-forecasts")
    cases, rain, temperature = write_tables(spark, out_dir, tables).values()
    known = write_tables(spark, out_dir, {"features": features(regions, cases, rain, temperature, last_week - WEEKS_AHEAD)})["features"]
    models = write_tables(spark, out_dir, {"models": learn(known, cases)})["models"]
    forecast = sum(F.col(f) * F.col("coefficients")[i] for i, f in enumerate(FEATURES))
    final = cases.groupBy("region_id", "week").agg(F.sum("cases").alias("dengue_cases"))
    day = F.date_add(F.lit(start), F.col("issue") * 7)
    rows = known.join(models, "issue").withColumn("week", F.col("issue") + WEEKS_AHEAD).join(final, ["region_id", "week"], "left")
    return rows.join(regions.select("region_id", "region_name"), "region_id").select(
        "region_id", "region_name", F.date_add(day, 7 * WEEKS_AHEAD).alias("period_start"), day.alias("issued_on"),
        F.coalesce("dengue_cases", F.lit(0.0)).alias("dengue_cases"), F.col("mean_cases").alias("baseline_cases"),
        F.greatest(forecast, F.lit(0.0)).alias("predicted_cases")).where(F.col("period_start") >= F.lit(tested_from))
