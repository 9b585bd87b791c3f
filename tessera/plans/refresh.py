"""Keeping a published rainfall panel current as late deliveries arrive.

Late rows are few and touch few regions.  Their cells lead through the cell
weights to the region-months that they can change, and only those are
computed again, from all deliveries of the cells these regions cover.  The
panel is stored one folder per month, so untouched months are not even
rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import period_start_of
from ..operators.composites import composite_of_current
from ..operators.deliveries import latest_per_key
from ..operators.zonal import attach, rollup_daily, spine, zonal_mean
from ..session import new_scratch_folder, write_tables
from ..sources.observations import OBSERVATION_KEYS, read_observations
from . import defaults as D
from .panel import stored_weights
from .panel_jobs import districts
from .store import CurrentTable

PUBLISHED = dt.datetime(2024, 7, 1)
VALUE, DAYS = "rainfall_chirps_mm", "rainfall_chirps_mm_valid_days"


class RainfallPanel:
    """Monthly rainfall per region, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, regions: DataFrame, weights: DataFrame,
                 start: dt.date, end: dt.date):
        self.regions, self.weights, self.start, self.end = regions, weights, start, end
        self.table = CurrentTable(spark, root, ["region_id", "period_start"], "revision", "period_start")

    def _month(self) -> F.Column:
        return period_start_of(F.to_date("ts"), self.start, "monthly")

    def figures(self, rows: DataFrame, weights: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
        """Rainfall and valid days of region-months with data; ``weights`` may hold for one month only (``keys``)."""
        cells = composite_of_current(latest_per_key(rows, OBSERVATION_KEYS), "rainfall", F.to_date("ts"), "source_date")
        cells = cells.withColumn("period_start", period_start_of(F.col("source_date"), self.start, "monthly"))
        daily = zonal_mean(cells, weights, [VALUE], "source_date", keys=keys)
        return rollup_daily(daily, "rainfall", [VALUE], self.start, self.end, "monthly")

    def publish(self, rows: DataFrame) -> None:
        """Compute every region-month from the rows delivered so far."""
        values = attach(spine(self.regions, self.start, self.end, "monthly"), self.figures(rows, self.weights),
                        [VALUE, DAYS], "rainfall", "daily_first", "monthly")
        self.table.merge(values.select(
            "region_id", "region_name", "period_start", F.col(VALUE).alias("published_mm"),
            F.col(DAYS).alias("published_valid_days"), VALUE, DAYS, F.lit(False).alias("refreshed"), F.lit(0).alias("revision")))

    def touched(self, late: DataFrame) -> DataFrame:
        """Region-months with a late row in a cell that the region covers."""
        cells = late.select("ix", "iy", self._month().alias("period_start")).distinct()
        return cells.join(self.weights, ["ix", "iy"]).select("region_id", "period_start").distinct()

    def refresh(self, rows: DataFrame, touched: DataFrame) -> None:
        """Compute the touched region-months again from all deliveries ``rows`` and replace them."""
        weights = self.weights.join(touched, "region_id")
        needed = weights.select("ix", "iy", "period_start").distinct()
        rows = rows.withColumn("period_start", self._month()).join(needed, ["ix", "iy", "period_start"], "left_semi").drop("period_start")
        values = self.figures(rows, weights, ("period_start",)).select("region_id", "period_start", VALUE, DAYS)
        old = self.table.read().drop(VALUE, DAYS, "part").join(touched, ["region_id", "period_start"], "left_semi")
        new = old.join(values, ["region_id", "period_start"], "left")
        self.table.merge(new.select(
            "region_id", "region_name", "period_start", "published_mm", "published_valid_days",
            F.coalesce(VALUE, F.lit(0.0)).alias(VALUE), F.coalesce(DAYS, F.lit(0)).cast("long").alias(DAYS),
            F.lit(True).alias("refreshed"), (F.col("revision") + 1).alias("revision")))


def refresh_rainfall_panel(spark: SparkSession, data_dir: str, country: str = D.COUNTRY, start: dt.date = D.START,
                           end: dt.date = D.END, published: dt.datetime = PUBLISHED, out_dir: str | None = None) -> DataFrame:
    """Publish monthly district rainfall as of ``published``, then refresh it with everything delivered since.

    Returns the refreshed panel with the figures at publication.  Writes
    the panel (``panel``) and the region-months computed again (``touched``).
    """
    out_dir = out_dir or new_scratch_folder(spark, "rainfall-refresh")
    regions = districts(spark, data_dir, country)
    rows = read_observations(spark, data_dir, "chirps_rain", start, end)
    known = F.col("ingest_ts") < F.expr(f"TIMESTAMP_NTZ '{published}'")
    panel = RainfallPanel(spark, f"{out_dir}/panel", regions, stored_weights(spark, regions, "rainfall"), start, end)
    panel.publish(rows.where(known))
    touched = write_tables(spark, out_dir, {"touched": panel.touched(rows.where(~known))})["touched"]
    panel.refresh(rows, touched)
    return panel.table.read().select("region_id", "region_name", "period_start", "published_mm", "published_valid_days",
                                     VALUE, DAYS, "refreshed")
