"""Region-by-period panels: one metric group at a time, then all of them.

Two strategies, which give different numbers by design:

* ``daily_first`` reduces each cell by day, takes the daily regional mean,
  then rolls days up to periods (so a monthly minimum is the mean of daily
  regional minima);
* ``direct_period`` reduces each cell over the whole period, then takes the
  regional mean.

``auto`` picks ``direct_period`` for daily output, custom boundaries, level
3 and up, or 75 regions or more, and ``daily_first`` otherwise.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import (DIRECT_PERIOD_REGION_THRESHOLD, GROUPS, KEY_COLUMNS, STRATEGIES,
                       group_value_columns)
from ..functions.periods import check_range, period_start_of
from ..operators.composites import composite
from ..operators.geometry import WEIGHTS_FORMAT, buffered_weights, cell_weights
from ..operators.union import union_cell_weights
from ..operators.zonal import attach, direct_summary, rollup_daily, spine, zonal_mean
from ..session import fingerprint, stored_by_content

# Column that numbers the parts of a merged region.
PART = "part"

# Order of panel rows.
PANEL_ORDER = ["region_name", "period_start", "region_id"]


@dataclass(frozen=True)
class PanelRequest:
    start: dt.date
    end: dt.date
    frequency: str = "monthly"
    strategy: str = "daily_first"
    wave_buffer_km: float = 50.0
    custom_boundaries: bool = False
    admin_level: int = 1
    stored_as: dict[str, str] | None = None  # source table -> table to read in its place

    def validate(self) -> None:
        check_range(self.start, self.end, self.frequency)
        if self.strategy not in STRATEGIES:
            raise ValueError(f"unknown strategy {self.strategy!r}; expected one of {STRATEGIES}")


def resolve_strategy(req: PanelRequest, region_count: int | None) -> str:
    """The strategy actually used; an explicit choice always wins."""
    req.validate()
    if req.strategy != "auto":
        return req.strategy
    if req.frequency == "daily" or req.custom_boundaries or req.admin_level >= 3:
        return "direct_period"
    if region_count is not None and region_count >= DIRECT_PERIOD_REGION_THRESHOLD:
        return "direct_period"
    return "daily_first"


def first_period_start(day: dt.date, start: dt.date, frequency: str) -> dt.date:
    """Python twin of the period bucket, for planning scan bounds."""
    if day <= start:
        return start
    if frequency == "weekly":
        return start + dt.timedelta(days=((day - start).days // 7) * 7)
    if frequency == "monthly":
        return max(day.replace(day=1), start)
    return day


def group_weights(regions: DataFrame, group_name: str, wave_buffer_km: float = 50.0) -> DataFrame:
    """Cell weights of every region on the group's grid (buffered for waves).

    The parts of regions with a column ``part`` may overlap; what they
    share counts once.
    """
    group = GROUPS[group_name]
    if PART in regions.columns:
        merged = union_cell_weights(regions, ["region_id"], PART, group.cell_deg)
        if not _buffered(group_name, wave_buffer_km):
            return merged
        grown = buffered_weights(regions, ["region_id", PART], group.cell_deg, wave_buffer_km)
        return (merged.unionByName(grown.where("weight = 1").drop(PART))
                .groupBy("region_id", "ix", "iy").agg(F.max("weight").alias("weight")))
    if _buffered(group_name, wave_buffer_km):
        return buffered_weights(regions, ["region_id"], group.cell_deg, wave_buffer_km)
    return cell_weights(regions, ["region_id"], group.cell_deg)


def _buffered(group_name: str, wave_buffer_km: float) -> bool:
    return group_name == "wave" and wave_buffer_km > 0


def _grid_key(group_name: str, wave_buffer_km: float) -> str:
    suffix = f"-buffer{wave_buffer_km}" if _buffered(group_name, wave_buffer_km) else ""
    return f"deg{GROUPS[group_name].cell_deg}{suffix}"


def stored_weights(spark: SparkSession, regions: DataFrame, group_name: str,
                   wave_buffer_km: float = 50.0) -> DataFrame:
    """Group weights stored once under the shared checkpoint folder and read back.

    The stored table is keyed by the content of the regions (ids and
    geometry), the grid and the buffer, so later runs over the same
    boundaries reuse it.
    """
    return stored_by_content(
        spark, lambda: group_weights(regions, group_name, wave_buffer_km), "weights",
        [WEIGHTS_FORMAT, _grid_key(group_name, wave_buffer_km), *(["merged"] if PART in regions.columns else []),
         fingerprint(regions, ["region_id", "geometry"])])


def stored_weights_for_groups(spark: SparkSession, regions: DataFrame, groups: list[str],
                              wave_buffer_km: float = 50.0) -> dict[str, DataFrame]:
    """Weights of several groups computed in one job and stored once, by group.

    Groups sharing a grid (and buffer) share one weight table.  The stored
    tables are keyed like :func:`stored_weights`, so reruns over the same
    boundaries reuse them.
    """
    by_grid: dict[str, str] = {}
    for g in groups:
        by_grid.setdefault(_grid_key(g, wave_buffer_km), g)

    def build() -> DataFrame:
        # Unbuffered grids in one pass: each region once per cell size.
        plain = {k: GROUPS[g].cell_deg for k, g in by_grid.items() if not _buffered(g, wave_buffer_km)}
        parts = []
        if plain:
            sizes = F.explode(F.array(*[F.struct(F.lit(k).alias("grid"), F.lit(float(d)).alias("cell_deg"))
                                        for k, d in plain.items()]))
            grids = regions.select("region_id", "geometry", sizes.alias("_g")).select(
                "region_id", "geometry", "_g.grid", "_g.cell_deg")
            parts.append(cell_weights(grids, ["grid", "cell_deg", "region_id"], "cell_deg").drop("cell_deg"))
        parts += [group_weights(regions, g, wave_buffer_km).withColumn("grid", F.lit(k))
                  for k, g in by_grid.items() if _buffered(g, wave_buffer_km)]
        allw = parts[0]
        for p in parts[1:]:
            allw = allw.unionByName(p)
        return allw

    key = [WEIGHTS_FORMAT, *sorted(by_grid), fingerprint(regions, ["region_id", "geometry"])]
    stored = stored_by_content(spark, build, "weights", key, partition_by="grid")
    return {g: stored.where(F.col("grid") == _grid_key(g, wave_buffer_km)).drop("grid") for g in groups}


def group_period_values(spark: SparkSession, data_dir: str, group_name: str, weights: DataFrame,
                        req: PanelRequest, strategy: str) -> DataFrame:
    """``(region_id, period_start, <group columns>)`` for periods with data."""
    group = GROUPS[group_name]
    metrics = group.columns
    # Periods that end before the source's first day are never scanned; a
    # period straddling that day is scanned whole.
    scan_start = max(req.start, first_period_start(group.first_date, req.start, req.frequency))
    if scan_start > req.end:
        scan_start = req.end
    if strategy == "daily_first":
        cells = composite(spark, data_dir, group_name, scan_start, req.end, bucket_name="source_date",
                          cells=weights, stored_as=req.stored_as)
        daily = zonal_mean(cells, weights, metrics, "source_date")
        return rollup_daily(daily, group_name, metrics, req.start, req.end, req.frequency)
    cells = composite(spark, data_dir, group_name, scan_start, req.end,
                      bucket=lambda d: period_start_of(d, req.start, req.frequency),
                      bucket_name="period_start", cells=weights, stored_as=req.stored_as)
    per = zonal_mean(cells, weights, metrics, "period_start")
    return direct_summary(per, group_name, metrics, req.frequency)


def group_panel(spark: SparkSession, data_dir: str, regions: DataFrame, group_name: str,
                req: PanelRequest, strategy: str, weights: DataFrame | None = None,
                spine_df: DataFrame | None = None) -> DataFrame:
    """Wide panel of one group: the nine keys then the group's column families."""
    if weights is None:
        weights = stored_weights(spark, regions, group_name, req.wave_buffer_km)
    values = group_period_values(spark, data_dir, group_name, weights, req, strategy)
    sp = spine_df if spine_df is not None else spine(regions, req.start, req.end, req.frequency)
    return attach(sp, values, group_value_columns(GROUPS[group_name]), group_name, strategy,
                  req.frequency)


def order_panel(df: DataFrame) -> DataFrame:
    return df.orderBy(*PANEL_ORDER)


def outer_join_groups(frames: list[DataFrame]) -> DataFrame:
    """Full outer join of group panels on the nine keys, in group order."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, KEY_COLUMNS, "full")
    return out


def metric_rows(wide: DataFrame, groups: list[str]) -> DataFrame:
    """One row per panel row and metric: value, daily_mean, daily_min, daily_max, valid_days.

    Written as one SQL projection (``inline`` over an array of structs), so
    the plan is built in a single call however many metrics there are.
    """
    structs = []
    for g in groups:
        for m in GROUPS[g].metrics:
            c = m.column
            dm = f"CAST(`{c}_daily_mean` AS DOUBLE)" if GROUPS[g].summed else "CAST(NULL AS DOUBLE)"
            structs.append(
                f"named_struct('metric', '{c}', 'value', CAST(`{c}` AS DOUBLE), 'daily_mean', {dm}, "
                f"'daily_min', CAST(`{c}_daily_min` AS DOUBLE), 'daily_max', CAST(`{c}_daily_max` AS DOUBLE), "
                f"'valid_days', CAST(`{c}_valid_days` AS BIGINT))")
    return wide.selectExpr(*[f"`{k}`" for k in KEY_COLUMNS], f"inline(array({', '.join(structs)}))")


def group_panels(spark: SparkSession, data_dir: str, regions: DataFrame, req: PanelRequest,
                 groups: list[str] | None = None, region_count: int | None = None) -> dict[str, DataFrame]:
    """The wide panel of every group, all on one spine."""
    groups = groups or list(GROUPS)
    if region_count is None and req.strategy == "auto":
        region_count = regions.select("region_id").distinct().count()
    strategy = resolve_strategy(req, region_count)
    sp = spine(regions, req.start, req.end, req.frequency)
    weights = stored_weights_for_groups(spark, regions, groups, req.wave_buffer_km)
    return {g: group_panel(spark, data_dir, regions, g, req, strategy, weights=weights[g], spine_df=sp)
            for g in groups}


def all_groups_metric_rows(spark: SparkSession, data_dir: str, regions: DataFrame,
                           req: PanelRequest, groups: list[str] | None = None,
                           region_count: int | None = None) -> DataFrame:
    """Metric rows of every group on one spine, in group and metric order."""
    panels = group_panels(spark, data_dir, regions, req, groups, region_count)
    return reduce(DataFrame.unionByName, [metric_rows(wide, [g]).withColumn("_g", F.lit(i))
                                          for i, (g, wide) in enumerate(panels.items())])
