"""Packaged jobs over uploaded village boundaries (custom regions)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import strip_unicode
from ..operators.geometry import cell_weights
from ..operators.union import union_cell_weights
from ..operators.zonal import spine
from ..session import new_scratch_folder, write_tables
from ..sources.villages import (PARENT_PROP, parse_features, problems, read_features,
                                repeated_ids, standardize_features)
from . import defaults as D
from .panel import PanelRequest, group_panel, order_panel, resolve_strategy, stored_weights

# Features inspected per file when listing property names.
PROFILE_FEATURES = 50


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_features(read_features(spark, data_dir))


def village_regions(spark: SparkSession, data_dir: str, country: str = D.COUNTRY) -> DataFrame:
    """Valid villages with the standard region fields and 2-D geometry."""
    return standardize_features(_parsed(spark, data_dir), country)


def standardize_village_regions(spark: SparkSession, data_dir: str, country: str = D.COUNTRY) -> DataFrame:
    """Valid villages as custom regions: name, id, code, country, level, parent."""
    return village_regions(spark, data_dir, country).select(
        "feature_no", "country", "region_name", "region_id", "gaul_code", "admin_level", "parent_name")


def ingest_village_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid village features with name, id, parent and 2-D polygons.

    Writes ``village_regions``, which is returned, ``village_quarantine``
    (features that fail a check, with the reason) and ``repeated_region_ids``
    (region ids of several features, with their number).
    """
    out_dir = out_dir or new_scratch_folder(spark, "village-features")
    parsed = _parsed(spark, data_dir)
    regions = standardize_features(parsed, D.COUNTRY).select(
        "feature_no", "region_name", "region_id", "parent_name", "geometry")
    regions = write_tables(spark, out_dir, {"village_regions": regions})["village_regions"]
    repeated = regions.groupBy("region_id").agg(F.count("*").alias("feature_count")).where("feature_count > 1")
    write_tables(spark, out_dir, {"village_quarantine": problems(parsed), "repeated_region_ids": repeated})
    return regions


def village_boundary_problems(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every village feature that cannot serve as a region, with the first failing check.

    Writes ``repeated_ids``: village ids held by several valid features,
    with their number.
    """
    parsed = _parsed(spark, data_dir)
    write_tables(spark, out_dir or new_scratch_folder(spark, "village-problems"), {"repeated_ids": repeated_ids(parsed)})
    return problems(parsed)


def village_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Village ids held by more than one valid feature, with their feature count."""
    return repeated_ids(_parsed(spark, data_dir))


def normalize_village_geometry_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygon and MultiPolygon outlines as 2-D polygons, rings and vertices."""
    p = _parsed(spark, data_dir)
    return p.where(F.col("geometry2d").isNotNull()).select(
        "feature_no", "source_type", F.col("geometry2d").alias("geometry"))


def profile_village_features(spark: SparkSession, data_dir: str,
                             sample: int = PROFILE_FEATURES) -> DataFrame:
    """Per file: feature count and the property names of its first features.

    The first features are found in two bounded steps: the first ``sample``
    of each file within each input partition, then the first ``sample`` of
    those, so a very large file never lands in one task.
    """
    df = read_features(spark, data_dir).select("source_file", "feature_no", "properties")
    counts = df.groupBy("source_file").agg(F.count("*").alias("feature_count"))
    local = df.withColumn("_part", F.spark_partition_id())
    w1 = Window.partitionBy("source_file", "_part").orderBy("feature_no")
    first_local = local.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= sample)
    w2 = Window.partitionBy("source_file").orderBy("feature_no")
    first = first_local.withColumn("_r2", F.row_number().over(w2)).where(F.col("_r2") <= sample)
    keys = (first.where(F.col("properties").isNotNull())
            .select("source_file", F.explode(F.map_keys("properties")).alias("k"))
            .groupBy("source_file").agg(F.sort_array(F.collect_set("k")).alias("property_keys")))
    return counts.join(keys, ["source_file"], "left").select(
        "source_file", "feature_count",
        F.coalesce(F.col("property_keys"), F.array().cast("array<string>")).alias("property_keys"))


def _parent_value() -> F.Column:
    return strip_unicode(F.col("properties").getItem(PARENT_PROP))


def distinct_village_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the distinct trimmed subdistrict values a user can filter on."""
    df = read_features(spark, data_dir)
    v = _parent_value()
    return (df.select("source_file", v.alias("value")).where(F.col("value").isNotNull() & (F.col("value") != ""))
              .distinct().orderBy("source_file", "value"))


def count_matching_villages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and subdistrict value, the features a filter on it selects; NULL means no filter."""
    df = read_features(spark, data_dir)
    v = F.coalesce(_parent_value(), F.lit(""))
    by_value = (df.select("source_file", v.alias("filter_value")).where(F.col("filter_value") != "")
                  .groupBy("source_file", "filter_value").agg(F.count("*").alias("match_count")))
    total = df.groupBy("source_file").agg(F.count("*").alias("match_count")).select(
        "source_file", F.lit(None).cast("string").alias("filter_value"), "match_count")
    return by_value.unionByName(total)


def village_cell_weights(spark: SparkSession, data_dir: str, cell_deg: float = 0.25) -> DataFrame:
    """Covered fraction of climate-grid cells for each valid village, however small."""
    regions = village_regions(spark, data_dir)
    return cell_weights(regions, ["feature_no", "region_id"], cell_deg)


def village_union_weights(spark: SparkSession, data_dir: str, cell_deg: float = 0.05) -> DataFrame:
    """Each subdistrict's villages merged into one region; overlaps count once."""
    v = village_regions(spark, data_dir)
    feats = (v.where(F.col("parent_name").isNotNull() & (F.col("parent_name") != ""))
              .select(F.col("parent_name").alias("region_id"), "feature_no", "geometry"))
    w = union_cell_weights(feats, ["region_id"], "feature_no", cell_deg)
    return w.select(F.col("region_id").alias("region_name"), "region_id", "ix", "iy", "weight")


def village_weekly_rainfall(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                            start: dt.date = D.START, end: dt.date = D.END) -> DataFrame:
    """Weekly rainfall for every village region (features sharing an id form one region)."""
    v = village_regions(spark, data_dir, country)
    keys = v.groupBy("region_id").agg(
        *[F.min_by(c, F.col("feature_no")).alias(c) for c in ("country", "region_name", "gaul_code", "admin_level")]
    ).select("country", "region_name", "region_id", "gaul_code", "admin_level")
    req = PanelRequest(start, end, "weekly", "auto", custom_boundaries=True, admin_level=3)
    strategy = resolve_strategy(req, None)
    w = stored_weights(spark, v, "rainfall")
    sp = spine(keys, start, end, "weekly")
    return order_panel(group_panel(spark, data_dir, v, "rainfall", req, strategy, weights=w, spine_df=sp))
