"""Packaged jobs over administrative boundaries: standard fields, listings, weights, centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import GROUPS
from ..operators.geometry import buffered_weights, cell_weights, centroids
from ..sources.boundaries import (admin_regions, custom_table_regions, read_admin, relabel,
                                  standardize_admin)
from . import defaults as D

# Grid sizes of the observation groups, in degrees.
GRID_SIZES = sorted({g.cell_deg for g in GROUPS.values()}, reverse=True)


def standardize_admin_regions(spark: SparkSession, data_dir: str, country: str = D.COUNTRY) -> DataFrame:
    """Standard region fields of one country's provinces and districts."""
    parts = [standardize_admin(read_admin(spark, data_dir, lvl).where(F.col("ADM0_NAME") == country), lvl)
             for lvl in (1, 2)]
    return parts[0].unionByName(parts[1]).drop("geometry")


def list_regions(spark: SparkSession, data_dir: str, country: str = D.COUNTRY) -> DataFrame:
    """Selectable names: the country, its provinces, and districts under each province."""
    l1 = read_admin(spark, data_dir, 1).where(F.col("ADM0_NAME") == country)
    l2 = read_admin(spark, data_dir, 2).where(F.col("ADM0_NAME") == country)
    provinces = l1.select(F.lit(1).alias("admin_level"), F.lit(None).cast("string").alias("parent_name"),
                          F.col("ADM1_NAME").alias("region_name")).distinct()
    dists = l2.select(F.lit(2).alias("admin_level"), F.col("ADM1_NAME").alias("parent_name"),
                      F.col("ADM2_NAME").alias("region_name")).distinct()
    top = spark.range(1).select(F.lit(0).alias("admin_level"), F.lit(None).cast("string").alias("parent_name"),
                             F.lit(country).alias("region_name"))
    return (top.unionByName(provinces).unionByName(dists)
            .orderBy(F.col("admin_level"), F.col("parent_name").asc_nulls_first(), F.col("region_name")))


def count_region_matches(spark: SparkSession, data_dir: str, country: str = D.COUNTRY) -> DataFrame:
    """Features matching each selectable name, country-wide and within its province."""
    l1 = read_admin(spark, data_dir, 1).where(F.col("ADM0_NAME") == country)
    l2 = read_admin(spark, data_dir, 2).where(F.col("ADM0_NAME") == country)
    none = F.lit(None).cast("string")
    a = l1.groupBy(F.col("ADM1_NAME").alias("region_name")).agg(F.count("*").alias("match_count")) \
          .select(F.lit(1).alias("admin_level"), none.alias("parent_name"), "region_name", "match_count")
    b = l2.groupBy(F.col("ADM2_NAME").alias("region_name")).agg(F.count("*").alias("match_count")) \
          .select(F.lit(2).alias("admin_level"), none.alias("parent_name"), "region_name", "match_count")
    c = l2.groupBy(F.col("ADM1_NAME").alias("parent_name"), F.col("ADM2_NAME").alias("region_name")) \
          .agg(F.count("*").alias("match_count")) \
          .select(F.lit(2).alias("admin_level"), "parent_name", "region_name", "match_count")
    top = spark.range(1).select(F.lit(0).alias("admin_level"), none.alias("parent_name"),
                                F.lit(country).alias("region_name"), F.lit(1).cast("long").alias("match_count"))
    return top.unionByName(a).unionByName(b).unionByName(c)


def region_cell_weights(spark: SparkSession, data_dir: str, country: str = D.COUNTRY) -> DataFrame:
    """Covered fraction of every cell of every observation grid, per district."""
    regions = admin_regions(spark, data_dir, country, 2)
    # Every grid in one pass: each district once per cell size.
    grids = regions.select("*", F.explode(F.array(*[F.lit(float(s)) for s in GRID_SIZES])).alias("cell_deg"))
    return cell_weights(grids, ["cell_deg", "region_id"], "cell_deg").select(
        "cell_deg", "region_id", "ix", "iy", "weight")


def dissolve_by_name_weights(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                             cell_deg: float = 0.25) -> DataFrame:
    """Cell weights of each district name, all districts holding it merged."""
    regions = admin_regions(spark, data_dir, country, 2).select(
        F.col("region_name"), "geometry")
    return cell_weights(regions, ["region_name"], cell_deg)


def country_scope_weights(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                          cell_deg: float = 0.05) -> DataFrame:
    """Cell weights of the whole country: all its provinces as one region."""
    regions = relabel(admin_regions(spark, data_dir, country, 1), country, 0)
    w = cell_weights(regions, ["region_id"], cell_deg)
    return w.select(F.lit(country).alias("country"), F.lit(country).alias("region_name"),
                    F.lit(country).alias("region_id"), F.lit(country).alias("gaul_code"),
                    F.lit(0).alias("admin_level"), "ix", "iy", "weight")


def buffered_wave_weights(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                          buffer_km: float = D.WAVE_BUFFER_KM) -> DataFrame:
    """Wave-grid weights of districts grown by the buffer distance."""
    regions = admin_regions(spark, data_dir, country, 2)
    return buffered_weights(regions, ["region_id"], GROUPS["wave"].cell_deg, buffer_km)


def region_centroids(spark: SparkSession, data_dir: str, country: str = D.COUNTRY) -> DataFrame:
    """Area centroid of every district, for a map preview."""
    regions = admin_regions(spark, data_dir, country, 2)
    c = centroids(regions, ["region_id"])
    keys = regions.select("country", "region_name", "region_id", "admin_level")
    return keys.join(c, ["region_id"]).select("country", "region_name", "region_id",
                                              "admin_level", "latitude", "longitude")


def scan_boundary_table_regions(spark: SparkSession, data_dir: str, country: str = D.COUNTRY,
                                name_field: str = "ADM2_NAME", id_field: str | None = None,
                                filter_field: str = "ADM0_NAME") -> DataFrame:
    """A boundary table read as custom regions with user-named fields and a filter."""
    table = read_admin(spark, data_dir, 2)
    regions = custom_table_regions(table, country, name_field, id_field, filter_field, country,
                                   keep=["ADM2_CODE"])
    return regions.drop("geometry")
