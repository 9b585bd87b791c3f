"""Administrative boundaries and region scopes.

A region table always carries the standard fields ``country, region_name,
region_id, gaul_code, admin_level`` plus ``geometry``.  Selecting a scope is
a filter and a relabel: features that form one region (a whole country, all
districts sharing a name) simply share a ``region_id``, and the cell-weight
job adds up their parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import whole_number_text
from .observations import read_table

REGION_FIELDS = ["country", "region_name", "region_id", "gaul_code", "admin_level"]


def read_admin(spark: SparkSession, data_dir: str, level: int,
               stored_as: dict[str, str] | None = None) -> DataFrame:
    """Boundaries of a level; ``stored_as`` maps a table to another one, of the same layout, to read instead."""
    if level not in (1, 2):
        raise ValueError("administrative level must be 1 or 2")
    table = f"gaul_level{level}"
    return read_table(spark, data_dir, (stored_as or {}).get(table, table))


def standardize_admin(df: DataFrame, level: int) -> DataFrame:
    """Standard region fields from ``ADM<level>_NAME`` and ``ADM<level>_CODE``.

    The code is printed as a whole number, so ids stay strings such as
    ``'120345'``.  ``parent_name`` is the province of a district.
    """
    code = whole_number_text(F.col(f"ADM{level}_CODE"))
    parent = F.col("ADM1_NAME") if level == 2 else F.lit(None).cast("string")
    return df.select(
        F.col("ADM0_NAME").alias("country"),
        F.col(f"ADM{level}_NAME").alias("region_name"),
        code.alias("region_id"),
        code.alias("gaul_code"),
        F.lit(level).alias("admin_level"),
        parent.alias("parent_name"),
        "geometry",
    )


def admin_regions(spark: SparkSession, data_dir: str, country: str, level: int,
                  region_name: str | None = None, parent_name: str | None = None,
                  stored_as: dict[str, str] | None = None) -> DataFrame:
    """Features of one country at level 1 or 2, optionally one name or one province.

    Names match exactly and case-sensitively.  The parent filter applies only
    at level 2.
    """
    df = read_admin(spark, data_dir, level, stored_as).where(F.col("ADM0_NAME") == country)
    if level == 2 and parent_name:
        df = df.where(F.col("ADM1_NAME") == parent_name)
    if region_name:
        df = df.where(F.col(f"ADM{level}_NAME") == region_name)
    return standardize_admin(df, level)


def relabel(df: DataFrame, name: str, admin_level: int, country: str | None = None) -> DataFrame:
    """All rows become parts of one region called ``name``."""
    return df.select(
        (F.lit(country) if country else F.col("country")).alias("country"),
        F.lit(name).alias("region_name"), F.lit(name).alias("region_id"),
        F.lit(name).alias("gaul_code"), F.lit(admin_level).alias("admin_level"),
        F.lit(None).cast("string").alias("parent_name"), "geometry")


def dissolve_by_name(df: DataFrame) -> DataFrame:
    """Every distinct name becomes one region whose id and code are the name."""
    return df.select("country", "region_name", F.col("region_name").alias("region_id"),
                     F.col("region_name").alias("gaul_code"), "admin_level",
                     F.lit(None).cast("string").alias("parent_name"), "geometry")


@dataclass(frozen=True)
class Scope:
    """Which regions a run covers."""
    country: str
    admin_level: int = 1
    region_name: str | None = None
    parent_region_name: str | None = None
    all_regions: bool = False

    def validate(self) -> None:
        if self.region_name and self.all_regions:
            raise ValueError("choose either one region name or all regions, not both")
        if self.admin_level not in (0, 1, 2):
            raise ValueError("administrative level must be 0, 1 or 2")


def resolve_scope(spark: SparkSession, data_dir: str, scope: Scope,
                  stored_as: dict[str, str] | None = None) -> DataFrame:
    """Region table (standard fields and geometry) for a scope.

    Level 0, or a request with neither a name nor ``all_regions``, is the
    whole country: all its provinces as one region.  A name selects every
    feature holding it, merged into one region named after it.
    """
    scope.validate()
    if scope.admin_level == 0 or (not scope.region_name and not scope.all_regions):
        provinces = admin_regions(spark, data_dir, scope.country, 1, stored_as=stored_as)
        return relabel(provinces, scope.country, 0)
    feats = admin_regions(spark, data_dir, scope.country, scope.admin_level,
                          region_name=scope.region_name, parent_name=scope.parent_region_name,
                          stored_as=stored_as)
    if scope.region_name:
        return relabel(feats, scope.region_name, scope.admin_level)
    return feats


def check_scope_exists(spark: SparkSession, data_dir: str, scope: Scope,
                       stored_as: dict[str, str] | None = None) -> int:
    """Count matching features before any work; raise when there are none."""
    scope.validate()
    level = max(scope.admin_level, 1)
    df = read_admin(spark, data_dir, level, stored_as).where(F.col("ADM0_NAME") == scope.country)
    if scope.admin_level == 2 and scope.parent_region_name:
        df = df.where(F.col("ADM1_NAME") == scope.parent_region_name)
    if scope.region_name and scope.admin_level > 0:
        df = df.where(F.col(f"ADM{level}_NAME") == scope.region_name)
    n = df.limit(1).count()
    if n == 0:
        raise ValueError(f"no boundary matches country={scope.country!r} level={scope.admin_level}"
                         + (f" name={scope.region_name!r}" if scope.region_name else ""))
    return n


def custom_table_regions(df: DataFrame, country: str, name_field: str,
                         id_field: str | None = None, filter_field: str | None = None,
                         filter_value: str | None = None, admin_level: int = 3,
                         keep: list[str] | None = None) -> DataFrame:
    """Any boundary table as custom regions with user-named fields.

    The id field defaults to the name field; an optional equality filter
    (exact, case-sensitive) selects features.
    """
    if filter_field and filter_value is not None:
        df = df.where(F.col(filter_field) == filter_value)
    id_col = F.col(id_field or name_field).cast("string")
    return df.select(
        *(keep or []),
        F.lit(country).alias("country"),
        F.col(name_field).cast("string").alias("region_name"),
        id_col.alias("region_id"), id_col.alias("gaul_code"),
        F.lit(admin_level).alias("admin_level"), "geometry")
