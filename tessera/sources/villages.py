"""User-supplied village boundaries (GeoJSON features) as custom regions.

A feature row holds ``properties map<string,string>`` and ``geometry
struct<type, coordinates>`` with the GeoJSON coordinates as text.  Polygon
and MultiPolygon differ only in nesting depth, so Polygon text is wrapped
in one more bracket and both are parsed by a single ``from_json`` into
polygons, rings and positions; each position keeps its first two numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, strip_unicode
from .observations import read_table

NAME_PROP = "nama_kelurahan"
ID_PROP = "id_kelurahan"
PARENT_PROP = "nama_kecamatan"

SUPPORTED_TYPES = ("Polygon", "MultiPolygon")
_NESTED = "array<array<array<array<double>>>>"

# Validation reasons, in the order they are checked.
REASONS = ("missing geometry", "unsupported geometry type", "position with one ordinate", "blank name")


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "village_features")


def read_geojson_documents(spark: SparkSession, path: str) -> DataFrame:
    """GeoJSON files, one row each: ``source_file``, ``type`` and ``features``.

    Each file is one JSON document (one task); large sets belong in many
    files or in Parquet.  A file is known by its name, or by its folder
    where each has one named ``source_file=<name>``.
    """
    schema = ("type string, features array<struct<id: string, properties: map<string,string>, "
              "geometry: struct<type: string, coordinates: string>>>, source_file string")
    name = F.coalesce("source_file", F.element_at(F.split(F.input_file_name(), "/"), -1))
    return spark.read.schema(schema).option("multiLine", True).json(path).withColumn("source_file", name)


def read_geojson_files(spark: SparkSession, path: str) -> DataFrame:
    """Features of GeoJSON FeatureCollection files in the same row layout.

    A file that is no FeatureCollection, or an empty one, is an error.
    """
    docs = read_geojson_documents(spark, path)
    useless = F.coalesce((F.col("type") != "FeatureCollection") | (F.size("features") < 1), F.lit(True))
    bad = docs.where(useless).select("source_file").limit(5).collect()
    if bad:
        raise ValueError(f"not a FeatureCollection with features: {', '.join(r['source_file'] for r in bad)}")
    feats = docs.select("source_file", F.posexplode("features").alias("pos", "f"))
    return feats.select(F.monotonically_increasing_id().alias("feature_no"), "source_file",
                        F.col("f.properties").alias("properties"), F.col("f.geometry").alias("geometry"))


def read_feature_source(spark: SparkSession, path: str) -> DataFrame:
    """Features from GeoJSON files, or from a Parquet table stored in the same row layout."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_geojson_files(spark, path)


def _raw_coordinates(df: DataFrame) -> Column:
    gtype = F.col("geometry.type")
    text = F.col("geometry.coordinates")
    wrapped = F.when(gtype == "Polygon", F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    return F.from_json(wrapped, _NESTED)


def parse_features(df: DataFrame, name_field: str = NAME_PROP) -> DataFrame:
    """Add ``source_type``, ``reason`` (NULL when valid) and 2-D ``geometry``.

    ``name_field`` is the property that must hold a name.
    """
    gtype = F.col("geometry.type")
    missing = (F.col("geometry").isNull() | gtype.isNull() | F.col("geometry.coordinates").isNull())
    unsupported = ~gtype.isin(*SUPPORTED_TYPES)
    raw = F.col("_coords")
    min_len = F.aggregate(
        F.flatten(F.flatten(F.transform(raw, lambda p: F.transform(p, lambda r: F.transform(r, lambda q: F.size(q)))))),
        F.lit(1 << 30), lambda acc, n: F.least(acc, n))
    short = raw.isNull() | (min_len < 2)
    name = blank_to_null(F.col("properties").getItem(name_field))
    reason = (F.when(missing, REASONS[0]).when(unsupported, REASONS[1])
               .when(short, REASONS[2]).when(name.isNull(), REASONS[3]))
    geom2d = F.transform(raw, lambda p: F.transform(
        p, lambda r: F.transform(r, lambda q: F.struct(q[0].alias("x"), q[1].alias("y")))))
    parsed = df.withColumn("_coords", F.when(~missing & ~unsupported, _raw_coordinates(df)))
    return parsed.select(
        "feature_no", "source_file", "properties",
        gtype.alias("source_type"), reason.alias("reason"),
        F.when(~missing & ~unsupported & ~short, geom2d).alias("geometry2d"))


def standardize_features(parsed: DataFrame, country: str, admin_level: int = 3) -> DataFrame:
    """Valid features as custom regions with the standard fields.

    The name is ``nama_kelurahan`` trimmed; the id is ``id_kelurahan``
    trimmed, or the name when that is missing or blank.
    """
    props = F.col("properties")
    name = strip_unicode(props.getItem(NAME_PROP))
    rid = F.coalesce(blank_to_null(props.getItem(ID_PROP)), name)
    parent = strip_unicode(props.getItem(PARENT_PROP))
    return parsed.where(F.col("reason").isNull()).select(
        "feature_no", "source_file", F.lit(country).alias("country"), name.alias("region_name"),
        rid.alias("region_id"), rid.alias("gaul_code"), F.lit(admin_level).alias("admin_level"),
        parent.alias("parent_name"), F.col("geometry2d").alias("geometry"))


def problems(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("feature_no", "source_file", "reason")


def repeated_ids(parsed: DataFrame) -> DataFrame:
    """Trimmed non-empty ids held by more than one valid feature."""
    rid = blank_to_null(F.col("properties").getItem(ID_PROP))
    return (parsed.where(F.col("reason").isNull()).select(rid.alias("region_id"))
            .where(F.col("region_id").isNotNull())
            .groupBy("region_id").agg(F.count("*").alias("feature_count"))
            .where(F.col("feature_count") > 1))


def property_filter(field: str | None, value: str | None) -> Column | None:
    """Custom filter: the stripped property equals the stripped value; NULL reads as ''.

    A blank field or value means no filter.
    """
    if not field or value is None or not str(value).strip():
        return None
    prop = strip_unicode(F.coalesce(F.col("properties").getItem(field), F.lit("")))
    return prop == strip_unicode(F.lit(value))


def require_valid(parsed: DataFrame) -> DataFrame:
    """Strict mode: raise when any feature fails validation, else return the input."""
    bad = problems(parsed).limit(5).collect()
    if bad:
        listed = ", ".join(f"{r['source_file']}#{r['feature_no']}: {r['reason']}" for r in bad)
        raise ValueError(f"invalid boundary features: {listed}")
    return parsed
