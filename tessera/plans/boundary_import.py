"""Import of a folder of uploaded boundary files, each one wholly or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_scratch_folder, write_tables
from ..sources.villages import parse_features, read_geojson_documents, standardize_features
from . import defaults as D

NO_COLLECTION = "not a FeatureCollection"


def import_boundary_files(spark: SparkSession, path: str, country: str = D.COUNTRY, out_dir: str | None = None) -> DataFrame:
    """Load every boundary file of a folder whose features can all serve as regions.

    Returns one row per file: whether it was loaded, else the reason and the
    first feature that caused it (by the number that features have as their
    id, else by their place in the file), and how many features and regions
    it has.  Writes ``regions`` of the loaded files and
    ``refused_files``.  A refused file never affects another.
    """
    out_dir = out_dir or new_scratch_folder(spark, "boundary-import")
    documents = read_geojson_documents(spark, path)
    is_collection = F.coalesce(F.col("type") == "FeatureCollection", F.lit(False))
    features = documents.where(is_collection).select("source_file", F.posexplode("features").alias("pos", "f")).select(
        "source_file", F.coalesce(F.col("f.id").try_cast("long"), F.col("pos").cast("long")).alias("feature_no"),
        F.col("f.properties").alias("properties"), F.col("f.geometry").alias("geometry"))
    parsed = parse_features(features)
    bad = F.when(F.col("reason").isNotNull(), F.struct("feature_no", "reason"))
    checked = parsed.groupBy("source_file").agg(F.count("*").alias("n"), F.min(bad).alias("bad"))
    files = documents.select("source_file", is_collection.alias("collection")).join(checked, "source_file", "left")
    reason = F.when(~F.col("collection"), NO_COLLECTION).otherwise(F.col("bad.reason"))
    count = F.when(F.col("collection"), F.coalesce("n", F.lit(0))).otherwise(1).cast("long")
    files = files.select("source_file", reason.isNull().alias("loaded"), reason.alias("reason"),
                         F.col("bad.feature_no").alias("bad_feature_no"), count.alias("feature_count"),
                         F.when(reason.isNull(), count).otherwise(0).cast("long").alias("region_count"))
    files = write_tables(spark, out_dir, {"files": files})["files"]
    regions = standardize_features(parsed, country).join(files.where("loaded").select("source_file"), "source_file", "left_semi")
    write_tables(spark, out_dir, {"regions": regions, "refused_files": files.where("not loaded")})
    return files
