"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import files

# Settings every job relies on: UTC wall clock, adaptive execution with
# skew handling, and a broadcast threshold that Spark checks against
# runtime sizes before it broadcasts anything.  Input splits and shuffle
# partitions aim at about 128-256 MB each, so a task's share fits in
# executor memory whatever the table size; set spark.sql.shuffle.partitions
# high (the largest shuffle divided by 128 MB) and let adaptive execution
# coalesce the small ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage that every executor can reach,
    and it must be set: a folder on the driver's own disk would be invisible
    to the executors and lost with the driver.  Only a local session (a
    laptop, a test) with the setting unset gets a fresh folder of its own,
    recorded in the session so that later calls agree.
    """
    sc = spark.sparkContext
    # The configured folder itself: Spark's own checkpoint folder below it is new for every session.
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; on a cluster it must name "
                               "shared storage that every executor can reach")
        root = tempfile.mkdtemp(prefix="tessera-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.removeprefix("file://").removeprefix("file:")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), *parts)


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder that no other run uses."""
    return scratch_path(spark, name, uuid.uuid4().hex[:12])


def write_tables(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each table as Parquet to a folder of its name under ``out_dir`` and read it back.

    A table that is already there is an error, never replaced.
    """
    written = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        df.write.parquet(path)
        written[name] = spark.read.schema(df.schema).parquet(path)
    return written


def _write(df: DataFrame, path: str, partition_by: str | None) -> None:
    writer = df.write
    if partition_by:
        # One folder per value, so each reader prunes to its own.
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def fingerprint(df: DataFrame, cols: list[str]) -> str:
    """Digest of the rows of ``cols``, independent of row order and partitioning.

    Row count, the exact (decimal) sum and the xor of 64-bit row hashes,
    computed in one aggregation on the executors; only one row reaches
    the driver.
    """
    h = F.xxhash64(*cols)
    r = df.agg(F.count("*").alias("n"), F.sum(h.cast("decimal(38,0)")).alias("s"),
               F.bit_xor(h).alias("x")).first()
    return f"{r['n']}:{r['s']}:{r['x']}"


def stored_by_content(spark: SparkSession, build: Callable[[], DataFrame], name: str,
                      key_parts: list[str], partition_by: str | None = None) -> DataFrame:
    """A derived table stored once per distinct input and reused afterwards.

    ``key_parts`` must identify everything the table depends on (input
    fingerprints, parameters, a format version).  A finished table is
    published by replacing a small pointer file after its write succeeded,
    so a run that fails half-way is never reused, and concurrent runs with
    the same key each publish a complete table.
    """
    key = hashlib.sha1("|".join(key_parts).encode("utf-8")).hexdigest()[:16]
    pointer = scratch_path(spark, "stored", name, f"{key}.json")
    text = files.read_text(spark, pointer)
    if text:
        path = json.loads(text)["path"]
        if files.exists(spark, os.path.join(path, "_SUCCESS")):
            return spark.read.parquet(path)
    path = scratch_path(spark, "stored", name, f"{key}-{uuid.uuid4().hex[:12]}")
    _write(build(), path, partition_by)
    files.write_text(spark, pointer, json.dumps({"path": path, "key": key_parts}))
    return spark.read.parquet(path)
