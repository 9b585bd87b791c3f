"""Structured Streaming jobs: deliveries and case reports arriving over time.

Every job reads its table with the file stream source and runs with an
``availableNow`` trigger, so a run processes whatever has arrived and stops;
scheduling it again continues from its checkpoint.  Results are stored in
versioned tables whose pointer records the last micro-batch applied, so a
batch replayed after a failure is skipped and nothing is counted twice.

* Upserts (current climate or rain table) merge each micro-batch into the
  current table: the latest delivery per cell and time wins, so late and
  revised rows simply replace older ones.
* Weekly case counts are a stateful streaming aggregation: repeats are
  dropped by ``report_id`` in the state store and totals per district name
  and week are updated in place; there is no watermark, because a report
  arriving at any time must still count.
* Daily district rainfall upserts the rain deliveries, then recomputes the
  district means of only the days a batch touched.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import files
from ..functions.periods import period_end_of, period_start_of
from ..operators.composites import composite_of_current
from ..operators.zonal import zonal_mean
from ..plans import defaults as D
from ..plans.panel import stored_weights
from ..plans.store import CurrentTable
from ..session import scratch_path
from ..sources.boundaries import admin_regions
from ..sources.cases import parse_reports
from ..sources.observations import OBSERVATION_KEYS, table_path


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, data_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table folder (or single Parquet file) read as a stream of arriving files."""
    path = table_path(data_dir, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _run(stream_df: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    q = (stream_df.writeStream.outputMode(output_mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def stream_upsert(spark: SparkSession, stream_df: DataFrame, target: str, checkpoint: str,
                  keys: list[str] = OBSERVATION_KEYS, order_col: str = "ingest_ts") -> CurrentTable:
    """Upsert every micro-batch into the current table at ``target``."""
    store = CurrentTable(spark, target, keys, order_col)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_id)

    _run(stream_df, handle, checkpoint)
    return store


def _dirs(spark: SparkSession, name: str, target: str | None, checkpoint: str | None) -> tuple[str, str]:
    run = uuid.uuid4().hex[:12]
    return (target or scratch_path(spark, "streams", f"{name}-{run}", "table"),
            checkpoint or scratch_path(spark, "streams", f"{name}-{run}", "checkpoint"))


def stream_rain_upsert(spark: SparkSession, data_dir: str, target: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Current daily rainfall table maintained from a stream of deliveries."""
    target, checkpoint = _dirs(spark, "rain", target, checkpoint)
    return stream_upsert(spark, table_stream(spark, data_dir, "chirps_rain"), target, checkpoint).read()


def stream_climate_upsert(spark: SparkSession, data_dir: str, target: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Current hourly climate table maintained from a stream of deliveries."""
    target, checkpoint = _dirs(spark, "climate", target, checkpoint)
    return stream_upsert(spark, table_stream(spark, data_dir, "era5_climate"), target, checkpoint).read()


def weekly_case_totals_stream(reports: DataFrame, start: dt.date = D.START,
                              end: dt.date = D.END) -> DataFrame:
    """Streaming weekly totals per normalised district name (update mode)."""
    clean, _ = parse_reports(reports, copies_by=["report_id"])
    c = (clean.where(F.col("region_name_key").isNotNull())
              .where((F.col("source_date") >= F.lit(start)) & (F.col("source_date") <= F.lit(end)))
              .withColumn("period_start", period_start_of(F.col("source_date"), start, "weekly")))
    return c.groupBy("region_name_key", "period_start").agg(
        F.coalesce(F.sum("dengue_cases"), F.lit(0.0)).alias("dengue_cases"))


def stream_weekly_case_counts(spark: SparkSession, data_dir: str, target: str | None = None,
                              checkpoint: str | None = None, start: dt.date = D.START,
                              end: dt.date = D.END) -> DataFrame:
    """Weekly dengue totals per normalised district, kept current as reports arrive."""
    target, checkpoint = _dirs(spark, "cases", target, checkpoint)
    # The dedupe state holds every report id ever seen; keep it in RocksDB
    # (off the JVM heap, checkpointed incrementally) unless a store is chosen.
    provider = spark.conf.get(STATE_STORE, None)
    default = not provider or provider.endswith("HDFSBackedStateStoreProvider")
    if default and not files.exists(spark, os.path.join(checkpoint, "state")):
        spark.conf.set(STATE_STORE, ROCKSDB_PROVIDER)
    store = CurrentTable(spark, target, ["region_name_key", "period_start"], "_batch", day_from="period_start")
    totals = weekly_case_totals_stream(table_stream(spark, data_dir, "dengue_reports"), start, end)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)

    try:
        _run(totals, handle, checkpoint, output_mode="update")
    finally:
        if provider:
            spark.conf.set(STATE_STORE, provider)
        else:
            spark.conf.unset(STATE_STORE)
    if not store.exists():
        return spark.createDataFrame([], "region_name_key string, period_start date, period_end date, dengue_cases double")
    out = store.read()
    return out.select("region_name_key", "period_start",
                      period_end_of(F.col("period_start"), end, "weekly").alias("period_end"), "dengue_cases")


def stream_district_daily_rainfall(spark: SparkSession, data_dir: str, target: str | None = None,
                                   checkpoint: str | None = None, country: str = D.COUNTRY,
                                   start: dt.date = D.START, end: dt.date = D.END) -> DataFrame:
    """Daily district rainfall kept current as deliveries and revisions arrive."""
    target, checkpoint = _dirs(spark, "district-rain", target, checkpoint)
    rain = CurrentTable(spark, os.path.join(target, "current_rain"), OBSERVATION_KEYS, "ingest_ts")
    daily = CurrentTable(spark, os.path.join(target, "district_daily"), ["region_id", "source_date"],
                         "_batch", day_from="source_date")
    # The weights do not change while the stream runs: they are stored once
    # by boundary content, so every micro-batch (and every restart) starts
    # from a written table.
    weights = stored_weights(spark, admin_regions(spark, data_dir, country, 2), "rainfall")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if daily.last_batch() is not None and batch_id <= daily.last_batch():
            return
        rain.merge(batch, batch_id)
        days = batch.select(F.to_date("ts").alias("source_date")).distinct()
        # Months touched by the batch are bounded by the calendar.
        months = [r[0] for r in days.select(F.date_format("source_date", "yyyy-MM")).distinct().collect()]
        if not months:
            return
        cur = rain.read(months).withColumn("source_date", F.to_date("ts")).join(days, ["source_date"], "left_semi")
        cur = cur.where((F.col("source_date") >= F.lit(start)) & (F.col("source_date") <= F.lit(end)))
        cells = composite_of_current(cur, "rainfall", F.col("source_date"), "source_date")
        vals = zonal_mean(cells, weights, ["rainfall_chirps_mm"], "source_date")
        daily.merge(vals.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)

    _run(table_stream(spark, data_dir, "chirps_rain"), handle, checkpoint)
    if not daily.exists():
        return spark.createDataFrame([], "region_id string, source_date date, rainfall_chirps_mm double")
    return daily.read().select("region_id", "source_date", "rainfall_chirps_mm")
