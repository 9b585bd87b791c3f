"""A current table kept up to date by upserts, stored as versioned Parquet.

Tables with a time column are stored one folder per month.  A merge reads
only the months its batch touches, merges them (the latest delivery per key
wins), writes those months into a new version folder and then swaps a small
manifest that maps every month to the version holding it; untouched months
are never rewritten.  A reader always sees finished versions, and a merge
stopped half-way leaves the previous manifest intact.  The manifest also
records the last streaming batch applied, so a batch replayed after a
restart is recognised and skipped.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import files
from ..operators.deliveries import latest_per_key

_POINTER = "_CURRENT.json"
_ALL = "all"


class CurrentTable:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], order_col: str = "ingest_ts",
                 day_from: str | None = "ts"):
        self.spark = spark
        self.root = root
        self.keys = keys
        self.order_col = order_col
        self.day_from = day_from

    def _pointer_path(self) -> str:
        return os.path.join(self.root, _POINTER)

    def _pointer(self) -> dict:
        text = files.read_text(self.spark, self._pointer_path())
        if text is None:
            return {"version": 0, "batch_id": None, "parts": {}}
        return json.loads(text)

    def version(self) -> int:
        return int(self._pointer()["version"])

    def last_batch(self) -> int | None:
        return self._pointer().get("batch_id")

    def _part_path(self, folder: str, part: str) -> str:
        return os.path.join(self.root, folder, f"part={part}")

    def exists(self) -> bool:
        return self.version() > 0

    def _read_parts(self, parts: dict, wanted: list[str] | None = None) -> DataFrame | None:
        paths = [self._part_path(folder, p) for p, folder in sorted(parts.items()) if wanted is None or p in wanted]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The current table, or only the given months (``yyyy-MM``)."""
        ptr = self._pointer()
        df = self._read_parts(ptr["parts"], months)
        if df is None:
            raise FileNotFoundError(f"no current table under {self.root}")
        return df

    def _part_col(self):
        if self.day_from:
            return F.date_format(F.trunc(F.to_date(self.day_from), "month"), "yyyy-MM")
        return F.lit(_ALL)

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> int:
        """Upsert ``batch``; returns the current version number.

        A streaming batch whose id is not newer than the last one applied
        is a replay and changes nothing.
        """
        ptr = self._pointer()
        if batch_id is not None and ptr.get("batch_id") is not None and batch_id <= ptr["batch_id"]:
            return int(ptr["version"])
        batch = batch.withColumn("_part", self._part_col())
        # The months a batch touches are bounded by the calendar, not by the data.  They are taken
        # from the raw rows, which reads one column and leaves the latest rows to the write below.
        touched = [r[0] for r in batch.select("_part").distinct().collect()]
        batch = latest_per_key(batch, self.keys, self.order_col)
        old = self._read_parts(ptr["parts"], touched)
        if old is not None:
            cols = [c for c in batch.columns if c != "_part"]
            merged = latest_per_key(old.select(*cols).unionByName(batch.select(*cols)), self.keys, self.order_col)
            merged = merged.withColumn("_part", self._part_col())
        else:
            merged = batch
        nv = int(ptr["version"]) + 1
        # A folder of its own for every attempt: what a stopped merge left behind is never touched.
        folder = f"version={nv:06d}-{uuid.uuid4().hex[:8]}"
        # Each task writes its own rows of each month, so a month holding most
        # of the batch is still written by many tasks.
        merged.withColumnRenamed("_part", "part").sortWithinPartitions("part").write \
            .partitionBy("part").parquet(os.path.join(self.root, folder))
        parts = dict(ptr["parts"])
        for p in touched:
            if files.is_dir(self.spark, self._part_path(folder, p)):
                parts[p] = folder
        files.make_dirs(self.spark, self.root)
        files.write_text(self.spark, self._pointer_path(), json.dumps(
            {"version": nv, "batch_id": batch_id if batch_id is not None else ptr.get("batch_id"),
             "parts": parts}))
        return nv
