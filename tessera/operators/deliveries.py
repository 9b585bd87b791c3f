"""Current rows of delivered observations and upserts into a current table.

A cell-time may arrive several times: a preliminary delivery, a revision
weeks or months later, and exact repeats.  The current row is the one with
the greatest ``ingest_ts``.  ``max_by`` is an ordinary hash aggregate with a
map-side partial step, so this is one shuffle with no sort, and the result
does not depend on the order in which rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.formulas import nan_to_null


def _double_bands(df: DataFrame, keys: list[str], order_col: str | None) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.name not in keys and f.name != order_col and f.dataType.typeName() == "double"]


def latest_per_key(df: DataFrame, keys: list[str], order_col: str | None = "ingest_ts",
                   nan_as_null: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    With no ``order_col`` rows equal in the key are copies and any one is
    kept.  NaN bands become NULL; a NULL in the winning row stays NULL.
    """
    values = [c for c in df.columns if c not in keys and c != order_col]
    # One max_by per column keeps every buffer a primitive, so Spark uses a
    # hash aggregate; rows tied on the order column are copies, so the
    # columns all come from the same delivery.
    if order_col:
        aggs = [F.max_by(F.col(c), F.col(order_col)).alias(c) for c in values]
        aggs.append(F.max(order_col).alias(order_col))
    else:
        aggs = [F.first(c).alias(c) for c in values]
    out = df.groupBy(*keys).agg(*aggs)
    doubles = set(_double_bands(out, keys, order_col)) if nan_as_null else set()
    return out.select(*[(nan_to_null(F.col(c)) if c in doubles else F.col(c)).alias(c) for c in df.columns])


def upsert(current: DataFrame, batch: DataFrame, keys: list[str],
           order_col: str = "ingest_ts") -> DataFrame:
    """Merge a batch of deliveries into a current table.

    The result equals ``latest_per_key`` over the union of everything ever
    delivered, whatever the batch order, because the latest delivery wins
    per key and ties are copies.
    """
    batch = batch.select(*current.columns)
    return latest_per_key(current.unionByName(batch), keys, order_col)
