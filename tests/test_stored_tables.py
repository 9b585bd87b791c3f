"""Derived tables stored by content: reused for the same input, rebuilt for any change."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.session import fingerprint, stored_by_content


def test_fingerprint_ignores_order_and_partitioning(spark):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(50)], "k int, v string")
    shuffled = df.orderBy(F.desc("k")).repartition(7)
    assert fingerprint(df, ["k", "v"]) == fingerprint(shuffled, ["k", "v"])


def test_fingerprint_sees_changes_and_repeats(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    base = fingerprint(df, ["k", "v"])
    changed = spark.createDataFrame([(1, "a"), (2, "c")], "k int, v string")
    repeated = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    assert fingerprint(changed, ["k", "v"]) != base
    assert fingerprint(repeated, ["k", "v"]) != base


def test_stored_table_is_reused_for_the_same_key(spark):
    calls: list[int] = []
    df = spark.createDataFrame([(1, 2.0), (2, 3.0)], "k int, w double")

    def build():
        calls.append(1)
        return df

    key = ["test-format", fingerprint(df, ["k", "w"])]
    first = stored_by_content(spark, build, "test-reuse", key)
    second = stored_by_content(spark, build, "test-reuse", key)
    assert len(calls) == 1
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect())) == [(1, 2.0), (2, 3.0)]
    other = spark.createDataFrame([(1, 2.0)], "k int, w double")
    stored_by_content(spark, lambda: (calls.append(1), other)[1], "test-reuse",
                      ["test-format", fingerprint(other, ["k", "w"])])
    assert len(calls) == 2
