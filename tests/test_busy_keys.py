"""A key that holds half of all rows is split where it is joined."""

from __future__ import annotations

import contextlib

import pytest
from pyspark.sql import functions as F

from tessera.operators import history, learn, lineage

# No broadcasts, and thresholds so low that small tables show what large ones do.
SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def small_partitions(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL}
    for k, v in SMALL.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def final_plan(df, capsys) -> str:
    df.collect()
    capsys.readouterr()
    with contextlib.suppress(UnicodeEncodeError):
        df.explain()
    return capsys.readouterr().out


def results(spark):
    """Made-up results: one case has half of them."""
    i = F.col("id")
    return spark.range(0, 60000, 1, 8).select(
        F.when(i % 2 == 0, "busy").otherwise(F.concat(F.lit("c"), (i % 101).cast("string"))).alias("case_id"),
        F.expr("timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(0, 0, id)").alias("executed_at"),
        (F.xxhash64("id") % 100000).cast("double").alias("value"), F.lit("OK").alias("status"))


def test_busy_case_is_split_for_anomalies(spark, small_partitions, capsys):
    assert "skew=true" in final_plan(learn.value_anomalies(results(spark)), capsys)


def test_busy_case_is_split_for_bounds(spark, small_partitions, capsys):
    assert "skew=true" in final_plan(history.suggest_bounds(results(spark)), capsys)


def test_busy_parent_is_split(spark, small_partitions, capsys):
    parents = spark.range(200).select(F.col("id").alias("k"))
    children = spark.range(0, 200000, 1, 8).select(F.col("id").alias("k"), F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 400).alias("p"))
    found = lineage.chain_soundness([lineage.ChainLink("parents", parents, "k", None), lineage.ChainLink("children", children, "k", "p")])
    assert "skew=true" in final_plan(found, capsys)
    assert {tuple(r) for r in found.collect()} == {("parents", 200, 0), ("children", 200000, 50000)}
