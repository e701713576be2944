"""Jobs over the reference graph of the model and learned models of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import graph, learn
from tessera.sources.tables import read_table


def ref_graph_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference depth of every declared table; tables caught in cycles are flagged."""
    return graph.ref_graph_levels(read_table(spark, data_dir, "model_columns"),
                                  read_table(spark, data_dir, "model_refs"))


def ref_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected families of declared tables through their references."""
    return graph.ref_graph_components(read_table(spark, data_dir, "model_columns"),
                                      read_table(spark, data_dir, "model_refs"))


def value_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judged runs scored against their case's usual values; departures flagged."""
    return learn.value_anomalies(read_table(spark, data_dir, "result_history"))


def predict_case_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each case fails at its next run."""
    return learn.predict_next_failure(read_table(spark, data_dir, "result_history"),
                                      read_table(spark, data_dir, "test_cases"))
