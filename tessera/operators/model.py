"""Declared model against the live catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.names import norm


def model_catalog_drift(model_columns: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every column found in the model or the catalog: ``both``, ``declared_only`` or ``physical_only``.

    ``declared_type`` is the declared type of the lowest-ordinal declaration.
    """
    keys = ["schema_name", "table_name", "column_name"]
    declared = (model_columns
                .select(*[norm(k).alias(k) for k in keys], "ordinal", "data_type")
                .groupBy(*keys)
                .agg(F.min_by("data_type", F.struct("ordinal", "data_type")).alias("declared_type"))
                .withColumn("_declared", F.lit(True)))
    physical = (catalog.select(*[norm(k).alias(k) for k in keys]).distinct()
                .withColumn("_physical", F.lit(True)))
    joined = declared.join(physical, keys, "full_outer")
    state = (F.when(F.col("_declared") & F.col("_physical"), "both")
             .when(F.col("_declared"), "declared_only").otherwise("physical_only"))
    return joined.select(*keys, state.alias("state"), "declared_type")


def documentation_rollup(ratios: DataFrame) -> DataFrame:
    """Undocumented declared columns per table, per schema and overall.

    ``ratios`` holds one row per declared column with its documentation
    ratio; a column is undocumented when the ratio is above 0.
    """
    out = (ratios.rollup("schema_name", "table_name")
           .agg(F.count(F.lit(1)).alias("n_columns"),
                F.count_if(F.col("ratio") > 0).alias("n_undocumented")))
    return out.select("schema_name", "table_name", F.col("n_columns").cast("bigint"),
                      F.col("n_undocumented").cast("bigint"),
                      (F.col("n_undocumented") / F.col("n_columns")).alias("share"))
