"""The graph of declared tables and their references.

Nodes are declared tables (``SCHEMA.TABLE``, normalised) from the model and
from both ends of every reference; edges go from child to parent.  Both
algorithms are iterative DataFrame jobs: each round is one join and one
aggregation over the edge list, the round's result is checkpointed to the
shared checkpoint folder so lineage stays short, and the loop ends when a
round changes nothing (one count per round reaches the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.names import norm
from tessera.operators.generate import qualify
from tessera.session import ensure_rdd_checkpoint_dir


def ref_nodes_edges(model_columns: DataFrame, model_refs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): distinct tables, and distinct child -> parent pairs without self-references."""
    declared = model_columns.select(qualify(norm("schema_name"), norm("table_name")).alias("table_name"))
    child = qualify(norm("child_schema"), norm("child_table"))
    parent = qualify(norm("parent_schema"), norm("parent_table"))
    edges = model_refs.select(child.alias("child"), parent.alias("parent")).distinct()
    nodes = (declared.unionByName(edges.select(F.col("child").alias("table_name")))
             .unionByName(edges.select(F.col("parent").alias("table_name"))).distinct())
    return nodes, edges.where(F.col("child") != F.col("parent"))


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ref_graph_levels(model_columns: DataFrame, model_refs: DataFrame) -> DataFrame:
    """Depth of every table: 0 without parents, else 1 + the deepest parent.

    A table gets its level once all its parents have one.  Tables on a cycle,
    or depending on one, never do: they get a NULL level and ``in_cycle``.
    """
    nodes, edges = ref_nodes_edges(model_columns, model_refs)
    n_parents = edges.groupBy(F.col("child").alias("table_name")).agg(F.count(F.lit(1)).alias("n_parents"))
    nodes = _checkpoint(nodes.join(n_parents, "table_name", "left")
                        .withColumn("n_parents", F.coalesce("n_parents", F.lit(0))))
    levels = _checkpoint(nodes.where(F.col("n_parents") == 0).select("table_name", F.lit(0).alias("level")))
    while True:  # each round but the last settles a table
        known = edges.join(levels.select(F.col("table_name").alias("parent"), "level"), "parent")
        ready = (known.groupBy(F.col("child").alias("table_name"))
                 .agg(F.count(F.lit(1)).alias("n_known"), F.max("level").alias("max_level"))
                 .join(nodes, "table_name")
                 .where(F.col("n_known") == F.col("n_parents"))
                 .select("table_name", (F.col("max_level") + 1).alias("level"))
                 .join(levels, "table_name", "left_anti"))
        ready = _checkpoint(ready)
        if ready.isEmpty():
            break
        levels = _checkpoint(levels.unionByName(ready))
    out = nodes.join(levels, "table_name", "left")
    return out.select("table_name", F.col("level").cast("int"), F.col("level").isNull().alias("in_cycle"))


def ref_graph_components(model_columns: DataFrame, model_refs: DataFrame) -> DataFrame:
    """Connected families of tables (references taken both ways).

    Every node starts labelled with its own name and repeatedly takes the
    smallest label among itself and its neighbours, then the label of its
    label (pointer jumping, which shortens long chains); at the fixed point
    the label is the smallest table name of the component.
    """
    nodes, edges = ref_nodes_edges(model_columns, model_refs)
    both = edges.select(F.col("child").alias("a"), F.col("parent").alias("b")).unionByName(
        edges.select(F.col("parent").alias("a"), F.col("child").alias("b"))).distinct()
    both = _checkpoint(both)
    labels = _checkpoint(nodes.select("table_name", F.col("table_name").alias("label")))
    while True:  # each round but the last settles a table
        from_neighbours = (both.join(labels.select(F.col("table_name").alias("b"), F.col("label").alias("nl")), "b")
                           .groupBy(F.col("a").alias("table_name")).agg(F.min("nl").alias("nl")))
        step = (labels.join(from_neighbours, "table_name", "left")
                .select("table_name", F.least("label", F.coalesce("nl", "label")).alias("label")))
        jumped = (step.join(step.select(F.col("table_name").alias("label"), F.col("label").alias("ll")), "label", "left")
                  .select("table_name", F.least("label", F.coalesce("ll", "label")).alias("label")))
        jumped = _checkpoint(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "table_name")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select("table_name", F.col("label").alias("component"), F.col("size").cast("bigint")))
