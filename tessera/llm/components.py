"""Connected components of a large graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import save


def _lowest(edges: DataFrame) -> DataFrame:
    """Per node ``a``: the lowest node among it and its neighbours.

    Written first: Spark splits the links of a busy node over several tasks
    only where they meet a table, not an aggregate.
    """
    return save(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest-neighbours")


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``) but the roots themselves.

    The root is the lowest node of a component.  In turn, each node links its
    higher neighbours to the lowest one it sees, and then its lower ones, so
    that chains shrink by a constant factor and end as stars.  No node's
    neighbours are ever gathered; each round is written and read again.
    """
    edges = save(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = edges.union(edges.select("b", "a"))
        far = save(both.join(_lowest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        near = far.join(_lowest(far), "a")
        edges = save(near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(near.select("a", "low"))
                     .filter("a <> b").distinct(), "links")
