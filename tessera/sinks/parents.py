"""Placeholders for parent rows that children refer to and that haven't arrived.

Parent tables and the keys of each reference are stored in the session catalog
in buckets of the key.  A reference can then be checked again and again
without shuffling either side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A reference: child table, child column, parent table, parent column.
Reference = tuple[str, str, str, str]
#: Marks the rows that only hold a key.
MARK = "is_placeholder"


class ReferenceStore:
    """Parent tables with placeholders, and the keys that their children use, as catalog tables ``<prefix>_...`` in ``folder``."""

    def __init__(self, spark: SparkSession, prefix: str, folder: str, buckets: int | None = None):
        self.spark, self.prefix, self.folder = spark, prefix, folder
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _keys_name(self, ref: Reference) -> str:
        return f"{self.prefix}_{ref[0]}_{ref[1]}_keys"

    def parent(self, table: str) -> DataFrame:
        """A stored parent table: its rows and placeholders."""
        return self.spark.table(f"{self.prefix}_{table}")

    def store_keys(self, ref: Reference, child: DataFrame) -> None:
        """Store the keys that a child table uses, with the rows of each; rows are counted before they are shuffled."""
        keys = child.select(F.col(ref[1]).cast("bigint").alias("key")).where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        self._write(self._keys_name(ref), "key", keys)

    def missing(self, refs: list[Reference], parents: dict[str, DataFrame]) -> DataFrame:
        """``parent_table, parent_key, n_rows, child_tables``: the keys in use that ``parents`` lack."""
        lacking = []
        for ref in refs:
            known = parents[ref[2]].select(F.col(ref[3]).cast("bigint").alias("key")).where("key is not null").distinct()
            lacking.append(self.spark.table(self._keys_name(ref)).join(known, "key", "left_anti")
                           .select(F.lit(ref[2]).alias("parent_table"), F.col("key").alias("parent_key"), "n", F.lit(ref[0]).alias("child")))
        return reduce(DataFrame.union, lacking).groupBy("parent_table", "parent_key").agg(
            F.sum("n").alias("n_rows"), F.array_join(F.sort_array(F.collect_set("child")), ",").alias("child_tables"))

    def store_parent(self, table: str, key: str, rows: DataFrame, missing: DataFrame) -> None:
        """Store a parent table with a placeholder for each of its missing keys: the key, and null in all other columns.

        The key is stored as a bigint, like those of the children.
        """
        real = rows.withColumns({key: F.col(key).cast("bigint"), MARK: F.lit(False)})
        held = missing.where(F.col("parent_table") == table).select(F.col("parent_key").alias(key), F.lit(True).alias(MARK))
        self._write(f"{self.prefix}_{table}", key, real.unionByName(held, allowMissingColumns=True))

    def _write(self, name: str, key: str, rows: DataFrame) -> None:
        rows.write.bucketBy(self.buckets, key).sortBy(key).mode("errorifexists").saveAsTable(name, path=f"{self.folder}/{name}")

    def orphans(self, ref: Reference) -> DataFrame:
        """One row, ``orphan_rows``: the child rows whose key the stored parent lacks.  Nothing is shuffled but the totals."""
        keys, parent = self.spark.table(self._keys_name(ref)), self.parent(ref[2]).select(F.col(ref[3]).alias("key"))
        return keys.join(parent, "key", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"))


def with_arrivals(stored: DataFrame, key: str, arrived: DataFrame) -> DataFrame:
    """A stored parent table after real rows arrived: each replaces the placeholder of its key."""
    waiting = stored.where(MARK).join(arrived.select(F.col(key).cast("bigint").alias(key)), key, "left_anti")
    real = arrived.withColumns({key: F.col(key).cast("bigint"), MARK: F.lit(False)})
    return stored.where(~F.col(MARK)).unionByName(real).unionByName(waiting.select(*stored.columns))
