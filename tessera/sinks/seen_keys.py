"""Uniqueness of a growing table, kept current without reading earlier loads again.

What later loads need is stored as a bucketed table of the session catalog: a
row for each key when it is first seen, and one more when it is first
repeated.  It is never shuffled again: only the new load's keys move to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class SeenKeys:
    """The keys seen so far in the loads of one table.

    ``name`` is the catalog table that holds them, with its files in
    ``folder``; ``<name>_loads`` has a row for each load that was added
    completely, and only the keys of these count.
    """

    def __init__(self, spark: SparkSession, name: str, keys: list[str], folder: str, buckets: int | None = None):
        self.spark, self.name, self.keys, self.folder = spark, name, keys, folder
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _loads(self) -> DataFrame | None:
        return self.spark.table(f"{self.name}_loads") if self.spark.catalog.tableExists(f"{self.name}_loads") else None

    def _seen(self) -> DataFrame | None:
        """Each key of the finished loads, and whether one or more lines had it."""
        loads = self._loads()
        if loads is None:
            return None
        finished = [r[0] for r in loads.select("batch").distinct().collect()]
        return self.spark.table(self.name).where(F.col("batch").isin(finished)).groupBy(*self.keys).agg(F.max("copies").alias("seen"))

    def add(self, lines: DataFrame, load: str) -> None:
        """Add one or more loads, told apart and ordered by column ``load`` (null: the last).

        Lines with a null in their key are counted but never repeated.  Lines
        are counted by key before they are shuffled, so a key may be frequent.
        """
        batch = uuid.uuid4().hex
        complete = F.lit(True)
        for k in self.keys:
            complete &= F.col(k).isNotNull()
        new = lines.where(complete).groupBy(*self.keys, F.col(load).alias("load")).agg(F.count(F.lit(1)).alias("n"))
        seen = self._seen()
        known = new.withColumn("seen", F.lit(0)) if seen is None else new.join(seen, self.keys, "left")
        earlier = Window.partitionBy(*self.keys).orderBy(F.col("load").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce("seen", F.lit(0)) + F.coalesce(F.sum("n").over(earlier), F.lit(0))  # a key has a row for each load
        changed = known.withColumn("before", before).where("before < 2").select(
            *self.keys, "load", F.least(F.col("before") + F.col("n"), F.lit(2)).cast("tinyint").alias("copies"), F.lit(batch).alias("batch"))
        changed.write.bucketBy(self.buckets, *self.keys).sortBy(*self.keys).mode("append").saveAsTable(self.name, path=f"{self.folder}/{self.name}")
        repeated = self.spark.table(self.name).where((F.col("batch") == batch) & (F.col("copies") > 1)).groupBy("load").agg(F.count(F.lit(1)).alias("repeated"))
        sizes = lines.groupBy(F.col(load).alias("load")).agg(F.count(F.lit(1)).alias("n_rows"))
        added = sizes.join(repeated, sizes["load"].eqNullSafe(repeated["load"]), "left").select(
            sizes["load"], "n_rows", F.coalesce("repeated", F.lit(0)).alias("new_duplicated_keys"), F.lit(batch).alias("batch"))
        added.coalesce(1).write.mode("append").saveAsTable(f"{self.name}_loads", path=f"{self.folder}/{self.name}_loads")

    def progress(self) -> DataFrame:
        """Per load, in order: its lines, the keys that it made duplicated, and the totals so far."""
        so_far = Window.orderBy(F.col("load").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)  # a row for each load
        totals = self._loads().select(
            "load", "n_rows", "new_duplicated_keys", F.sum("n_rows").over(so_far).alias("total_rows"),
            F.sum("new_duplicated_keys").over(so_far).alias("duplicated_keys"))
        return totals.withColumn("duplicate_percent", 100.0 * F.col("duplicated_keys") / F.col("total_rows"))
