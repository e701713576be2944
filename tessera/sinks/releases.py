"""Checking a table's days while they are written, and publishing those that pass.

Lines are written once.  What is published is a table of the session catalog
whose partitions point at the written folders, so a day is released, held back
or replaced without copying it, and a load that fails changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

#: Distinct days that one pass counts exactly; beyond it the written lines are counted.
MOST_DAYS = 100_000
#: Stands for the lines without a day while they are counted.
NO_DAY = -(1 << 40)
#: Partitions named in one statement.
STATEMENT_PARTS = 500


@dataclass(frozen=True)
class Limits:
    """How many lines of a day may be incomplete or break a rule, per thousand."""

    missing: int = 20
    violating: int = 5

    def passes(self, lines: int, missing: int, violating: int) -> bool:
        return missing * 1000 <= self.missing * lines and violating * 1000 <= self.violating * lines


def write_and_count(lines: DataFrame, day: str, missing: Column, violating: Column, folder: str) -> dict[int | None, tuple[int, int, int]]:
    """Write ``lines`` by day to ``folder``; per day, how many there are, are incomplete, and break a rule.

    The counts come from the tasks that write: one scan, and since only the
    last stage counts, a lost executor makes no line count twice.  They are the
    frequencies of each day with each mix of faults, which a sketch holds
    exactly up to ``MOST_DAYS`` days.
    """
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("bigint")
    kind = F.coalesce(F.col(day).cast("bigint"), F.lit(NO_DAY)) * 4 + flag(missing) * 2 + flag(violating)
    room = 4 * MOST_DAYS
    seen = Observation()
    spread = lines.hint("rebalance", day).withColumn("_kind", kind)
    counted = spread.observe(seen, F.count(F.lit(1)).alias("lines"), F.call_function("approx_top_k", F.col("_kind"), F.lit(room), F.lit(2 * room)).alias("kinds"))
    counted.drop("_kind").write.partitionBy(day).parquet(folder)
    kinds = [(r["item"], r["count"]) for r in seen.get["kinds"]]
    if sum(n for _, n in kinds) != seen.get["lines"] or len(kinds) == room:
        written = lines.sparkSession.read.schema(lines.schema).parquet(folder)
        kinds = [tuple(r) for r in written.alias("t").groupBy(kind.alias("kind")).count().collect()]
    counts: dict[int | None, tuple[int, int, int]] = {}
    for code, n in kinds:
        of_day, faults = divmod(code, 4)
        key = None if of_day == NO_DAY else of_day
        total, bad, broken = counts.get(key, (0, 0, 0))
        counts[key] = total + n, bad + n * (faults >> 1), broken + n * (faults & 1)
    return counts


class DayTable:
    """A catalog table whose partitions are days written elsewhere."""

    def __init__(self, spark: SparkSession, name: str, lines: DataFrame, day: str, folder: str):
        self.spark, self.name, self.day = spark, name, day
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (`{day}`) LOCATION '{folder}/{name}'")

    def _part(self, day: int | None) -> str:
        return f"PARTITION (`{self.day}` = {'null' if day is None else day})"

    def days(self) -> set[int | None]:
        named = (r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect())
        return {None if d in ("null", "__HIVE_DEFAULT_PARTITION__") else int(d) for d in named}

    def point(self, days: list[int | None], folder: str) -> None:
        """Let each of these days be the one written to ``folder``."""
        known = self.days()
        place = lambda d: f"'{folder}/{self.day}={'__HIVE_DEFAULT_PARTITION__' if d is None else d}'"
        for d in known.intersection(days):
            self.spark.sql(f"ALTER TABLE {self.name} {self._part(d)} SET LOCATION {place(d)}")
        new = [d for d in days if d not in known]
        for i in range(0, len(new), STATEMENT_PARTS):
            parts = " ".join(f"{self._part(d)} LOCATION {place(d)}" for d in new[i:i + STATEMENT_PARTS])
            self.spark.sql(f"ALTER TABLE {self.name} ADD {parts}")

    def leave_out(self, days: list[int | None]) -> None:
        """List these days no longer; their files stay."""
        gone = sorted(self.days().intersection(days), key=str)
        for i in range(0, len(gone), STATEMENT_PARTS):
            self.spark.sql(f"ALTER TABLE {self.name} DROP {', '.join(map(self._part, gone[i:i + STATEMENT_PARTS]))}")


def release_days(lines: DataFrame, day: str, missing: Column, violating: Column, folder: str, published: str, held: str,
                 limits: Limits = Limits()) -> DataFrame:
    """Load ``lines``: the days within ``limits`` appear in table ``published``, the others in ``held``.

    ``folder`` must be new and shared by the cluster.  A day that is loaded
    again replaces its earlier load in either table.  Returns ``day, n_lines,
    n_missing, n_violating, released``, a row for each day of the load.
    """
    spark = lines.sparkSession
    counts = write_and_count(lines, day, missing, violating, f"{folder}/lines")
    rows = [(d, *n, limits.passes(*n)) for d, n in counts.items()]
    good, bad = DayTable(spark, published, lines, day, folder), DayTable(spark, held, lines, day, folder)
    for table, other, passed in ((good, bad, True), (bad, good, False)):
        days = [r[0] for r in rows if r[-1] == passed]
        table.point(days, f"{folder}/lines")
        other.leave_out(days)
    kind = lines.schema[day].dataType.simpleString()
    return spark.createDataFrame(rows, f"`{day}` {kind}, n_lines bigint, n_missing bigint, n_violating bigint, released boolean")
