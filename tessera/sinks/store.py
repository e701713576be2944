"""Where registries and the result history live.

A :class:`Warehouse` has a writable root folder on shared storage and,
optionally, read-only base snapshots of each table (for instance the tables
delivered by an earlier system).

- Registries (``metrics``, ``model_versions``, ``test_cases``) are append-only:
  each append is one Spark write into its own batch folder under
  ``<root>/<table>/``, and reading a registry unions the base snapshot with
  every committed batch.  A failed write leaves only Spark's hidden
  ``_temporary`` folder, which readers skip.
- The result history is versioned by UTC day: a merge writes a new version of
  the days that it touches to a fresh folder, then appends one row for each to
  ``<root>/result_history_log``.  Readers take each day's newest logged
  version, and days without one from the base snapshot, so a crash before the
  log append leaves the previous versions current, other days keep their files,
  and no job ever overwrites a path its own plan still reads.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY = "result_history"
LOG_SCHEMA = "day date, version_path string, committed_at timestamp_ntz, n_rows bigint, tag string"
HISTORY_SCHEMA = "case_id string, executed_at timestamp_ntz, value double, status string"

# Schemas of the registries, used when a warehouse starts empty.
REGISTRY_SCHEMAS = {
    "metrics": "metric_id string, name string, code string, description string, formula string, "
               "updated_at timestamp_ntz",
    "model_versions": "version_id bigint, project string, version string, repo_url string, repo_tag string, "
                      "target_schema string, created_at timestamp_ntz",
    "test_cases": "case_id string, name string, source_id int, table_name string, column_names string, "
                  "metric_id string, origin string, description string, weight double, frequency string, "
                  "low double, high double, created_on date, updated_on date, valid_from date, valid_until date, "
                  "version_id bigint, kind string, ref_table string, ref_column string, rule_sql string, "
                  "ref_columns string, direction string",
}


# Conditions under which a table simply hasn't been written yet.
NOT_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def history_day() -> F.Column:
    """The UTC day that a result is stored under; results without a time share the first day of all."""
    return F.coalesce(F.to_date("executed_at"), F.lit("0001-01-01").cast("date"))


class Warehouse:
    """Registry tables and the result history below one shared root folder."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})

    @classmethod
    def over(cls, spark: SparkSession, root: str, base_dir: str, tables=("metrics", "model_versions",
                                                                        "test_cases", HISTORY)) -> "Warehouse":
        """A warehouse whose base snapshots are ``<base_dir>/<table>.parquet``."""
        return cls(spark, root, {t: f"{base_dir.rstrip('/')}/{t}.parquet" for t in tables})

    # ---------------------------------------------------------------- paths

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str, schema=None) -> DataFrame | None:
        try:
            reader = self.spark.read.option("recursiveFileLookup", "true")
            if schema is not None:
                reader = reader.schema(schema)
            df = reader.parquet(path)
            df.schema
            return df
        except AnalysisException as exc:
            if exc.getCondition() not in NOT_WRITTEN:
                raise
            return None

    # ---------------------------------------------------------------- registries

    def base_table(self, name: str) -> DataFrame | None:
        """The base snapshot, with NULL in registry columns that it lacks."""
        path = self.base.get(name)
        if path is None:
            return None
        base = self.spark.read.parquet(path)
        missing = [c.split() for c in REGISTRY_SCHEMAS.get(name, "").split(", ") if c and c.split()[0] not in base.columns]
        return base.withColumns({c: F.lit(None).cast(kind) for c, kind in missing})

    def read(self, name: str) -> DataFrame:
        """The registry table: base snapshot plus every committed append."""
        base = self.base_table(name)
        schema = base.schema if base is not None else REGISTRY_SCHEMAS.get(name)
        appended = self._exists(self._table_dir(name), schema)
        if base is None and appended is None:
            if name in REGISTRY_SCHEMAS:
                return self.spark.createDataFrame([], REGISTRY_SCHEMAS[name])
            raise FileNotFoundError(f"no table {name!r} in {self.root}")
        if base is None:
            return appended
        if appended is None:
            return base
        return base.unionByName(appended.select(*base.columns))

    def find(self, name: str) -> DataFrame | None:
        """A table that only holds appended rows, or None before the first."""
        return self._exists(self._table_dir(name))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` as one committed batch and return exactly that batch.

        The returned DataFrame reads the written files, so it does not change
        when the registry grows afterwards.
        """
        base = self.base_table(name)
        target = base.schema if base is not None else None
        if target is None and name in REGISTRY_SCHEMAS:
            target = self.spark.createDataFrame([], REGISTRY_SCHEMAS[name]).schema
        if target is not None:
            rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in target.fields])
        path = f"{self._table_dir(name)}/batch-{_dt.datetime.now(_dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    # ---------------------------------------------------------------- history

    def _log(self) -> DataFrame | None:
        return self._exists(f"{self.root}/{HISTORY}_log", LOG_SCHEMA)

    def history_versions(self) -> dict[_dt.date, str]:
        """The folder of each rewritten day's newest version: one short row a day."""
        log = self._log()
        if log is None:
            return {}
        newest = log.where(F.col("day").isNotNull()).groupBy("day").agg(
            F.max_by("version_path", F.struct("committed_at", "version_path")).alias("path"))
        return {r["day"]: f"{r['path']}/day={r['day']}" for r in newest.collect()}

    def history(self, days: list[_dt.date] | None = None) -> DataFrame:
        """The current result history, or only some days of it."""
        versions, base = self.history_versions(), self.base_table(HISTORY)
        paths = [path for day, path in versions.items() if days is None or day in days]
        written = self.spark.read.schema(HISTORY_SCHEMA).parquet(*paths) if paths else None
        if base is not None:
            if versions:
                base = base.where(~history_day().isin(*versions))
            if days is not None:
                base = base.where(history_day().isin(*days) if days else F.lit(False))
            if versions or days is not None:
                base = base.select(*[f.split()[0] for f in HISTORY_SCHEMA.split(", ")]).dropDuplicates()
        if base is None:
            return written if written is not None else self.spark.createDataFrame([], HISTORY_SCHEMA)
        return base if written is None else written.unionByName(base)

    def is_committed(self, tag: str) -> bool:
        """Whether a history commit carries this tag (e.g. a stream batch id)."""
        log = self._log()
        return log is not None and not log.where(F.col("tag") == tag).isEmpty()

    def commit_history(self, rows: DataFrame, tag: str | None = None) -> None:
        """Make ``rows`` the new version of every day they fall on, and log it (with an optional tag)."""
        version = f"{self.root}/{HISTORY}/v-{_dt.datetime.now(_dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        rows.withColumn("day", history_day()).hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(version)
        counts = self.spark.read.schema(f"{HISTORY_SCHEMA}, day date").parquet(version).groupBy("day").count().collect()
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        # A commit without rows is logged too, for its tag.
        entries = [(r["day"], version, now, r["count"], tag) for r in counts] or [(None, version, now, 0, tag)]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/{HISTORY}_log")
