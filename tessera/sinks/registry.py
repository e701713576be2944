"""Get-or-create and append-only writes to the registries, and the history merge.

Each operation is split in two: a pure DataFrame function computing what
would be written (easy to test, lazy, idempotent) and a thin wrapper that
writes it to a :class:`~tessera.sinks.store.Warehouse`.
Running any of them twice writes nothing the second time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.outcomes import status_rank
from tessera.functions.times import ntz_lit
from tessera.operators.generate import RULE_CODE, RULE_METRIC_PREFIX, rule_cases
from tessera.sinks.store import Warehouse, history_day

RULE_METRIC_NAME_PREFIX = "Validation Métier - "
KEY = ["case_id", "executed_at"]
HISTORY_COLUMNS = ["case_id", "executed_at", "value", "status"]


# --------------------------------------------------------------------------
# Model versions
# --------------------------------------------------------------------------

def resolve_versions(spark: SparkSession, existing: DataFrame, wanted, now) -> DataFrame:
    """Version id of each wanted (project, version, target_schema) triple.

    A stored row matches on exactly equal project and version and on a schema
    where NULL equals ''.  The newest match wins (latest created_at, NULL
    last, then greatest id) and ``created`` is false.  Unmatched triples get
    ids after the greatest stored id, in wanted order, with ``created`` true.
    """
    w = spark.createDataFrame([(i, p, v, s) for i, (p, v, s) in enumerate(wanted)],
                              "ord int, project string, version string, target_schema string")
    ex = existing.select(F.col("project").alias("_p"), F.col("version").alias("_v"),
                         F.coalesce(F.col("target_schema"), F.lit("")).alias("_s"),
                         F.col("version_id").alias("_id"), F.col("created_at").alias("_at"))
    cond = ((w["project"] == ex["_p"]) & (w["version"] == ex["_v"])
            & (F.coalesce(w["target_schema"], F.lit("")) == ex["_s"]))
    newest = F.struct(F.col("_at").isNotNull().alias("a0"), F.col("_at").alias("a"), F.col("_id").alias("i"))
    matched = (w.join(ex, cond, "left")
               .groupBy("ord", "project", "version", "target_schema")
               .agg(F.max_by("_id", newest).alias("match_id")))
    top = existing.agg(F.coalesce(F.max("version_id"), F.lit(0)).alias("_max"))
    # The wanted list is small (given by the caller), so numbering the missing
    # triples in one ordered window is cheap.
    missing_rank = F.row_number().over(Window.partitionBy(F.col("match_id").isNull()).orderBy("ord"))
    ranked = (matched.withColumn("_rank", missing_rank).withColumn("_one", F.lit(1))
              .join(F.broadcast(top.withColumn("_one", F.lit(1))), "_one"))
    return ranked.select(
        "ord", "project", "version", "target_schema",
        F.coalesce(F.col("match_id"), F.col("_max") + F.col("_rank")).cast("bigint").alias("version_id"),
        F.col("match_id").isNull().alias("created")).orderBy("ord")


def register_versions(wh: Warehouse, wanted, now, repo_url: str | None = None, repo_tag: str | None = None) -> DataFrame:
    """Get or create version ids; missing triples are appended to ``model_versions``.

    New rows carry the address and tag of the repository that holds the model.
    """
    existing = wh.read("model_versions")
    resolved = _materialize(wh, resolve_versions(wh.spark, existing, wanted, now), "resolved_versions")
    new_rows = resolved.where("created").select(
        "version_id", "project", "version", F.lit(repo_url).cast("string").alias("repo_url"),
        F.lit(repo_tag).cast("string").alias("repo_tag"), "target_schema",
        ntz_lit(now).alias("created_at"))
    wh.append("model_versions", new_rows)
    return resolved.drop("ord")


def _materialize(wh: Warehouse, df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result once and read it back (cuts lineage, pins values)."""
    path = f"{wh.root}/_work/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return wh.spark.read.schema(df.schema).parquet(path)


# --------------------------------------------------------------------------
# Rule metrics
# --------------------------------------------------------------------------

def new_rule_metrics(metrics: DataFrame, rules: DataFrame, model_columns: DataFrame, now) -> DataFrame:
    """Metric rows to create: one per rule with a matched target and no metric yet.

    The metric is ``MET_VAL_<RULE ID>`` with code ``VAL_METIER``; an empty
    formula becomes NULL.  Existing metrics are never updated.
    """
    matched = rule_cases(rules, model_columns).select("rule_id").distinct()
    r = rules.join(matched, "rule_id", "left_semi")
    rows = r.select(
        F.concat(F.lit(RULE_METRIC_PREFIX), F.upper("rule_id")).alias("metric_id"),
        F.concat(F.lit(RULE_METRIC_NAME_PREFIX), F.col("name")).alias("name"),
        F.lit(RULE_CODE).alias("code"),
        F.col("description"),
        F.nullif(F.col("formula"), F.lit("")).alias("formula"),
        ntz_lit(now).alias("updated_at"))
    return rows.join(metrics.select("metric_id"), "metric_id", "left_anti")


def register_rule_metrics(wh: Warehouse, rules: DataFrame, model_columns: DataFrame, now) -> DataFrame:
    """Append the missing rule metrics to ``metrics`` and return the appended rows."""
    rows = new_rule_metrics(wh.read("metrics"), rules, model_columns, now)
    return wh.append("metrics", rows)


# --------------------------------------------------------------------------
# Test cases
# --------------------------------------------------------------------------

def new_cases(existing: DataFrame, incoming: DataFrame, order=None) -> DataFrame:
    """Incoming cases whose id is not stored, first per id in incoming order.

    A stored id keeps its stored row even when the incoming bounds or rule
    text differ (the id does not cover them).
    """
    order = order or [F.col("_seq")]
    inc = incoming.withColumn("_seq", F.monotonically_increasing_id())
    first = (inc.withColumn("_rn", F.row_number().over(Window.partitionBy("case_id").orderBy(*order)))
             .where(F.col("_rn") == 1).drop("_rn", "_seq"))
    return first.join(existing.select("case_id").distinct(), "case_id", "left_anti")


def insert_new_cases(wh: Warehouse, incoming: DataFrame) -> DataFrame:
    """Append new cases to ``test_cases`` (single writer assumed) and return them."""
    return wh.append("test_cases", new_cases(wh.read("test_cases"), incoming))


# --------------------------------------------------------------------------
# Result history
# --------------------------------------------------------------------------

def prefer_incoming(incoming: DataFrame) -> DataFrame:
    """One incoming row per (case_id, executed_at): best status, then earliest position."""
    order = [c for c in ("pos", "report_id") if c in incoming.columns]
    key = F.struct(status_rank("status").alias("r"), *[F.col(c) for c in order])
    return (incoming.groupBy(*KEY)
            .agg(F.min_by(F.struct("value", "status"), key).alias("_b"))
            .select(*KEY, "_b.value", "_b.status"))


def merge_history(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """History after a MERGE on (case_id, executed_at).

    Stored rows with an incoming key are replaced (value and status, even by
    NULL), other stored rows stay with exact duplicates collapsed, and new
    keys are inserted.  ``incoming`` must hold one row per key.
    """
    kept = history.select(*HISTORY_COLUMNS).dropDuplicates().join(incoming.select(*KEY), KEY, "left_anti")
    return kept.unionByName(incoming.select(*HISTORY_COLUMNS))


def merge_summary(history: DataFrame, incoming: DataFrame, merged: DataFrame) -> DataFrame:
    """n_incoming, n_updated, n_inserted and n_history_after of a merge."""
    present = history.select(*KEY).distinct().withColumn("_hit", F.lit(True))
    inc = incoming.select(*KEY).join(present, KEY, "left")
    counts = inc.agg(F.count(F.lit(1)).alias("n_incoming"), F.count_if(F.col("_hit")).alias("n_updated"))
    after = merged.select(*HISTORY_COLUMNS).distinct().agg(F.count(F.lit(1)).alias("n_history_after"))
    return (counts.withColumn("_one", F.lit(1)).join(after.withColumn("_one", F.lit(1)), "_one")
            .select(F.col("n_incoming").cast("bigint"), F.col("n_updated").cast("bigint"),
                    (F.col("n_incoming") - F.col("n_updated")).cast("bigint").alias("n_inserted"),
                    F.col("n_history_after").cast("bigint")))


def upsert_results(wh: Warehouse, incoming: DataFrame, tag: str | None = None) -> DataFrame:
    """Merge ``incoming`` (one row per key) into the history; returns the whole history.

    Only the days that ``incoming`` touches are read and written anew.
    """
    incoming = _materialize(wh, incoming.select(*HISTORY_COLUMNS), "incoming")
    days = [r[0] for r in incoming.select(history_day()).distinct().collect()]
    wh.commit_history(merge_history(wh.history(days), incoming), tag)
    return wh.history()


__all__ = ["resolve_versions", "new_rule_metrics", "new_cases",
           "prefer_incoming", "merge_history", "merge_summary",
           "Warehouse"]
