"""Moving cases from before versioning to a model version, with their results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.kinds import BUSINESS_RULE, INTEGRITY, OTHER, classify_kind
from tessera.operators.generate import RULE_METRIC_PREFIX, case_identity
from tessera.operators.history import dedupe_history
from tessera.operators.selection import decode_descriptions
from tessera.sinks import registry
from tessera.sinks.store import Warehouse, history_day


def identified_legacy_cases(cases: DataFrame, metrics: DataFrame, version_id: int) -> DataFrame:
    """Cases without a version, completed from metric and description, with ``new_case_id`` and ``new_name``.

    Both are NULL where the case can't be used: its kind is unknown, or an
    integrity or rule case has no target or predicate.  ``cases`` must have a
    distinct ``row_key`` (string) for each row.
    """
    kinds = metrics.select("metric_id", classify_kind("name", "code").alias("metric_kind"))
    rule = F.when(F.startswith("metric_id", F.lit(RULE_METRIC_PREFIX)), F.lit(BUSINESS_RULE))
    full = decode_descriptions(cases.where(F.col("version_id").isNull())).join(kinds, "metric_id", "left").withColumns({
        "kind": F.coalesce("kind", rule, "metric_kind"), "version_id": F.lit(version_id).cast("bigint"),
        **{c: F.coalesce(c, f"decoded_{c}") for c in ("ref_table", "ref_column", "rule_sql")}}).select(*cases.columns)
    lacking = (((F.col("kind") == INTEGRITY) & F.col("ref_table").isNull())
               | ((F.col("kind") == BUSINESS_RULE) & F.col("rule_sql").isNull()))
    usable = full.where((F.col("kind") != OTHER) & ~lacking)
    ids = case_identity(usable.withColumn("case_id", F.col("row_key")), metrics).select(
        F.col("case_id").alias("row_key"), F.col("expected_id").alias("new_case_id"), F.col("expected_name").alias("new_name"))
    return full.join(ids, "row_key", "left")


def migrate_legacy_cases(wh: Warehouse, version_id: int) -> DataFrame:
    """Append the usable legacy cases to ``version_id`` and file their results under the new ids.

    Returns ``case_id, new_case_id, kind, state, n_results``, where ``state``
    is ``migrated``, ``merged`` (the registry had the new id) or ``unusable``
    (left as it is).  Legacy rows stay in the registry; a second run appends
    and moves nothing.
    """
    stored = registry._materialize(wh, wh.read("test_cases").withColumn("row_key", F.monotonically_increasing_id().cast("string")), "cases")
    legacy = registry._materialize(wh, identified_legacy_cases(stored, wh.read("metrics"), version_id), "legacy")
    known = stored.select(F.col("case_id").alias("new_case_id")).distinct().withColumn("known", F.lit(True))
    moves = legacy.select("case_id", "new_case_id", "kind").distinct()
    counts = wh.history().select(*registry.HISTORY_COLUMNS).distinct().groupBy("case_id").agg(F.count("*").alias("n_results"))
    state = F.when(F.col("new_case_id").isNull(), "unusable").when(F.col("known"), "merged").otherwise("migrated")
    report = registry._materialize(wh, moves.join(known, "new_case_id", "left").join(counts, "case_id", "left").select(
        "case_id", "new_case_id", "kind", state.alias("state"), F.coalesce("n_results", F.lit(0)).cast("bigint").alias("n_results")), "migration")

    registry.insert_new_cases(wh, legacy.where(F.col("new_case_id").isNotNull())
                              .withColumns({"case_id": F.col("new_case_id"), "name": F.col("new_name")}).drop("new_case_id", "new_name", "row_key"))
    ids = moves.where(F.col("new_case_id") != F.col("case_id")).select("case_id", "new_case_id").distinct()
    days = [d for d, in wh.history().join(ids.select("case_id"), "case_id", "left_semi").select(history_day()).distinct().collect()]
    if days:
        # Results move within their day, so only those days are written anew.
        before = wh.history(days)
        moved = before.join(ids, "case_id").select(F.col("new_case_id").alias("case_id"), "executed_at", "value", "status")
        rest = before.join(ids.select("case_id"), "case_id", "left_anti")
        targets = ids.select(F.col("new_case_id").alias("case_id")).distinct()
        merged = dedupe_history(moved.unionByName(rest.join(targets, "case_id", "left_semi").select(*moved.columns)))
        wh.commit_history(merged.select(*moved.columns).unionByName(rest.join(targets, "case_id", "left_anti").select(*moved.columns)))
    return report
