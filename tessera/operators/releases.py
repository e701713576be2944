"""What a new model version changes in the cases that are run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.identity import sorted_columns
from tessera.functions.kinds import BUSINESS_RULE, INTEGRITY, classify_kind
from tessera.functions.names import norm
from tessera.operators.generate import RULE_METRIC_PREFIX

LOGICAL_CASE = ["kind", "table_name", "column_names", "target"]


def logical_cases(cases: DataFrame, metrics: DataFrame) -> DataFrame:
    """``cases`` with names and target in one form, so that cases of different versions can be compared.

    ``kind`` is the stored one, else that of the metric (NULL if unknown).
    ``target`` is the other table and column of an integrity case, or the id
    of a business rule.
    """
    known = metrics.select("metric_id", classify_kind("name", "code").alias("metric_kind")).dropDuplicates(["metric_id"])
    kind = F.coalesce(norm("kind"), "metric_kind")
    other = F.concat_ws(".", *(F.coalesce(norm(c), F.lit("UNKNOWN")) for c in ("ref_table", "ref_column")))
    target = (F.when(kind == INTEGRITY, other)
              .when(kind == BUSINESS_RULE, F.regexp_replace("metric_id", f"^{RULE_METRIC_PREFIX}", "")))
    return cases.join(known, "metric_id", "left").select(
        kind.alias("kind"), norm("table_name").alias("table_name"), sorted_columns("column_names").alias("column_names"),
        target.alias("target"), "case_id", "low", "high", "weight", "frequency", "rule_sql")


def compare_cases(old: DataFrame, new: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per logical case of either side: ``kind, table_name, column_names, target, state`` and the new settings.

    ``state`` is ``added``, ``retired``, ``same`` (an old row has the new
    bounds and rule text) or ``changed``.  Of new rows that are logically the
    same, the one with the smallest id counts.
    """
    setting = F.struct("low", "high", "rule_sql")
    before = logical_cases(old, metrics).groupBy(*LOGICAL_CASE).agg(F.collect_set(setting).alias("settings"))
    after = logical_cases(new, metrics).groupBy(*LOGICAL_CASE).agg(
        F.min_by(F.struct("low", "high", "weight", "frequency", "rule_sql"), "case_id").alias("now"))
    same_case = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in LOGICAL_CASE]
    both = before.alias("o").join(after.alias("n"), same_case, "full")
    kept = F.exists("settings", lambda s: s.eqNullSafe(F.struct("now.low", "now.high", "now.rule_sql")))
    state = (F.when(F.col("settings").isNull(), "added").when(F.col("now").isNull(), "retired")
             .when(kept, "same").otherwise("changed"))
    side = lambda c: F.when(F.col("now").isNull(), F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c)
    return both.select(*map(side, LOGICAL_CASE), state.alias("state"), "now.low", "now.high", "now.weight", "now.frequency")
