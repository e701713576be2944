"""Splitting an audited table into accepted and rejected rows, each rejected row with its reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import checks


def rejection_reasons(df: DataFrame, parent: DataFrame, key: str, parent_key: str,
                      predicates: list[checks.RulePredicate], orphan_reason: str) -> tuple[DataFrame, DataFrame]:
    """``df`` with ``reasons`` (an array, empty for accepted rows), and the predicates' evaluability.

    Reasons come in this order: 'duplicate' for all but one of the rows that
    are equal in every column, ``orphan_reason`` for a key without a parent,
    then the sorted ``rule_key`` of every predicate group that is true.
    Predicates that fail on the table reject nothing.  Equal rows are counted
    before they are shuffled, so many copies cost no more than one.
    """
    tried = checks.rule_violations(df, [checks.RulePredicate(str(i), p.column, p.rule_sql) for i, p in enumerate(predicates)])
    usable = {int(r["rule_key"]) for r in tried.where("evaluable").collect()}
    by_rule: dict[str, list[str]] = {}
    for i in sorted(usable):
        by_rule.setdefault(predicates[i].rule_key, []).append(predicates[i].expression())
    broken = F.array(*[F.when(F.greatest(F.lit(False), *[F.coalesce(F.expr(sql), F.lit(False)) for sql in exprs]), F.lit(rule))
                       for rule, exprs in sorted(by_rule.items())]).cast("array<string>")
    columns = [F.col(f"`{c}`") for c in df.columns]
    ruled = df.alias("t").select("t.*", broken.alias("_rules"))
    counted = ruled.groupBy(*columns, "_rules").agg(F.count(F.lit(1)).alias("_copies"))
    known = parent.select(F.col(parent_key).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    joined = counted.join(known, F.col(f"`{key}`") == F.col("_parent"), "left")
    orphan = F.when(F.col(f"`{key}`").isNotNull() & F.col("_parent").isNull(), F.lit(orphan_reason))
    rows = joined.select(*columns, "_rules", orphan.alias("_orphan"), F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    reasons = F.array_compact(F.concat(F.array(F.when(F.col("_copy") > 1, F.lit("duplicate")), F.col("_orphan")), F.col("_rules")))
    report = df.sparkSession.createDataFrame([(p.rule_key, p.column, p.rule_sql, i in usable) for i, p in enumerate(predicates)],
                                             "rule_id string, column_name string, rule_sql string, evaluable boolean")
    return rows.select(*columns, reasons.alias("reasons")), report
