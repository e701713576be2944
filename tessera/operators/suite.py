"""Evaluating a table of selected cases against the audited tables.

Cases are triaged first (fatal cases abort the run, skipped ones are reported
``NOT_EVALUATED`` with their reason).  The runnable ones are grouped by
audited table: every completeness and business-rule case of a table is
measured in **one** aggregation (one scan), each uniqueness case takes one
keyed aggregation, both directions of a reference share one, and all
documentation cases share one join with the catalog, straight from the
selection.  The table measures are
computed as one Spark job; if it fails at run time, each group and then each
case is retried alone, so one bad case never stops the others.  Only the
definitions of table-measured cases and their measures (one number each)
pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.kinds import BUSINESS_RULE, COMPLETENESS, DOCUMENTATION, INTEGRITY, UNIQUENESS
from tessera.functions.names import norm
from tessera.functions.outcomes import ERROR, NOT_EVALUATED, verdict
from tessera.functions.times import ntz_lit
from tessera.operators import checks
from tessera.operators.selection import triage_cases
from tessera.session import ensure_rdd_checkpoint_dir
from tessera.sources.tables import TableSet, resolve_name

NOT_EVALUABLE = "not evaluable"
REVERSE = "reverse"
MEASURE_SCHEMA = "case_id string, value double, evaluable boolean"


class FatalCases(RuntimeError):
    """Raised when selected cases cannot be run safely (NULL bounds, bad identifiers)."""


@dataclass
class _Part:
    """A lazily built group of measures: ``case_id, value`` rows for ``case_ids``."""

    case_ids: list[str]
    frame: DataFrame | None
    singles: Callable[[], list["_Part"]] | None = None


def _measure_rows(df: DataFrame, pairs) -> DataFrame:
    """Turn one wide row of ``(case_id, value column)`` pairs into long rows."""
    arr = F.array(*[F.struct(F.lit(cid).alias("case_id"), v.cast("double").alias("value")) for cid, v in pairs])
    return df.select(F.inline(arr))


def _table_parts(df: DataFrame, cases: list) -> tuple[list[_Part], list[str]]:
    """Measures of one audited table's own cases, and the ids that cannot be evaluated."""
    columns = {c.upper(): c for c in df.columns}
    bad: list[str] = []
    fused_items = []  # (case_id, aggregate column, kind)
    rules = []  # (case_id, predicate)
    parts: list[_Part] = []
    for c in cases:
        cols = [x.strip().upper() for x in (c["column_names"] or "").split(",")]
        if any(x not in columns for x in cols):
            bad.append(c["case_id"])
            continue
        phys = [columns[x] for x in cols]
        kind = c["kind"]
        if kind == COMPLETENESS:
            fused_items.append((c["case_id"], F.count_if(F.col(f"`{phys[0]}`").isNull()), kind))
        elif kind == BUSINESS_RULE:
            rules.append((c["case_id"], checks.RulePredicate(c["case_id"], phys[0], c["t_rule_sql"])))
        elif kind == UNIQUENESS:
            u = checks.uniqueness(df, phys)
            parts.append(_Part([c["case_id"]], _measure_rows(u, [(c["case_id"], F.col("duplicate_percent"))])))
    for (cid, _), expr in zip(rules, checks.analyse_predicates(df, [p for _, p in rules])):
        if expr is None:
            bad.append(cid)
        else:
            fused_items.append((cid, F.count_if(expr), BUSINESS_RULE))
    if fused_items:
        aggs = [F.count(F.lit(1)).alias("_total")] + [a.alias(f"m{i}") for i, (_, a, _) in enumerate(fused_items)]
        wide = df.alias("t").agg(*aggs)
        total = F.col("_total")
        pairs = []
        for i, (cid, _, kind) in enumerate(fused_items):
            m = F.col(f"m{i}")
            value = (F.when(total == 0, F.lit(0.0)).otherwise(m * 100.0 / total)
                     if kind == COMPLETENESS else m)
            pairs.append((cid, value))

        def singles() -> list[_Part]:
            """The same measures one by one, planned only when the shared scan has failed."""
            out = []
            for cid, agg, kind in fused_items:
                one = df.alias("t").agg(F.count(F.lit(1)).alias("_total"), agg.alias("m"))
                v = (F.when(F.col("_total") == 0, F.lit(0.0)).otherwise(F.col("m") * 100.0 / F.col("_total"))
                     if kind == COMPLETENESS else F.col("m"))
                out.append(_Part([cid], _measure_rows(one, [(cid, v)])))
            return out

        parts.append(_Part([cid for cid, _, _ in fused_items], _measure_rows(wide, pairs), singles))
    return parts, bad


def _physical(tables: TableSet, table: str | None, columns: str | None) -> tuple | None:
    """Where a table and columns named by a case really are: (schema, table) and column names, or None."""
    df = tables.scan_table(table or "")
    if df is None:
        return None
    known = {c.upper(): c for c in df.columns}
    wanted = [c.strip().upper() for c in (columns or "").split(",")]
    return (resolve_name(table, tables.home_schema), tuple(known[c] for c in wanted)) if all(c in known for c in wanted) else None


def reference_counts(cases: list, tables: TableSet) -> tuple[list[tuple[list, DataFrame]], list]:
    """Counts of every reference that integrity cases name, and the cases that cannot be measured.

    Cases of one reference, forward or reverse, share a pair of their list and
    the row of :func:`tessera.operators.checks.integrity_counts`.
    """
    shared, bad = {}, []
    for c in cases:
        ends = [_physical(tables, c["table_name"], c["column_names"]), _physical(tables, c["t_ref_table"], c["t_ref_columns"])]
        if None in ends or len(ends[0][1]) != len(ends[1][1]):
            bad.append(c)
        else:
            shared.setdefault(tuple(ends[::-1] if c["direction"] == REVERSE else ends), []).append(c)
    return [(same, checks.integrity_counts(tables.get(*child), list(columns), tables.get(*parent), list(ref_columns)))
            for ((child, columns), (parent, ref_columns)), same in shared.items()], bad


def _reference_parts(cases: list, tables: TableSet) -> tuple[list[_Part], list[str]]:
    """Measures of all integrity cases, and the ids that cannot be evaluated."""
    counted, bad = reference_counts(cases, tables)
    value = lambda c: F.col("unreferenced_parents" if c["direction"] == REVERSE else "orphan_rows")
    return [_Part([c["case_id"] for c in same], _measure_rows(counts, [(c["case_id"], value(c)) for c in same]))
            for same, counts in counted], [c["case_id"] for c in bad]


def _documentation_measures(triaged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Documentation ratio of every runnable documentation case, as a distributed join.

    Documentation cases are one per declared column, so they are measured
    from the selection directly (no case definition reaches the driver).
    """
    table = norm("table_name")
    docs = triaged.where((F.col("disposition") == "runnable") & (F.col("kind") == DOCUMENTATION)).select(
        "case_id",
        F.regexp_extract(table, r"^(?:[^.]*\.)?([^.]*)\.[^.]*$", 1).alias("schema_name"),
        F.substring_index(table, ".", -1).alias("table_name"),
        norm("column_names").alias("column_name"),
        F.col("high").cast("double").alias("high"))
    ratio = checks.documentation_ratio(docs, catalog)
    return ratio.select("case_id", F.col("ratio").alias("value"), F.lit(True).alias("evaluable"))


def _evaluate(parts: list[_Part], spark) -> list[tuple]:
    """Run all measure parts as one job; on failure retry groups, then single cases."""
    frames = [p.frame for p in parts if p.frame is not None]
    rows: list[tuple] = []
    for p in parts:
        if p.frame is None:
            rows += [(cid, None, False) for cid in p.case_ids]
    if not frames:
        return rows
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    try:
        return rows + [(r["case_id"], r["value"], True) for r in union.collect()]
    except checks.EXPRESSION_ERRORS:
        pass
    for p in parts:
        if p.frame is None:
            continue
        try:
            rows += [(r["case_id"], r["value"], True) for r in p.frame.collect()]
        except checks.EXPRESSION_ERRORS:
            if p.singles:
                rows += _evaluate(p.singles(), spark)
            else:
                rows += [(cid, None, False) for cid in p.case_ids]
    return rows


def run_suite(selected: DataFrame, tables: TableSet, catalog: DataFrame, executed_at,
              on_fatal: str = "abort", describe: tuple[str, ...] = ()) -> DataFrame:
    """Measure and judge every selected case; one result row per case.

    Columns: case_id, kind, value, low, high, status, reason, executed_at, and
    those of the selection that ``describe`` names.
    With ``on_fatal="abort"`` (the default) any fatal case raises
    :class:`FatalCases` before anything is measured; with ``"report"`` fatal
    cases are reported as ERROR with their reason and the others still run.
    """
    spark = selected.sparkSession
    # The selection is read three times below (fatal check, definitions,
    # final join): compute it once and cut its lineage.
    ensure_rdd_checkpoint_dir(spark)
    triaged = triage_cases(selected).withColumn("row_key", F.monotonically_increasing_id().cast("string")).checkpoint(eager=True)
    if on_fatal == "abort":
        fatal = triaged.where(F.col("disposition") == "fatal").select("case_id", "reason")
        n_fatal = fatal.count()
        if n_fatal:
            raise FatalCases(f"{n_fatal} fatal cases in the selection, such as "
                             + ", ".join(f"{r[0]} ({r[1]})" for r in fatal.limit(5).collect()))
    # Registered ids may repeat, so each selected row is measured under a key of its own.
    triaged = triaged.withColumnRenamed("case_id", "registered_id").withColumnRenamed("row_key", "case_id")
    # Definitions of the cases measured on audited tables are needed to build
    # their expressions; documentation cases are measured by a join instead.
    # Registries from before these columns hold forward cases of single columns.
    stored = lambda name: F.col(name) if name in triaged.columns else F.lit(None).cast("string")
    defs = (triaged.where((F.col("disposition") == "runnable") & (F.col("kind") != DOCUMENTATION))
            .select("case_id", "kind", "table_name", "column_names", "t_ref_table", "t_rule_sql",
                    F.coalesce(stored("ref_columns"), "t_ref_column").alias("t_ref_columns"),
                    stored("direction").alias("direction")).collect())
    by_table: dict[str, list] = {}
    for c in defs:
        if c["kind"] != INTEGRITY:
            by_table.setdefault((c["table_name"] or "").strip().upper(), []).append(c)
    parts, bad = _reference_parts([c for c in defs if c["kind"] == INTEGRITY], tables)
    measures: list[tuple] = [(cid, None, False) for cid in bad]
    for name, cases in by_table.items():
        df = tables.scan_table(name)
        if df is None:
            measures += [(c["case_id"], None, False) for c in cases]
            continue
        table_parts, bad = _table_parts(df, cases)
        parts += table_parts
        measures += [(cid, None, False) for cid in bad]
    measures += _evaluate(parts, spark)
    measured = spark.createDataFrame(measures, MEASURE_SCHEMA).unionByName(
        _documentation_measures(triaged, catalog))
    joined = triaged.select("case_id", "registered_id", "kind", "low", "high", "disposition", "reason", *describe).join(
        measured, "case_id", "left")
    runnable = F.col("disposition") == "runnable"
    ok = runnable & F.coalesce(F.col("evaluable"), F.lit(False))
    value = F.when(ok, F.col("value"))
    status = (F.when(F.col("disposition") == "fatal", F.lit(ERROR))
              .when(~runnable, F.lit(NOT_EVALUATED))
              .when(~ok, F.lit(ERROR))
              .otherwise(verdict(F.col("value"), F.col("low"), F.col("high"))))
    reason = F.when(~runnable, F.col("reason")).when(~ok, F.lit(NOT_EVALUABLE))
    return joined.select(F.col("registered_id").alias("case_id"), "kind", value.alias("value"), "low", "high", status.alias("status"),
                         reason.alias("reason"), ntz_lit(executed_at).alias("executed_at"), *describe)
