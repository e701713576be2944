"""Deriving test cases from the declared model, the rules and the metric registry.

The declared model arrives as tables (``model_columns``, ``model_refs``) and
rules as a table with an array of targets.  Every derivation is a set-based
job: names are normalised (trimmed, upper-cased) so repeated or re-cased
declarations give one case, and the metric of each structural kind comes
from :func:`metric_per_kind` (at most four rows, joined on the kind).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import identity as ident
from tessera.functions.kinds import (BUSINESS_RULE, COMPLETENESS, DOCUMENTATION, INTEGRITY,
                                     STRUCTURAL_KINDS, UNIQUENESS, classify_kind, kind_code)
from tessera.functions.names import norm, norm_list, norm_or_empty

GENERATED_ORIGIN = "AUTO_GENERER"
RULE_METRIC_PREFIX = "MET_VAL_"
RULE_CODE = "VAL_METIER"
REFERENCE_SCHEMA_PREFIX = "SCH_REF_"

# Defaults given to every generated case unless a rule target sets bounds.
DEFAULTS = {
    "weight": 1.0,
    "frequency": "J",
    "low": 0.0,
    "high": 0.0,
    "valid_from": _dt.date(1900, 1, 1),
    "valid_until": _dt.date(2099, 12, 31),
}

KIND_ORDER = {COMPLETENESS: 0, UNIQUENESS: 1, INTEGRITY: 2, DOCUMENTATION: 3, BUSINESS_RULE: 4}


def qualify(schema, table) -> Column:
    """``SCHEMA.TABLE``; a table that already has a dot, or an empty schema, stays as is."""
    s = F.col(schema) if isinstance(schema, str) else schema
    t = F.col(table) if isinstance(table, str) else table
    return (F.when(F.instr(t, ".") > 0, t)
            .when(s.isNull() | (s == ""), t)
            .otherwise(F.concat_ws(".", s, t)))


# --------------------------------------------------------------------------
# Scope and metrics
# --------------------------------------------------------------------------

def scope_model(model_columns: DataFrame, scope) -> DataFrame:
    """Declared tables and whether they fall in the scope of a generation run.

    The scope name of a schema drops one leading ``SCH_REF_``.  A table is in
    scope when its scope name is in ``scope`` or its name starts with a scope
    member followed by ``_``.
    """
    members = sorted({s.strip().upper() for s in scope})
    tables = model_columns.select(norm("schema_name").alias("schema_name"),
                                  norm("table_name").alias("table_name")).distinct()
    scope_name = F.regexp_replace("schema_name", f"^{REFERENCE_SCHEMA_PREFIX}", "")
    arr = F.array(*[F.lit(m) for m in members]) if members else F.array().cast("array<string>")
    by_prefix = F.exists(arr, lambda m: F.startswith(F.col("table_name"), F.concat(m, F.lit("_"))))
    return (tables.withColumn("scope_name", scope_name)
            .withColumn("in_scope", F.coalesce(F.array_contains(arr, F.col("scope_name")) | by_prefix,
                                               F.lit(False))))


def classify_metrics(metrics: DataFrame) -> DataFrame:
    """Every metric with its kind, first matching test winning."""
    return metrics.withColumn("kind", classify_kind("name", "code"))


def metric_per_kind(metrics: DataFrame) -> DataFrame:
    """One metric per structural kind: the smallest ``metric_id`` of that kind.

    ``code`` is that metric's code, trimmed and upper-cased, NULL read as ''.
    A kind without a metric has no row and therefore generates no cases.
    """
    classified = classify_metrics(metrics).where(F.col("kind").isin(*STRUCTURAL_KINDS))
    return (classified.groupBy("kind")
            .agg(F.min("metric_id").alias("metric_id"),
                 F.min_by(norm_or_empty("code"), F.col("metric_id")).alias("code")))


def _with_metric(cases: DataFrame, per_kind: DataFrame, kind: str) -> DataFrame:
    # per_kind has at most one row per structural kind (four rows), so
    # broadcasting it is bounded by construction.
    m = F.broadcast(per_kind.where(F.col("kind") == kind).select("kind", "metric_id", "code"))
    return cases.withColumn("kind", F.lit(kind)).join(m, "kind")


# --------------------------------------------------------------------------
# Structural cases
# --------------------------------------------------------------------------

def declared_columns(model_columns: DataFrame) -> DataFrame:
    """One row per normalised declared column: flags OR-ed, smallest ordinal kept."""
    return (model_columns
            .select(norm("schema_name").alias("schema"), norm("table_name").alias("table"),
                    norm("column_name").alias("column"), F.col("ordinal"),
                    F.coalesce(F.col("is_pk"), F.lit(False)).alias("is_pk"),
                    F.coalesce(F.col("not_null"), F.lit(False)).alias("not_null"))
            .groupBy("schema", "table", "column")
            .agg(F.min("ordinal").alias("ordinal"), F.bool_or("is_pk").alias("is_pk"),
                 F.bool_or("not_null").alias("not_null"))
            .withColumn("table_name", qualify("schema", "table")))


def completeness_cases(model_columns: DataFrame, metrics: DataFrame) -> DataFrame:
    """One case per declared column that is a primary-key part or declared not null."""
    cols = declared_columns(model_columns).where(F.col("is_pk") | F.col("not_null"))
    out = _with_metric(cols, metric_per_kind(metrics), COMPLETENESS)
    return out.select("kind", "schema", "table", "table_name",
                      F.col("column").alias("column_names"), "metric_id", "code")


def uniqueness_cases(model_columns: DataFrame, metrics: DataFrame) -> DataFrame:
    """One case per declared table with a primary key, over all its key columns.

    ``column_names`` keeps declared order (smallest ordinal first, ties by
    name); ``key_columns`` is sorted by name, as used in the case id.
    """
    pk = declared_columns(model_columns).where(F.col("is_pk"))
    per_table = (pk.groupBy("schema", "table", "table_name")
                 .agg(F.array_sort(F.collect_list(F.struct("ordinal", "column"))).alias("cols")))
    names = F.transform("cols", lambda x: x["column"])
    tables = per_table.select("schema", "table", "table_name",
                              F.array_join(names, ",").alias("column_names"),
                              F.array_join(F.array_sort(names), ",").alias("key_columns"))
    out = _with_metric(tables, metric_per_kind(metrics), UNIQUENESS)
    return out.select("kind", "schema", "table", "table_name", "column_names", "key_columns",
                      "metric_id", "code")


def _join_names(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, F.array_join(arr, ",")).otherwise(F.lit("UNKNOWN"))


def _first_name(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr[0]).otherwise(F.lit("UNKNOWN"))


def integrity_cases(model_refs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Two cases per distinct reference: forward (child against parent) and reverse.

    A composite reference gives one case per direction over the whole tuple.
    An empty column list reads as ``UNKNOWN``.
    """
    refs = model_refs.select(
        norm("child_schema").alias("cs"), norm("child_table").alias("ct"),
        norm_list("child_columns").alias("cc"),
        norm("parent_schema").alias("ps"), norm("parent_table").alias("pt"),
        norm_list("parent_columns").alias("pc")).distinct()
    child = qualify("cs", "ct")
    parent = qualify("ps", "pt")
    forward = refs.select(F.col("cs").alias("schema"), F.col("ct").alias("table"),
                          child.alias("table_name"), _join_names(F.col("cc")).alias("column_names"),
                          parent.alias("ref_table"), _join_names(F.col("pc")).alias("ref_columns"),
                          _first_name(F.col("pc")).alias("ref_column"), F.lit("forward").alias("direction"))
    reverse = refs.select(F.col("ps").alias("schema"), F.col("pt").alias("table"),
                          parent.alias("table_name"), _join_names(F.col("pc")).alias("column_names"),
                          child.alias("ref_table"), _join_names(F.col("cc")).alias("ref_columns"),
                          _first_name(F.col("cc")).alias("ref_column"), F.lit("reverse").alias("direction"))
    both = forward.unionByName(reverse).distinct()
    out = _with_metric(both, metric_per_kind(metrics), INTEGRITY)
    return out.select("kind", "schema", "table", "table_name", "column_names", "ref_table",
                      "ref_columns", "ref_column", "direction", "metric_id", "code")


def documentation_cases(model_columns: DataFrame, metrics: DataFrame) -> DataFrame:
    """One documentation case per declared column."""
    cols = declared_columns(model_columns)
    out = _with_metric(cols, metric_per_kind(metrics), DOCUMENTATION)
    return out.select("kind", "schema", "table", "table_name",
                      F.col("column").alias("column_names"), "metric_id", "code")


def rule_targets(rules: DataFrame) -> DataFrame:
    """One row per rule target with its position and normalised names."""
    return rules.select(
        "rule_id", F.col("name").alias("rule_name"), F.col("description").alias("rule_description"),
        F.col("formula").alias("rule_formula"),
        F.posexplode("targets").alias("target_pos", "t")
    ).select(
        "rule_id", "rule_name", "rule_description", "rule_formula",
        F.col("target_pos").cast("int").alias("target_pos"),
        norm("t.schema_name").alias("schema"), norm("t.table_name").alias("table"),
        norm("t.column_name").alias("column"), F.col("t.rule_sql").alias("rule_sql"),
        F.col("t.low").alias("t_low"), F.col("t.high").alias("t_high"))


def rule_cases(rules: DataFrame, model_columns: DataFrame) -> DataFrame:
    """One business-rule case per rule target that names a declared column.

    Targets on undeclared tables or columns produce no row.  NULL bounds take
    the defaults; the metric is ``MET_VAL_<RULE ID>``.
    """
    declared = declared_columns(model_columns).select("schema", "table", "column")
    targets = rule_targets(rules).join(declared, ["schema", "table", "column"], "left_semi")
    return targets.select(
        "rule_id", "target_pos", "rule_name", "rule_description", "rule_formula",
        F.lit(BUSINESS_RULE).alias("kind"), "schema", "table",
        qualify("schema", "table").alias("table_name"), F.col("column").alias("column_name"),
        "rule_sql",
        F.coalesce(F.col("t_low"), F.lit(DEFAULTS["low"])).alias("low"),
        F.coalesce(F.col("t_high"), F.lit(DEFAULTS["high"])).alias("high"),
        F.concat(F.lit(RULE_METRIC_PREFIX), F.upper("rule_id")).alias("metric_id"),
        F.upper("rule_id").alias("target"))


# --------------------------------------------------------------------------
# Identity
# --------------------------------------------------------------------------

def case_identity(test_cases: DataFrame, metrics: DataFrame) -> DataFrame:
    """Recompute the id and display name of every registered case with a kind.

    The display code is the code of the case's metric (trimmed, upper-cased)
    or, when the metric is not registered, the default code of its kind.
    """
    m = metrics.select(F.col("metric_id").alias("_mid"), norm_or_empty("code").alias("_code"),
                       F.lit(True).alias("_known"))
    cases = test_cases.where(F.col("kind").isNotNull())
    joined = cases.join(m, cases["metric_id"] == m["_mid"], "left")
    kind = norm("kind")
    target = (F.when(kind == INTEGRITY,
                     F.concat_ws(".", F.coalesce(F.col("ref_table"), F.lit("None")),
                                 F.coalesce(F.col("ref_column"), F.lit("UNKNOWN"))))
              .when(kind == BUSINESS_RULE, F.regexp_replace(F.col("metric_id"), f"^{RULE_METRIC_PREFIX}", "")))
    key = ident.case_key(F.col("kind"), F.col("table_name"), ident.sorted_columns("column_names"),
                         F.col("metric_id"), F.col("source_id"), F.col("version_id"), target)
    expected = ident.case_id(key)
    schema, table = ident.split_table("table_name")
    code = F.when(F.col("_known"), F.col("_code")).otherwise(kind_code(kind))
    name = ident.case_name(code, F.coalesce(schema, F.lit("")), table,
                           ident.declared_columns("column_names"), expected)
    return joined.select("case_id", expected.alias("expected_id"), name.alias("expected_name"),
                         (F.col("case_id") == expected).alias("matches"))


def identify(cases: DataFrame, source_id, version_id) -> DataFrame:
    """Add ``case_id`` and ``name`` to derived cases (see :mod:`tessera.functions.identity`)."""
    target = F.col("target")
    key = ident.case_key(F.col("kind"), F.col("table_name"), ident.sorted_columns("column_names"),
                         F.col("metric_id"), F.lit(source_id), F.lit(version_id), target)
    cid = ident.case_id(key)
    name = ident.case_name(F.col("code"), F.col("schema"), F.col("table"),
                           ident.declared_columns("column_names"), cid)
    return cases.withColumn("case_id", cid).withColumn("name", name)


def registry_rows(cases: DataFrame, source_id, version_id, created_on, defaults: dict = DEFAULTS, origin: str = GENERATED_ORIGIN) -> DataFrame:
    """Identified cases with all columns of the case registry."""
    return cases.select(
        "case_id", "name", F.lit(source_id).cast("int").alias("source_id"), "table_name",
        "column_names", "metric_id", F.lit(origin).alias("origin"), "description",
        F.lit(defaults["weight"]).cast("double").alias("weight"), F.lit(defaults["frequency"]).alias("frequency"),
        F.coalesce("low", F.lit(defaults["low"])).cast("double").alias("low"),
        F.coalesce("high", F.lit(defaults["high"])).cast("double").alias("high"),
        F.lit(created_on).cast("date").alias("created_on"), F.lit(None).cast("date").alias("updated_on"),
        F.lit(defaults["valid_from"]).cast("date").alias("valid_from"),
        F.lit(defaults["valid_until"]).cast("date").alias("valid_until"),
        F.lit(version_id).cast("bigint").alias("version_id"), "kind", "ref_table", "ref_column", "rule_sql",
        "ref_columns", "direction")


def _describe(kind: str) -> Column:
    text = {
        COMPLETENESS: "Completeness of %s.%s: share of NULL values",
        UNIQUENESS: "Uniqueness of the key (%s) of %s",
        DOCUMENTATION: "Documentation of %s.%s in the live catalog",
    }
    if kind == UNIQUENESS:
        return F.format_string(text[kind], F.col("column_names"), F.col("table_name"))
    return F.format_string(text[kind], F.col("table_name"), F.col("column_names"))


def generate_cases(model_columns: DataFrame, model_refs: DataFrame, rules: DataFrame,
                   metrics: DataFrame, version_id: int, source_id: int = 1, scope=None,
                   created_on=None, defaults: dict | None = None) -> DataFrame:
    """All derived cases of one model version, identified and ready to register.

    Rows come from completeness, uniqueness, integrity, documentation and rule
    cases, in that order; two derived rows with one id keep the first.  With a
    ``scope`` (a set of schema scope names) only cases whose tested table is
    in scope are kept.  ``defaults`` may override the built-in defaults; a
    missing, empty or unconvertible value keeps the built-in one.
    """
    d = dict(DEFAULTS)
    for k, v in (defaults or {}).items():
        if k in d and v not in (None, ""):
            try:
                d[k] = type(DEFAULTS[k])(v) if not isinstance(DEFAULTS[k], _dt.date) else _dt.date.fromisoformat(str(v))
            except (TypeError, ValueError):
                pass
    created_on = created_on or _dt.date.today()
    null_s = F.lit(None).cast("string")
    # Metrics of rules never measure structure, whatever their names say; so
    # registering them first changes nothing here.
    metrics = metrics.where(~F.col("metric_id").startswith(RULE_METRIC_PREFIX))

    comp = completeness_cases(model_columns, metrics).select(
        "kind", "schema", "table", "table_name", "column_names", "metric_id", "code",
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"),
        null_s.alias("ref_table"), null_s.alias("ref_column"), null_s.alias("rule_sql"),
        null_s.alias("ref_columns"), null_s.alias("direction"),
        null_s.alias("target"), _describe(COMPLETENESS).alias("description"),
        F.lit(0).alias("_sub"), null_s.alias("_sub2"))
    uniq = uniqueness_cases(model_columns, metrics).select(
        "kind", "schema", "table", "table_name", "column_names", "metric_id", "code",
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"),
        null_s.alias("ref_table"), null_s.alias("ref_column"), null_s.alias("rule_sql"),
        null_s.alias("ref_columns"), null_s.alias("direction"),
        null_s.alias("target"), _describe(UNIQUENESS).alias("description"),
        F.lit(0).alias("_sub"), null_s.alias("_sub2"))
    integ = integrity_cases(model_refs, metrics).select(
        "kind", "schema", "table", "table_name", "column_names", "metric_id", "code",
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"),
        "ref_table", "ref_column", null_s.alias("rule_sql"), "ref_columns", "direction",
        F.concat_ws(".", "ref_table", "ref_column").alias("target"),
        F.format_string("Integrity of %s (%s) against %s (%s), direction %s",
                        F.col("table_name"), F.col("column_names"), F.col("ref_table"),
                        F.col("ref_columns"), F.col("direction")).alias("description"),
        F.when(F.col("direction") == "forward", 0).otherwise(1).alias("_sub"), F.col("ref_columns").alias("_sub2"))
    doc = documentation_cases(model_columns, metrics).select(
        "kind", "schema", "table", "table_name", "column_names", "metric_id", "code",
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"),
        null_s.alias("ref_table"), null_s.alias("ref_column"), null_s.alias("rule_sql"),
        null_s.alias("ref_columns"), null_s.alias("direction"),
        null_s.alias("target"), _describe(DOCUMENTATION).alias("description"),
        F.lit(0).alias("_sub"), null_s.alias("_sub2"))
    rule = rule_cases(rules, model_columns).select(
        "kind", "schema", "table", "table_name", F.col("column_name").alias("column_names"),
        "metric_id", F.lit(RULE_CODE).alias("code"), "low", "high",
        null_s.alias("ref_table"), null_s.alias("ref_column"), "rule_sql", null_s.alias("ref_columns"), null_s.alias("direction"), "target",
        F.format_string("Business rule %s on %s.%s: rows where the predicate holds",
                        F.col("rule_id"), F.col("table_name"), F.col("column_name")).alias("description"),
        F.col("target_pos").alias("_sub"), F.col("rule_id").alias("_sub2"))

    cases = comp.unionByName(uniq).unionByName(integ).unionByName(doc).unionByName(rule)
    if scope is not None:
        in_scope = (scope_model(model_columns, scope).where("in_scope")
                    .select(qualify("schema_name", "table_name").alias("table_name")))
        cases = cases.join(in_scope, "table_name", "left_semi")
    cases = identify(cases, source_id, version_id)
    order = F.create_map(*[F.lit(x) for pair in KIND_ORDER.items() for x in pair])
    w = Window.partitionBy("case_id").orderBy(order[F.col("kind")], "_sub", "_sub2", "column_names")
    first = cases.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return registry_rows(first, source_id, version_id, created_on, d)
