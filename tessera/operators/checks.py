"""Quality checks over audited tables.

Every check is a DataFrame job built from built-in expressions, so it stays in
whole-stage code generation.  Checks that look at the same table are fused
into one aggregation (one scan), and keyed checks pre-aggregate by key before
any shuffle so that a key holding a third of all rows costs one partial
aggregate per input split, not one skewed task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import (AnalysisException, ArithmeticException, ArrayIndexOutOfBoundsException, DateTimeException,
                            IllegalArgumentException, NumberFormatException, ParseException, SparkRuntimeException)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.names import norm
from tessera.functions.outcomes import verdict


def _cols(names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


# --------------------------------------------------------------------------
# Completeness
# --------------------------------------------------------------------------

def completeness(df: DataFrame, columns=None) -> DataFrame:
    """Missing-value percent of each column, all columns in one pass.

    Returns ``column_name, null_rows, total_rows, missing_percent``;
    ``missing_percent = 100 * null_rows / total_rows``, unrounded, 0 on an empty
    table.  Empty strings and NaN count as present.
    """
    columns = list(df.columns) if columns is None else _cols(columns)
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
                        for i, c in enumerate(columns)])
    return (wide.select("total_rows", F.inline(entries))
            .select("column_name", "null_rows", "total_rows",
                    F.when(F.col("total_rows") == 0, F.lit(0.0))
                    .otherwise(F.col("null_rows") * 100.0 / F.col("total_rows"))
                    .alias("missing_percent")))


# --------------------------------------------------------------------------
# Uniqueness
# --------------------------------------------------------------------------

def uniqueness(df: DataFrame, key_columns) -> DataFrame:
    """Duplicate share of a single or composite key.

    One row: ``total_rows``, ``duplicated_keys`` (distinct keys without a NULL
    part seen more than once), ``surplus_rows`` (extra occurrences of those
    keys) and ``duplicate_percent = 100 * duplicated_keys / total_rows`` (0 on an
    empty table).  The count per key is combined map-side, so hot keys do not
    skew the shuffle.
    """
    keys = [F.col(f"`{k}`") for k in _cols(key_columns)]
    complete = F.lit(True)
    for k in keys:
        complete = complete & k.isNotNull()
    per_key = (df.select(*[k.alias(f"k{i}") for i, k in enumerate(keys)],
                         complete.alias("complete"))
               .groupBy(*[f"k{i}" for i in range(len(keys))], "complete")
               .agg(F.count(F.lit(1)).alias("n")))
    dup = F.col("complete") & (F.col("n") > 1)
    out = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count_if(dup).cast("bigint").alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(dup, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )
    return out.withColumn(
        "duplicate_percent",
        F.when(F.col("total_rows") == 0, F.lit(0.0))
        .otherwise(F.col("duplicated_keys") * 100.0 / F.col("total_rows")))


# --------------------------------------------------------------------------
# Referential integrity
# --------------------------------------------------------------------------

def _key_struct(df: DataFrame, columns, alias: str) -> DataFrame:
    cols = _cols(columns)
    return df.select(*[F.col(f"`{c}`").alias(f"{alias}{i}") for i, c in enumerate(cols)])


def _not_null(prefix: str, n: int) -> Column:
    cond = F.lit(True)
    for i in range(n):
        cond = cond & F.col(f"{prefix}{i}").isNotNull()
    return cond


def _join_cond(n: int) -> Column:
    cond = F.lit(True)
    for i in range(n):
        cond = cond & (F.col(f"c{i}") == F.col(f"p{i}"))
    return cond


def orphan_count(child: DataFrame, column, parent: DataFrame, ref_column) -> DataFrame:
    """Child rows whose non-NULL key equals no parent key (rows, not keys).

    NULL and duplicate parent keys have no effect.  The child is first reduced
    to (key, rows) with a map-side combined count, so the anti join shuffles
    distinct keys only.
    """
    n = len(_cols(column))
    child_keys = (_key_struct(child, column, "c").where(_not_null("c", n))
                  .groupBy(*[f"c{i}" for i in range(n)]).agg(F.count(F.lit(1)).alias("rows")))
    parent_keys = _key_struct(parent, ref_column, "p").where(_not_null("p", n)).distinct()
    orphans = child_keys.join(parent_keys, _join_cond(n), "left_anti")
    return orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows"))


def unreferenced_count(parent: DataFrame, ref_column, child: DataFrame, column) -> DataFrame:
    """Parent rows whose key is NULL or equals no non-NULL child key."""
    n = len(_cols(column))
    child_keys = _key_struct(child, column, "c").where(_not_null("c", n)).distinct()
    parent_keys = (_key_struct(parent, ref_column, "p")
                   .groupBy(*[f"p{i}" for i in range(n)]).agg(F.count(F.lit(1)).alias("rows")))
    unref = parent_keys.join(child_keys, _join_cond(n), "left_anti")
    return unref.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("unreferenced_parents"))


def integrity_counts(child: DataFrame, column, parent: DataFrame, ref_column) -> DataFrame:
    """Both directions of one reference in one row, reading each side once.

    ``orphan_rows`` and ``unreferenced_parents`` are as in :func:`orphan_count`
    and :func:`unreferenced_count`; ``incomplete_parents`` are the unreferenced
    ones with a NULL in the key, ``child_rows`` and ``parent_rows`` count all.
    Rows of both sides are counted per key before and after one shuffle, so
    neither a join nor a hot key puts many rows into a task.
    """
    n = len(_cols(column))
    keys = [f"k{i}" for i in range(n)]
    sides = [_key_struct(df, cols, "k").withColumns({"child": F.lit(c), "parent": F.lit(1 - c)})
             for df, cols, c in ((child, column, 1), (parent, ref_column, 0))]
    per_key = (sides[0].unionByName(sides[1]).groupBy(*keys)
               .agg(F.sum("child").alias("child"), F.sum("parent").alias("parent"))
               .withColumn("complete", _not_null("k", n)))
    total = lambda name, rows=None: F.coalesce(
        F.sum(name if rows is None else F.when(rows, F.col(name))), F.lit(0)).cast("bigint")
    return per_key.agg(
        total("child", F.col("complete") & (F.col("parent") == 0)).alias("orphan_rows"),
        total("parent", ~F.col("complete") | (F.col("child") == 0)).alias("unreferenced_parents"),
        total("parent", ~F.col("complete")).alias("incomplete_parents"),
        total("child").alias("child_rows"), total("parent").alias("parent_rows"))


# --------------------------------------------------------------------------
# Documentation
# --------------------------------------------------------------------------

def declared_column_set(model_columns: DataFrame) -> DataFrame:
    """Distinct declared (schema_name, table_name, column_name), normalised."""
    return model_columns.select(norm("schema_name").alias("schema_name"),
                                norm("table_name").alias("table_name"),
                                norm("column_name").alias("column_name")).distinct()


def documentation_ratio(declared: DataFrame, catalog: DataFrame, high=0.0) -> DataFrame:
    """Per declared column: share of matching catalog rows without a comment.

    ``declared`` has (schema_name, table_name, column_name) already normalised,
    plus optional extra columns (e.g. ``case_id`` and ``high``).  A comment that
    is NULL or exactly '' is blank; white space counts as a comment.  A column
    missing from the catalog gets ``high + 1``, which always fails.
    """
    cat = catalog.select(norm("schema_name").alias("schema_name"),
                         norm("table_name").alias("table_name"),
                         norm("column_name").alias("column_name"),
                         (F.col("comment").isNull() | (F.col("comment") == "")).alias("blank"))
    cat = (cat.groupBy("schema_name", "table_name", "column_name")
           .agg(F.count(F.lit(1)).alias("n_catalog"), F.count_if("blank").alias("n_blank")))
    hi = F.col("high") if "high" in declared.columns else F.lit(float(high))
    joined = declared.join(cat, ["schema_name", "table_name", "column_name"], "left")
    n = F.coalesce(F.col("n_catalog"), F.lit(0)).cast("bigint")
    return (joined.withColumn("n_catalog", n)
            .withColumn("ratio", F.when(n == 0, hi + 1.0).otherwise(F.col("n_blank") / n))
            .drop("n_blank"))


# --------------------------------------------------------------------------
# Business rules
# --------------------------------------------------------------------------

# What a faulty expression raises.  Anything else (a lost executor, a missing
# file) is no fault of the rule and is passed on.
EXPRESSION_ERRORS = (AnalysisException, ArithmeticException, ArrayIndexOutOfBoundsException, DateTimeException,
                     IllegalArgumentException, NumberFormatException, ParseException, SparkRuntimeException)


@dataclass(frozen=True)
class RulePredicate:
    """One rule target to evaluate: an id, the target column and SQL text."""

    rule_key: str
    column: str
    rule_sql: str

    def expression(self) -> str:
        return self.rule_sql.replace("{column}", f"`{self.column}`")


def analyse_predicate(df: DataFrame, predicate: RulePredicate) -> Column | None:
    """The predicate as a Column when it resolves to a boolean on ``df``."""
    try:
        expr = F.expr(predicate.expression())
        field = df.alias("t").select(expr.alias("p")).schema["p"]
        df.alias("t").agg(F.count_if(expr))  # as it will be used: no aggregate, window or random number fits there
    except (*EXPRESSION_ERRORS, ValueError):
        return None
    if not isinstance(field.dataType, (T.BooleanType, T.NullType)):
        return None
    return expr


def analyse_predicates(df: DataFrame, predicates: list[RulePredicate]) -> list[Column | None]:
    """Resolve many predicates at once; only when that fails is each one tried alone."""
    if not predicates:
        return []
    try:
        exprs = [F.expr(p.expression()) for p in predicates]
        schema = df.alias("t").select(*[e.alias(f"p{i}") for i, e in enumerate(exprs)]).schema
        if all(isinstance(f.dataType, (T.BooleanType, T.NullType)) for f in schema.fields):
            df.alias("t").agg(*[F.count_if(e) for e in exprs])
            return exprs
    except (*EXPRESSION_ERRORS, ValueError):
        pass
    return [analyse_predicate(df, p) for p in predicates]


def fused_violation_rows(df: DataFrame, good: list[tuple[RulePredicate, Column]]) -> DataFrame:
    """Lazy ``rule_key, violations`` rows of resolved predicates, from one scan of ``df``."""
    wide = df.alias("t").agg(*[F.count_if(e).alias(f"r{i}") for i, (_, e) in enumerate(good)])
    arr = F.array(*[F.struct(F.lit(p.rule_key).alias("rule_key"), F.col(f"r{i}").cast("bigint").alias("violations"))
                    for i, (p, _) in enumerate(good)])
    return wide.select(F.inline(arr))


def rule_violations(df: DataFrame, predicates: list[RulePredicate]) -> DataFrame:
    """Rows where each predicate is TRUE (NULL is no violation), one scan for all.

    Returns ``rule_key, violations, evaluable``.  A predicate that does not
    resolve on the table (missing column, bad syntax, non-boolean) is isolated
    to its own row with NULL violations and ``evaluable`` false.  When the
    fused scan fails at run time, each predicate is retried alone so that one
    bad rule cannot take the others down.
    """
    spark = df.sparkSession
    analysed = list(zip(predicates, analyse_predicates(df, predicates)))
    good = [(p, e) for p, e in analysed if e is not None]
    rows = [(p.rule_key, None, False) for p, e in analysed if e is None]
    schema = "rule_key string, violations bigint, evaluable boolean"
    if good:
        try:
            rows += [(r["rule_key"], r["violations"], True) for r in fused_violation_rows(df, good).collect()]
        except EXPRESSION_ERRORS:
            for p, e in good:
                try:
                    n = df.alias("t").agg(F.count_if(e).alias("n")).collect()[0]["n"]
                    rows.append((p.rule_key, int(n), True))
                except EXPRESSION_ERRORS:
                    rows.append((p.rule_key, None, False))
    return spark.createDataFrame(rows, schema)


def rule_violation_counts(df: DataFrame, predicates: dict[str, str]) -> DataFrame:
    """Lazy, fused variant of :func:`rule_violations` for predicates known to resolve.

    ``predicates`` maps an output column to a boolean SQL expression over the
    table aliased ``t``.  One aggregation, one scan.
    """
    return df.alias("t").agg(*[F.count_if(F.expr(sql)).cast("bigint").alias(name)
                               for name, sql in predicates.items()])


def rule_status(violations: DataFrame, low=0.0, high=0.0) -> DataFrame:
    """``violations, status`` with the inclusive [low, high] verdict."""
    return violations.select(
        F.col("violations").cast("bigint").alias("violations"),
        verdict(F.col("violations").cast("double"), F.lit(float(low)), F.lit(float(high))).alias("status"))


# --------------------------------------------------------------------------
# Verdict
# --------------------------------------------------------------------------

def threshold_verdict(measures: DataFrame, value="value", low="low", high="high") -> DataFrame:
    """Add ``status``: OK inside [low, high] (inclusive), KO outside, ERROR on NULL."""
    return measures.withColumn("status", verdict(value, low, high))
