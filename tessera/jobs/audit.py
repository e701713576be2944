"""Jobs that measure the audited home-schema tables.

Every job takes ``(spark, data_dir)`` where ``data_dir`` is a folder of
Parquet tables (``<table>.parquet``) and returns a lazy DataFrame, except
where the job must run eagerly to isolate failing predicates.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.names import HOME_SCHEMA, norm
from tessera.operators import checks, comments, dependencies, discover, lineage, patterns, profile, quarantine
from tessera.rules import RULES_BY_ID, SALES_RULES, predicate_sql
from tessera.session import new_run_dir, written
from tessera.sources.tables import HOME_TABLES, TableSet, column_catalog, read_table

# References of the home schema checked in both directions:
# child table, child column, parent table, parent column.
HOME_REFERENCES = [
    ("customer", "c_nationkey", "nation", "n_nationkey"),
    ("supplier", "s_nationkey", "nation", "n_nationkey"),
    ("nation", "n_regionkey", "region", "r_regionkey"),
    ("orders", "o_custkey", "customer", "c_custkey"),
    ("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ("store_sales", "ss_store_sk", "store", "s_store_sk"),
]

SALES_AMOUNT_COLUMNS = ["ss_quantity", "ss_sales_price", "ss_list_price", "ss_net_paid", "ss_net_profit"]


# ---------------------------------------------------------------- rules

def evaluate_rule(df: DataFrame, rule_id: str) -> DataFrame:
    """``violations, status`` of one shipped rule on its (possibly derived) table."""
    rule = RULES_BY_ID[rule_id]
    counts = checks.rule_violation_counts(df, {"violations": predicate_sql(rule)})
    return checks.rule_status(counts, rule.low, rule.high)


def positive_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a negative account balance; zero, NULL and NaN pass."""
    return evaluate_rule(read_table(spark, data_dir, "customer"), "positive_balance")


def mktsegment_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose market segment is not one of the five allowed values."""
    return evaluate_rule(read_table(spark, data_dir, "customer"), "mktsegment_allowed_values")


def order_status_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose status is not O, F or P."""
    return evaluate_rule(read_table(spark, data_dir, "orders"), "order_status_valid")


def order_price_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose total price is zero or negative."""
    return evaluate_rule(read_table(spark, data_dir, "orders"), "order_price_positive")


def order_priority_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose priority is not one of the five known priorities."""
    return evaluate_rule(read_table(spark, data_dir, "orders"), "order_priority_valid")


def discount_range_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items whose discount lies outside [0, 1]; NaN violates."""
    return evaluate_rule(read_table(spark, data_dir, "lineitem"), "discount_range_valid")


def tax_range_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items whose tax lies outside [0, 1]; NaN violates."""
    return evaluate_rule(read_table(spark, data_dir, "lineitem"), "tax_range_valid")


def quantity_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items whose quantity is zero or negative."""
    return evaluate_rule(read_table(spark, data_dir, "lineitem"), "quantity_positive")


def nation_region_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nations whose region key is not 0 to 4."""
    return evaluate_rule(read_table(spark, data_dir, "nation"), "nation_region_valid")


def sales_quantity_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines with zero or negative quantity."""
    return evaluate_rule(read_table(spark, data_dir, "store_sales"), "sales_quantity_positive")


def sales_price_below_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines sold above their list price (exact decimal comparison)."""
    return evaluate_rule(read_table(spark, data_dir, "store_sales"), "sales_price_below_list")


def rule_violations_home(spark: SparkSession, data_dir: str, schema: str = HOME_SCHEMA) -> DataFrame:
    """Violations of every rule target aimed at the home schema.

    Targets are grouped by audited table and each table is scanned once for
    all of its predicates.  A target whose table or column is missing, or whose
    predicate cannot be evaluated, gets NULL violations and ``evaluable`` false.
    """
    rules = read_table(spark, data_dir, "rules")
    targets = (rules.select("rule_id", F.posexplode("targets").alias("target_pos", "t"))
               .where(norm("t.schema_name") == schema)
               .select("rule_id", F.col("target_pos").cast("int").alias("target_pos"),
                       norm("t.table_name").alias("table_name"),
                       norm("t.column_name").alias("column_name"),
                       F.col("t.rule_sql").alias("rule_sql")))
    # Rule definitions (code, not data) are brought to the driver to build
    # the fused aggregations.
    defs = targets.collect()
    tables = TableSet.home(spark, data_dir, schema)
    by_table: dict[str, list] = {}
    for d in defs:
        by_table.setdefault(d["table_name"], []).append(d)
    info = {}
    unevaluable = []
    fused = []  # (table frame, [(predicate, column)]) per audited table
    for table, items in by_table.items():
        df = tables.get(schema, table) if table else None
        columns = {c.upper() for c in df.columns} if df is not None else set()
        preds = []
        for d in items:
            key = f"{d['rule_id']}#{d['target_pos']}"
            info[key] = d
            if df is None or d["column_name"] not in columns or d["rule_sql"] is None:
                unevaluable.append(key)
            else:
                preds.append(checks.RulePredicate(key, d["column_name"], d["rule_sql"]))
        resolved = list(zip(preds, checks.analyse_predicates(df, preds))) if preds else []
        unevaluable += [p.rule_key for p, e in resolved if e is None]
        good = [(p, e) for p, e in resolved if e is not None]
        if good:
            fused.append((df, good))
    counts: dict[str, int | None] = {}
    if fused:
        # One job scans every audited table once; if it fails at run time,
        # each table (and within it each predicate) is retried alone.
        parts = [checks.fused_violation_rows(df, good) for df, good in fused]
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        try:
            counts = {r["rule_key"]: r["violations"] for r in union.collect()}
        except checks.EXPRESSION_ERRORS:
            for df, good in fused:
                res = checks.rule_violations(df, [p for p, _ in good]).collect()
                counts.update({r["rule_key"]: r["violations"] if r["evaluable"] else None for r in res})
    rows = []
    for key, d in info.items():
        v = None if key in unevaluable else counts.get(key)
        rows.append((d["rule_id"], d["target_pos"], d["table_name"], d["column_name"], v,
                     key not in unevaluable and v is not None))
    schema_ddl = ("rule_id string, target_pos int, table_name string, column_name string, "
                  "violations bigint, evaluable boolean")
    return spark.createDataFrame(rows, schema_ddl)


# ---------------------------------------------------------------- structure

def completeness_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value percent of every store_sales column, all in one pass."""
    df = read_table(spark, data_dir, "store_sales")
    out = checks.completeness(df)
    return out.withColumn("column_name", F.lower("column_name"))


def uniqueness_sales_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate share of the sales line key (ticket number, item)."""
    return checks.uniqueness(read_table(spark, data_dir, "store_sales"), ["ss_ticket_number", "ss_item_sk"])


def uniqueness_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate share of the line-item primary key (order key, line number)."""
    return checks.uniqueness(read_table(spark, data_dir, "lineitem"), ["l_orderkey", "l_linenumber"])


def orphan_counts_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both directions of every home-schema reference: orphan child rows and unreferenced parents."""
    frames = {}

    def t(name):
        if name not in frames:
            frames[name] = read_table(spark, data_dir, name)
        return frames[name]

    out = None
    for child, col, parent, ref in HOME_REFERENCES:
        row = checks.integrity_counts(t(child), col, t(parent), ref).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.lit(ref).alias("parent_column"),
            "orphan_rows", "unreferenced_parents")
        out = row if out is None else out.unionByName(row)
    return out


def discover_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely references among the home tables, from their values alone.

    The tables are looked up in the session catalog, where this job first
    registers the files of ``data_dir`` as temporary views.
    """
    for name in HOME_TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return discover.discover_references(TableSet.from_catalog(spark), HOME_SCHEMA, HOME_TABLES)


def transitive_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose chain lineitem -> orders -> customer -> nation -> region breaks at any level."""
    def r(name):
        return read_table(spark, data_dir, name)

    chain = [
        lineage.ChainLink("region", r("region"), "r_regionkey", None),
        lineage.ChainLink("nation", r("nation"), "n_nationkey", "n_regionkey"),
        lineage.ChainLink("customer", r("customer"), "c_custkey", "c_nationkey"),
        lineage.ChainLink("orders", r("orders"), "o_orderkey", "o_custkey"),
        lineage.ChainLink("lineitem", r("lineitem"), "l_orderkey", "l_orderkey"),
    ]
    return lineage.chain_soundness(chain)


def column_catalog_home(spark: SparkSession, data_dir: str, schema: str = HOME_SCHEMA) -> DataFrame:
    """Live column catalog of the home schema built from the tables' own schemas."""
    return column_catalog(TableSet.home(spark, data_dir, schema), HOME_TABLES, schema)


def documentation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every declared column, the share of matching catalog rows without a comment."""
    declared = checks.declared_column_set(read_table(spark, data_dir, "model_columns"))
    out = checks.documentation_ratio(declared, read_table(spark, data_dir, "catalog_columns"))
    return out.select("schema_name", "table_name", "column_name", "n_catalog", "ratio")


# ---------------------------------------------------------------- sales profile

def column_profile_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL count and exact distinct values of every store_sales column."""
    return profile.column_profile(read_table(spark, data_dir, "store_sales"))


def approx_distinct_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct values of every store_sales column, one pass."""
    return profile.approx_distinct(read_table(spark, data_dir, "store_sales"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of the sales amount columns."""
    return profile.approx_quantiles(read_table(spark, data_dir, "store_sales"), SALES_AMOUNT_COLUMNS)


def sampled_rule_violation_rate(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Violation rates of the sales rules estimated from a 1% Bernoulli sample."""
    preds = {r.rule_id: predicate_sql(r) for r in SALES_RULES}
    return profile.sampled_violation_rates(read_table(spark, data_dir, "store_sales"), preds, 0.01, seed)


def rule_violations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each sales rule per sale day (NULL day its own group), to see when a fault began."""
    preds = {r.rule_id: predicate_sql(r) for r in SALES_RULES}
    return profile.violations_by_key(read_table(spark, data_dir, "store_sales"), "ss_sold_date_sk", preds)


def sales_quality_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of store_sales split by store key (NULL its own group).

    Aggregated per store first (map-side combined, so the hot store costs one
    partial row per split), then matched against the store dimension's keys.
    """
    sales = read_table(spark, data_dir, "store_sales")
    store_keys = (read_table(spark, data_dir, "store").select(F.col("s_store_sk").alias("_sk"))
                  .distinct().withColumn("_known", F.lit(True)))
    per_store = profile.quality_by_key(sales, "ss_store_sk", {
        "null_customer": F.col("ss_customer_sk").isNull(),
        "bad_quantity": F.col("ss_quantity") <= 0,
        "above_list": F.col("ss_sales_price") > F.col("ss_list_price"),
    })
    joined = per_store.join(store_keys, F.col("ss_store_sk") == F.col("_sk"), "left")
    return joined.select(
        "ss_store_sk",
        F.col("n_rows").cast("bigint"), F.col("null_customer").cast("bigint"),
        F.col("bad_quantity").cast("bigint"), F.col("above_list").cast("bigint"),
        (F.col("ss_store_sk").isNotNull() & F.col("_known").isNull()).alias("orphan"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of the same measures, over views named after the
# tables, used to cross-check the jobs above on another engine.

def _rule_count_sql(table: str, predicate: str) -> str:
    return (f"SELECT violations, CASE WHEN violations BETWEEN 0 AND 0 THEN 'OK' ELSE 'KO' END AS status "
            f"FROM (SELECT count(*) FILTER (WHERE {predicate}) AS violations FROM {table})")


POSITIVE_BALANCE_SQL = _rule_count_sql("customer", "c_acctbal < 0")
MKTSEGMENT_ALLOWED_VALUES_SQL = _rule_count_sql(
    "customer", "c_mktsegment NOT IN ('AUTOMOBILE', 'BUILDING', 'MACHINERY', 'HOUSEHOLD', 'FURNITURE')")
ORDER_STATUS_VALID_SQL = _rule_count_sql("orders", "o_orderstatus NOT IN ('O', 'F', 'P')")
ORDER_PRICE_POSITIVE_SQL = _rule_count_sql("orders", "o_totalprice <= 0")
ORDER_PRIORITY_VALID_SQL = _rule_count_sql(
    "orders", "o_orderpriority NOT IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW')")
DISCOUNT_RANGE_VALID_SQL = _rule_count_sql("lineitem", "l_discount < 0 OR l_discount > 1")
TAX_RANGE_VALID_SQL = _rule_count_sql("lineitem", "l_tax < 0 OR l_tax > 1")
QUANTITY_POSITIVE_SQL = _rule_count_sql("lineitem", "l_quantity <= 0")
NATION_REGION_VALID_SQL = _rule_count_sql("nation", "n_regionkey NOT IN (0, 1, 2, 3, 4)")
SALES_QUANTITY_POSITIVE_SQL = _rule_count_sql("store_sales", "ss_quantity <= 0")
SALES_PRICE_BELOW_LIST_SQL = _rule_count_sql("store_sales", "ss_sales_price > ss_list_price")

# Physical columns of the audited sales table, in order.
STORE_SALES_COLUMNS = [
    "ss_sold_date_sk", "ss_sold_time_sk", "ss_item_sk", "ss_customer_sk", "ss_cdemo_sk", "ss_hdemo_sk",
    "ss_addr_sk", "ss_store_sk", "ss_promo_sk", "ss_ticket_number", "ss_quantity", "ss_wholesale_cost",
    "ss_list_price", "ss_sales_price", "ss_ext_discount_amt", "ss_ext_sales_price", "ss_ext_wholesale_cost",
    "ss_ext_list_price", "ss_ext_tax", "ss_coupon_amt", "ss_net_paid", "ss_net_paid_inc_tax", "ss_net_profit",
]

STORE_SALES_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, count(*) AS total_rows, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) END "
    f"AS missing_percent FROM store_sales" for c in STORE_SALES_COLUMNS)

STORE_SALES_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values FROM store_sales"
    for c in STORE_SALES_COLUMNS)


def _duplicate_share_sql(table: str, a: str, b: str) -> str:
    dup = f"n > 1 AND {a} IS NOT NULL AND {b} IS NOT NULL"
    return f"""
SELECT total_rows, duplicated_keys, surplus_rows,
       CASE WHEN total_rows = 0 THEN 0.0 ELSE 100.0 * duplicated_keys / total_rows END AS duplicate_percent
FROM (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
             count(*) FILTER (WHERE {dup}) AS duplicated_keys,
             CAST(coalesce(sum(n - 1) FILTER (WHERE {dup}), 0) AS BIGINT) AS surplus_rows
      FROM (SELECT {a}, {b}, count(*) AS n FROM {table} GROUP BY {a}, {b}))
"""


SALES_LINE_UNIQUENESS_SQL = _duplicate_share_sql("store_sales", "ss_ticket_number", "ss_item_sk")
LINEITEM_UNIQUENESS_SQL = _duplicate_share_sql("lineitem", "l_orderkey", "l_linenumber")

HOME_ORPHANS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, '{ref}' AS parent_column,
  (SELECT count(*) FROM {child} c WHERE c.{col} IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{ref} = c.{col})) AS orphan_rows,
  (SELECT count(*) FROM {parent} p
     WHERE NOT EXISTS (SELECT 1 FROM {child} c WHERE c.{col} = p.{ref})) AS unreferenced_parents""" for
                                     child, col, parent, ref in HOME_REFERENCES)

CHAIN_SOUNDNESS_SQL = """
WITH n AS (SELECT n_nationkey AS k, n_regionkey IS NULL
             OR EXISTS (SELECT 1 FROM region r WHERE r.r_regionkey = nation.n_regionkey) AS sound FROM nation),
     c AS (SELECT c_custkey AS k, c_nationkey IS NULL
             OR EXISTS (SELECT 1 FROM n WHERE n.sound AND n.k = customer.c_nationkey) AS sound FROM customer),
     o AS (SELECT o_orderkey AS k, o_custkey IS NULL
             OR EXISTS (SELECT 1 FROM c WHERE c.sound AND c.k = orders.o_custkey) AS sound FROM orders),
     l AS (SELECT l_orderkey IS NULL
             OR EXISTS (SELECT 1 FROM o WHERE o.sound AND o.k = lineitem.l_orderkey) AS sound FROM lineitem)
SELECT 'region' AS table_name, count(*) AS n_rows, CAST(0 AS BIGINT) AS n_broken FROM region
UNION ALL SELECT 'nation', count(*), count(*) FILTER (WHERE NOT sound) FROM n
UNION ALL SELECT 'customer', count(*), count(*) FILTER (WHERE NOT sound) FROM c
UNION ALL SELECT 'orders', count(*), count(*) FILTER (WHERE NOT sound) FROM o
UNION ALL SELECT 'lineitem', count(*), count(*) FILTER (WHERE NOT sound) FROM l
"""

STORE_QUALITY_SQL = """
SELECT g.ss_store_sk, g.n_rows, g.null_customer, g.bad_quantity, g.above_list,
       g.ss_store_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store s WHERE s.s_store_sk = g.ss_store_sk) AS orphan
FROM (SELECT ss_store_sk, count(*) AS n_rows,
             count(*) FILTER (WHERE ss_customer_sk IS NULL) AS null_customer,
             count(*) FILTER (WHERE ss_quantity <= 0) AS bad_quantity,
             count(*) FILTER (WHERE ss_sales_price > ss_list_price) AS above_list
      FROM store_sales GROUP BY ss_store_sk) g
"""

_TRIM = "upper(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

DOCUMENTATION_RATIO_SQL = f"""
WITH d AS (SELECT DISTINCT {_TRIM.format('schema_name')} AS s, {_TRIM.format('table_name')} AS t,
                  {_TRIM.format('column_name')} AS c FROM model_columns),
     k AS (SELECT {_TRIM.format('schema_name')} AS s, {_TRIM.format('table_name')} AS t,
                  {_TRIM.format('column_name')} AS c, comment FROM catalog_columns)
SELECT d.s AS schema_name, d.t AS table_name, d.c AS column_name, count(k.c) AS n_catalog,
       CASE WHEN count(k.c) = 0 THEN 1.0
            ELSE count(k.c) FILTER (WHERE k.comment IS NULL OR k.comment = '') / count(k.c) END AS ratio
FROM d LEFT JOIN k ON d.s = k.s AND d.t = k.t AND d.c = k.c
GROUP BY d.s, d.t, d.c
"""

SALES_RULES_BY_DAY_SQL = """
SELECT ss_sold_date_sk, 'sales_quantity_positive' AS rule_id, count(*) AS n_rows,
       count(*) FILTER (WHERE ss_quantity <= 0) AS violations
FROM store_sales GROUP BY ss_sold_date_sk
UNION ALL
SELECT ss_sold_date_sk, 'sales_price_below_list', count(*),
       count(*) FILTER (WHERE ss_sales_price > ss_list_price)
FROM store_sales GROUP BY ss_sold_date_sk"""


def rule_predicates(spark: SparkSession, data_dir: str, table: str, df: DataFrame) -> list[checks.RulePredicate]:
    """The predicates of every business rule aimed at a table of the home schema; ``df`` is that table."""
    columns = {c.upper(): c for c in df.columns}
    targets = (read_table(spark, data_dir, "rules").select("rule_id", F.explode("targets").alias("t"))
               .where((norm("t.schema_name") == HOME_SCHEMA) & (norm("t.table_name") == table))
               .select("rule_id", norm("t.column_name").alias("column_name"), "t.rule_sql").collect())
    return [checks.RulePredicate(t["rule_id"], columns.get(t["column_name"], t["column_name"] or ""), t["rule_sql"] or "") for t in targets]


def quarantine_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected sale lines to tables of their own; returns the rejected ones with their reasons.

    A new folder below the shared checkpoint folder gets the tables
    ``accepted``, ``rejected`` (with an array of reasons) and
    ``unevaluable_targets``, the rule targets that can't be evaluated.
    """
    sales = read_table(spark, data_dir, "store_sales")
    judged, report = quarantine.rejection_reasons(sales, read_table(spark, data_dir, "store"), "ss_store_sk", "s_store_sk",
                                                  rule_predicates(spark, data_dir, "STORE_SALES", sales), "orphan_store")
    folder = new_run_dir(spark, "quarantine")
    # Equal lines get the same reasons in any order of rows, so both writes together hold each line once.
    judged.where(F.size("reasons") == 0).drop("reasons").write.parquet(f"{folder}/accepted")
    judged.where(F.size("reasons") > 0).write.parquet(f"{folder}/rejected")
    report.where(~F.col("evaluable")).write.parquet(f"{folder}/unevaluable_targets")
    lines = spark.read.schema(judged.schema).parquet(f"{folder}/rejected")
    return lines.select("ss_ticket_number", "ss_item_sk", "ss_store_sk", "ss_quantity", "ss_sales_price",
                        "ss_list_price", F.array_join("reasons", ",").alias("reasons"))


def explain_rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of up to three keys (store, item, promotion, ...) among whose sale lines rejected ones stand out."""
    sales = read_table(spark, data_dir, "store_sales")
    keys = [c for c in sales.columns if c.endswith("_sk")]
    judged, _ = quarantine.rejection_reasons(sales, read_table(spark, data_dir, "store"), "ss_store_sk", "s_store_sk",
                                             rule_predicates(spark, data_dir, "STORE_SALES", sales), "orphan_store")
    path = new_run_dir(spark, "judged-sales")  # read three times
    lines = judged.select(*keys, (F.size("reasons") > 0).alias("rejected"))
    lines.write.parquet(path)
    found = patterns.standing_out(spark.read.schema(lines.schema).parquet(path), keys, "rejected")
    return found.withColumnRenamed("n_marked", "n_rejected")


def propose_dependency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales columns that follow from up to three others, such as totals from their parts, as candidates for rules."""
    return dependencies.minimal_dependencies(written(read_table(spark, data_dir, "store_sales").distinct(), "distinct-sales"))


def suggest_column_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """A comment for each undocumented column of the home schema, from the documented column whose values it shares most."""
    return comments.suggest_comments(TableSet.home(spark, data_dir), read_table(spark, data_dir, "catalog_columns"), HOME_SCHEMA, HOME_TABLES)


_KEYS = sorted(c for c in STORE_SALES_COLUMNS if c.endswith("_sk"))
REJECTED_PATTERNS_SQL = f"""
WITH j AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(STORE_SALES_COLUMNS)}) > 1 OR coalesce(ss_quantity <= 0, false)
                  OR coalesce(ss_sales_price > ss_list_price, false)
                  OR (ss_store_sk IS NOT NULL AND ss_store_sk NOT IN (SELECT s_store_sk FROM store)) AS rejected FROM store_sales),
     a AS (SELECT count(*) AS n, count(*) FILTER (rejected) AS r FROM j),
     p AS (SELECT concat_ws(',', {', '.join(f"CASE WHEN grouping({c}) = 0 THEN '{c}=' || coalesce(CAST({c} AS VARCHAR), 'NULL') END" for c in _KEYS)}) AS pattern,
                  count(*) AS n_lines, count(*) FILTER (rejected) AS n_rejected
           FROM j GROUP BY GROUPING SETS ({', '.join('(' + ', '.join(g) + ')' for n in (1, 2, 3) for g in combinations(_KEYS, n))}))
SELECT pattern, n_lines, n_rejected, n_rejected / n_lines AS share, n_rejected / n_lines / (r / n) AS lift
FROM p, a WHERE n_rejected >= 3 AND n_rejected * 200 >= r AND n_rejected * n >= 2 * r * n_lines"""
