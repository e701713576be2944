"""Jobs around the loading of the audited tables: releasing days, keeping keys unique and references whole.

Every job takes ``(spark, data_dir)``, writes below the shared checkpoint
folder and to tables of the session catalog whose names it makes up, and
returns what it found.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.jobs.audit import HOME_REFERENCES, rule_predicates
from tessera.operators import checks
from tessera.session import new_run_dir
from tessera.sinks import parents, releases
from tessera.sinks.seen_keys import SeenKeys
from tessera.sources.tables import read_table

DAY = "ss_sold_date_sk"


def _new_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def release_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales, publish the days that pass their checks and hold the others back.

    A day passes with at most 2 % of its lines lacking a store or quantity and
    at most 0.5 % breaking a rule.  A rule that can't be evaluated rejects
    nothing.
    """
    sales = read_table(spark, data_dir, "store_sales")
    predicates = rule_predicates(spark, data_dir, "STORE_SALES", sales)
    missing = F.col("ss_store_sk").isNull() | F.col("ss_quantity").isNull()

    def load(usable: list[checks.RulePredicate]) -> DataFrame:
        broken = F.greatest(F.lit(False), F.lit(False), *[F.coalesce(F.expr(p.expression()), F.lit(False)) for p in usable])
        return releases.release_days(sales.alias("t"), DAY, missing, broken, new_run_dir(spark, "sales-days"),
                                     _new_name("published_sales"), _new_name("held_sales"))

    resolved = [p for p, e in zip(predicates, checks.analyse_predicates(sales, predicates), strict=True) if e is not None]
    try:
        return load(resolved)
    except checks.EXPRESSION_ERRORS:  # a rule failed on some row: find it, and load without it
        tried = checks.rule_violations(sales, [checks.RulePredicate(str(i), p.column, p.rule_sql) for i, p in enumerate(resolved)])
        return load([resolved[int(r["rule_key"])] for r in tried.where("evaluable").collect()])


RELEASED_DAYS_SQL = """
SELECT *, n_missing * 1000 <= 20 * n_lines AND n_violating * 1000 <= 5 * n_lines AS released
FROM (SELECT ss_sold_date_sk, count(*) AS n_lines, count(*) FILTER (ss_store_sk IS NULL OR ss_quantity IS NULL) AS n_missing,
             count(*) FILTER (ss_quantity <= 0 OR ss_sales_price > ss_list_price) AS n_violating
      FROM store_sales GROUP BY ss_sold_date_sk)"""


def track_sales_line_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sales lines and duplicated keys there were after each day's load.

    All days but the last are added together, then the last one as a daily job
    would add it: from its own lines and the stored keys.
    """
    sales = read_table(spark, data_dir, "store_sales").select(DAY, "ss_ticket_number", "ss_item_sk")
    keys = SeenKeys(spark, _new_name("sales_keys"), ["ss_ticket_number", "ss_item_sk"], new_run_dir(spark, "sales-keys"))
    last = sales.agg(F.max(DAY)).first()[0]
    if last is not None:
        keys.add(sales.where(F.col(DAY) < last), DAY)
        keys.add(sales.where(F.col(DAY) == last), DAY)
    keys.add(sales.where(F.col(DAY).isNull()), DAY)
    return keys.progress().withColumnRenamed("load", DAY)


TRACKED_UNIQUENESS_SQL = """
WITH lines AS (SELECT ss_sold_date_sk, ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL
                      AND row_number() OVER (PARTITION BY ss_ticket_number, ss_item_sk ORDER BY ss_sold_date_sk NULLS LAST) = 2 AS second
               FROM store_sales),
     days AS (SELECT ss_sold_date_sk, count(*) AS n_rows, count(*) FILTER (second) AS new_duplicated_keys FROM lines GROUP BY ss_sold_date_sk),
     totals AS (SELECT *, CAST(sum(n_rows) OVER so_far AS BIGINT) AS total_rows, CAST(sum(new_duplicated_keys) OVER so_far AS BIGINT) AS duplicated_keys
                FROM days WINDOW so_far AS (ORDER BY ss_sold_date_sk NULLS LAST))
SELECT *, 100.0 * duplicated_keys / total_rows AS duplicate_percent FROM totals"""


def restore_missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a placeholder for every key that children use and their parent table lacks, and check all references again."""
    store = parents.ReferenceStore(spark, _new_name("references"), new_run_dir(spark, "references"))
    keys = {parent: column for _, _, parent, column in HOME_REFERENCES}
    tables = {parent: read_table(spark, data_dir, parent) for parent in keys}
    for ref in HOME_REFERENCES:
        store.store_keys(ref, read_table(spark, data_dir, ref[0]))
    path = new_run_dir(spark, "missing-parents")
    found = store.missing(HOME_REFERENCES, tables)
    found.write.parquet(path)
    missing = spark.read.schema(found.schema).parquet(path)
    for parent, column in keys.items():
        store.store_parent(parent, column, tables[parent], missing)
    left = {ref: store.orphans(ref).first()[0] for ref in HOME_REFERENCES}
    if any(left.values()):
        raise RuntimeError(f"references still lack parents: {left}")
    return missing


MISSING_PARENTS_SQL = """
SELECT parent_table, parent_key, count(*) AS n_rows, string_agg(DISTINCT child_table, ',' ORDER BY child_table) AS child_tables
FROM (""" + "\n      UNION ALL ".join(
    f"SELECT '{parent}' AS parent_table, CAST({column} AS BIGINT) AS parent_key, '{child}' AS child_table FROM {child} "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)"
    for child, column, parent, key in HOME_REFERENCES) + """)
GROUP BY parent_table, parent_key"""
