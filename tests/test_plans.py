"""Physical-plan properties: shared scans, no Python UDFs, partition independence."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from tessera.jobs import audit, history
from tessera.operators import checks, suite
from tessera.sources.tables import TableSet


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_suite_checks_of_one_table_share_a_scan(spark, sf0001):
    tables = TableSet.home(spark, sf0001)
    customer = tables.get("CUSTOMER_SCHEMA", "CUSTOMER")
    defs = [
        {"case_id": "a", "kind": "COMPLETUDE", "column_names": "C_NAME", "t_rule_sql": None},
        {"case_id": "b", "kind": "COMPLETUDE", "column_names": "C_ACCTBAL", "t_rule_sql": None},
        {"case_id": "c", "kind": "VALIDATION_METIER", "column_names": "C_ACCTBAL", "t_rule_sql": "{column} < 0"},
        {"case_id": "d", "kind": "VALIDATION_METIER", "column_names": "C_MKTSEGMENT",
         "t_rule_sql": "{column} NOT IN ('AUTOMOBILE')"},
    ]
    parts, bad = suite._table_parts(customer, defs)
    assert bad == [] and len(parts) == 1
    text = plan_text(parts[0].frame)
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(audit.uniqueness_lineitem(spark, sf0001))
    assert "ReadSchema: struct<l_orderkey:bigint,l_linenumber:int>" in text
    text = plan_text(checks.orphan_count(spark.read.parquet(f"{sf0001}/lineitem.parquet"), "l_orderkey",
                                         spark.read.parquet(f"{sf0001}/orders.parquet"), "o_orderkey"))
    assert "PushedFilters: [IsNotNull(l_orderkey)]" in text


@pytest.mark.parametrize("n", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(spark, sf0001, n):
    sales = spark.read.parquet(f"{sf0001}/store_sales.parquet").repartition(n)
    base = spark.read.parquet(f"{sf0001}/store_sales.parquet")
    key = ["ss_ticket_number", "ss_item_sk"]
    assert checks.uniqueness(sales, key).first() == checks.uniqueness(base, key).first()
    a = sorted(checks.completeness(sales).collect())
    b = sorted(checks.completeness(base).collect())
    assert a == b
    assert checks.rule_violation_counts(sales, {"v": "ss_quantity <= 0"}).first() == \
        checks.rule_violation_counts(base.where(F.lit(True)), {"v": "ss_quantity <= 0"}).first()
