"""The whole engine on a model declared for the seven TPC-H tables.

The model, rules and metrics below are built for the test from the tables'
own schemas; the expected totals were worked out by hand from the measures.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tessera.operators import generate
from tessera.plans import pipeline
from tessera.rules import SHIPPED_RULES
from tessera.sinks import registry
from tessera.sinks.store import Warehouse
from tessera.sources.tables import TableSet, column_catalog, read_table

TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem"]
PRIMARY_KEYS = {"region": ["r_regionkey"], "nation": ["n_nationkey"], "customer": ["c_custkey"],
                "supplier": ["s_suppkey"], "part": ["p_partkey"], "orders": ["o_orderkey"],
                "lineitem": ["l_orderkey", "l_linenumber"]}
REFS = [("customer", "c_nationkey", "nation", "n_nationkey"), ("supplier", "s_nationkey", "nation", "n_nationkey"),
        ("orders", "o_custkey", "customer", "c_custkey"), ("lineitem", "l_orderkey", "orders", "o_orderkey")]
SEED_METRICS = [("MET_EXH", "Complétude", "EXH"), ("MET_UNI", "Unicité", "UNI"),
                ("MET_INT", "Intégrité", "INT"), ("MET_TRA", "Traçabilité", "TRA")]


def _model(spark, d):
    cols = []
    for t in TABLES:
        for i, f in enumerate(read_table(spark, d, t).schema.fields, start=1):
            cols.append(("CUSTOMER_SCHEMA", t.upper(), f.name.upper(), i, f.dataType.simpleString(),
                         f.name in PRIMARY_KEYS[t], False, None))
    model_columns = spark.createDataFrame(cols, "schema_name string, table_name string, column_name string, "
                                                "ordinal int, data_type string, is_pk boolean, not_null boolean, "
                                                "note string")
    model_refs = spark.createDataFrame(
        [("CUSTOMER_SCHEMA", c.upper(), [cc.upper()], "CUSTOMER_SCHEMA", p.upper(), [pc.upper()])
         for c, cc, p, pc in REFS],
        "child_schema string, child_table string, child_columns array<string>, parent_schema string, "
        "parent_table string, parent_columns array<string>")
    rules = spark.createDataFrame(
        [(r.rule_id, r.rule_id.replace("_", " "), None, None,
          [("CUSTOMER_SCHEMA", r.table, r.column, r.rule_sql, r.low, r.high)]) for r in SHIPPED_RULES],
        "rule_id string, name string, description string, formula string, targets array<struct<schema_name string, "
        "table_name string, column_name string, rule_sql string, low double, high double>>")
    return model_columns, model_refs, rules


def _catalog(spark, d):
    cat = column_catalog(TableSet.home(spark, d), TABLES)
    from pyspark.sql import functions as F
    return cat.withColumn("comment", F.when(F.col("column_name").endswith("KEY"), F.lit("key column")))


@pytest.mark.parametrize("folder,totals", [("sf0.01", (42, 27, 1)), ("sf0.001", (41, 28, 1))])
def test_seventy_cases(spark, folder, totals):
    from tests.conftest import data_root
    d = f"{data_root()}/{folder}"
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    wh.append("metrics", spark.createDataFrame(
        [(m, n, c, None, None, None) for m, n, c in SEED_METRICS],
        "metric_id string, name string, code string, description string, formula string, updated_at timestamp_ntz"))
    model_columns, model_refs, rules = _model(spark, d)
    now = dt.datetime(2026, 7, 1)
    registry.register_rule_metrics(wh, rules, model_columns, now)
    cases = generate.generate_cases(model_columns, model_refs, rules, wh.read("metrics"), version_id=1,
                                    created_on=now.date())
    inserted = registry.insert_new_cases(wh, cases)
    kinds = {r[0]: r[1] for r in inserted.groupBy("kind").count().collect()}
    assert kinds == {"COMPLETUDE": 8, "UNICITE": 7, "INTEGRITE": 8, "TRACABILITE": 37, "VALIDATION_METIER": 10}
    results = pipeline.run_active_suite(wh, TableSet.home(spark, d), _catalog(spark, d), "CUSTOMER_SCHEMA", 1,
                                        now.date(), now)
    by = {r[0]: r[1] for r in results.groupBy("status").count().collect()}
    assert (by.get("OK", 0), by.get("KO", 0), by.get("ERROR", 0)) == totals
    errors = results.where("status = 'ERROR'").join(inserted, "case_id").select("rule_sql").collect()
    assert [r[0] for r in errors] == ["{column} > t.L_RECEIPTDATE"]
    assert wh.history().count() == 70
