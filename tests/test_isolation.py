"""One faulty rule, case or report leaves the others right; merges leave other days alone.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tessera.functions.names import norm
from tessera.operators import checks, generate, graph, history, suite
from tessera.operators.checks import RulePredicate
from tessera.session import new_run_dir
from tessera.sinks import registry
from tessera.sinks.store import Warehouse
from tessera.sources.tables import TableSet

FAULTY = ["sum({column}) < 0", "row_number() over (order by {column}) > 1", "rand() < 0.5", "explode(array({column})) > 0",
          "{column} / 0 > 1", "no_such_column > 1", "{column} +", "{column} + 1"]


def test_faulty_rules_stand_alone(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "k int")
    rules = [RulePredicate("good", "k", "{column} < 0"), *(RulePredicate(sql, "k", sql) for sql in FAULTY)]
    found = {r["rule_key"]: (r["violations"], r["evaluable"]) for r in checks.rule_violations(df, rules).collect()}
    assert found == {"good": (1, True), **{sql: (None, False) for sql in FAULTY}}


def test_an_outage_is_no_faulty_rule(spark):
    path = new_run_dir(spark, "lost")
    spark.range(5).write.parquet(path)
    df = spark.read.parquet(path)
    missing = df.withColumn("id", F.col("id") + F.lit(0))
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(files, True)  # written above
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        checks.rule_violations(missing, [RulePredicate("r", "id", "{column} < 0")]).collect()


def test_cases_that_share_an_id_are_judged_apart(spark, sf0001):
    cases = spark.read.parquet(f"{sf0001}/test_cases.parquet").limit(0)
    rows = [("same", "CUSTOMER_SCHEMA.NATION", "N_NAME", "COMPLETUDE", None), ("same", "CUSTOMER_SCHEMA.NATION", "N_NATIONKEY", "VALIDATION_METIER", "{column} >= 20")]
    wanted = spark.createDataFrame(rows, "case_id string, table_name string, column_names string, kind string, rule_sql string")
    cases = (cases.unionByName(wanted, allowMissingColumns=True).withColumn("low", F.lit(0.0)).withColumn("high", F.lit(0.0))
             .withColumn("t_rule_sql", F.col("rule_sql")).withColumn("t_ref_table", F.lit(None).cast("string"))
             .withColumn("t_ref_column", F.lit(None).cast("string")))
    catalog = spark.read.parquet(f"{sf0001}/catalog_columns.parquet")
    found = suite.run_suite(cases, TableSet.home(spark, sf0001), catalog, dt.datetime(2026, 1, 1)).collect()
    assert sorted((r["case_id"], r["kind"], r["value"], r["status"]) for r in found) == [
        ("same", "COMPLETUDE", 0.0, "OK"), ("same", "VALIDATION_METIER", 5.0, "KO")]


DAY = dt.datetime(2024, 1, 15)
TIMES = [("2024-01-15", DAY), ("2024-01-15T10:00:00 Europe/Paris", None), ("2024-01-15T10:00:00+02:00", DAY.replace(hour=8)),
         ("2024-01-15 10:00-0130", DAY.replace(hour=11, minute=30)), ("2024-01-15T10:00:00.5Z", DAY.replace(hour=10, microsecond=500000)),
         ("2024-13-45", None), (1e20, None), (-1e30, None), (1705276800, DAY), (1705276800000, DAY), (0, None), ("junk", None)]


def test_a_merge_rewrites_only_its_days(spark):
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    schema = "case_id string, executed_at timestamp_ntz, value double, status string"
    rows = lambda *days: spark.createDataFrame([(c, dt.datetime(2026, 1, d), float(v), "OK") for c, d, v in days], schema)
    registry.upsert_results(wh, rows(("a", 1, 1), ("a", 2, 1), ("b", 2, 1)))
    before = wh.history_versions()
    merged = registry.upsert_results(wh, rows(("a", 2, 7), ("a", 3, 1)), tag="batch")
    after = wh.history_versions()
    assert before[dt.date(2026, 1, 1)] == after[dt.date(2026, 1, 1)] and before[dt.date(2026, 1, 2)] != after[dt.date(2026, 1, 2)]
    assert sorted((r[0], r[1].day, r[2]) for r in merged.collect()) == [("a", 1, 1.0), ("a", 2, 7.0), ("a", 3, 1.0), ("b", 2, 1.0)]
    assert wh.is_committed("batch") and not wh.is_committed("other")


def test_a_version_that_was_never_logged_is_not_read(spark, monkeypatch):
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    one = spark.createDataFrame([("a", DAY, 1.0, "OK")], "case_id string, executed_at timestamp_ntz, value double, status string")
    registry.upsert_results(wh, one)
    with monkeypatch.context() as patch:
        patch.setattr(spark.__class__, "createDataFrame", lambda *_: (_ for _ in ()).throw(OSError("interrupted")))
        with pytest.raises(OSError, match="interrupted"):
            registry.upsert_results(wh, one.withColumn("value", F.lit(2.0)))
    assert [r["value"] for r in wh.history().collect()] == [1.0]
    assert [r["value"] for r in registry.upsert_results(wh, one.withColumn("value", F.lit(2.0))).collect()] == [2.0]


def test_rule_metrics_never_measure_structure(spark):
    columns = spark.createDataFrame([("S", "T", "A", 1, "int", True, True, None)], "schema_name string, table_name string, column_name string, ordinal int, data_type string, is_pk boolean, not_null boolean, note string")
    refs = spark.createDataFrame([], "child_schema string, child_table string, child_columns array<string>, parent_schema string, parent_table string, parent_columns array<string>")
    rules = spark.createDataFrame([], "rule_id string, name string, description string, formula string, targets array<struct<schema_name string, table_name string, column_name string, rule_sql string, low double, high double>>")
    metrics = spark.createDataFrame([("MET_VAL_X", "Complétude des codes", None)], "metric_id string, name string, code string")
    assert generate.generate_cases(columns, refs, rules, metrics, 1).count() == 0


def test_weightless_tables_have_no_score(spark):
    runs = spark.createDataFrame([("a", DAY, 1.0, "OK")], "case_id string, executed_at timestamp_ntz, value double, status string")
    cases = spark.createDataFrame([("a", "S.T", 0.0)], "case_id string, table_name string, weight double")
    defaults = {"kind": "string", "version_id": "bigint", "created_on": "date", "low": "double", "high": "double", "valid_from": "date", "valid_until": "date", "metric_id": "string", "name": "string", "updated_on": "date"}
    cases = cases.select("*", *(F.lit(None).cast(t).alias(c) for c, t in defaults.items()))
    assert [r["score"] for r in history.daily_table_score(runs, cases).collect()] == [None]


def test_names_lose_all_white_space_around_them(spark):
    assert spark.createDataFrame([("\xa0 a b \t",)], "n string").select(norm("n")).first()[0] == "A B"


def test_long_reference_chains_get_their_levels(spark):
    columns = spark.createDataFrame([("S", "T0")], "schema_name string, table_name string")
    refs = spark.createDataFrame([("S", f"T{i + 1}", "S", f"T{i}") for i in range(6)], "child_schema string, child_table string, parent_schema string, parent_table string")
    assert {r["table_name"]: r["level"] for r in graph.ref_graph_levels(columns, refs).collect()} == {f"S.T{i}": i for i in range(7)}
