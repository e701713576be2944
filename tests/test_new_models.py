"""Upgrading a model version, and finding references in tables without a model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.jobs import audit
from tessera.operators import discover, releases
from tessera.plans import pipeline
from tessera.session import new_run_dir
from tessera.sinks.store import Warehouse
from tessera.sources.tables import TableSet, read_table


def test_compared_cases(spark):
    schema = ("case_id string, kind string, table_name string, column_names string, metric_id string, ref_table string, "
              "ref_column string, rule_sql string, low double, high double, weight double, frequency string")
    row = lambda i, kind, table, cols, metric="M", ref=None, col=None, sql=None, high=0.0: (i, kind, table, cols, metric, ref, col, sql, 0.0, high, 1.0, "J")
    old = spark.createDataFrame([
        row("1", None, " s.t ", "b, a"), row("2", "UNICITE", "S.T", "A", high=1.0), row("3", "UNICITE", "S.GONE", "A"),
        row("4", "INTEGRITE", "S.T", "A", ref="s.p", col=None), row("5", None, "S.T", "A", "UNKNOWN METRIC"),
        row("6", "VALIDATION_METIER", "S.T", "A", "MET_VAL_R1", sql="x")], schema)
    new = spark.createDataFrame([
        row("a", "UNICITE", "S.T", "A,B"), row("b", "UNICITE", "S.T", "A"), row("c", "UNICITE", "S.NEW", "A"),
        row("d", "INTEGRITE", "S.T", "A", ref="S.P", col="UNKNOWN"), row("e", "VALIDATION_METIER", "S.T", "A", "MET_VAL_R1", sql="y")], schema)
    metrics = spark.createDataFrame([("M", "Unicité", "UNI")], "metric_id string, name string, code string")
    found = {(r.kind, r.table_name, r.column_names, r.target): (r.state, r.weight) for r in releases.compare_cases(old, new, metrics).collect()}
    assert found == {
        ("UNICITE", "S.T", "A,B", None): ("same", 1.0), ("UNICITE", "S.T", "A", None): ("changed", 1.0),
        ("UNICITE", "S.GONE", "A", None): ("retired", None), ("UNICITE", "S.NEW", "A", None): ("added", 1.0),
        ("INTEGRITE", "S.T", "A", "S.P.UNKNOWN"): ("same", 1.0), (None, "S.T", "A", None): ("retired", None),
        ("VALIDATION_METIER", "S.T", "A", "R1"): ("changed", 1.0)}


def test_discovered_references(spark, sf0001):
    tables = {"p": [(1, 7), (2, 7), (3, None)], "c": [(1, 1), (1, 9), (None, 2)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, "id int, other long").createOrReplaceTempView(name)
    found = {tuple(r) for r in discover.discover_references(TableSet.from_catalog(spark), "CUSTOMER_SCHEMA", [*tables, "missing"]).collect()}
    columns = {(t, c): [r[i] for r in rows] for t, rows in tables.items() for i, c in enumerate(("id", "other"))}
    expected = set()
    for column, values in columns.items():
        for key, held in columns.items():
            values = [v for v in values if v is not None]
            hits = [v for v in values if v in held]
            if key != column and None not in held and len(set(held)) == len(held) and hits:
                expected.add((*column, *key, len(values), len(hits), len(hits) / len(values), len(set(held) - set(values))))
    assert found == expected and expected
    home = {(r.table_name, r.column_name, r.key_table, r.key_column): r.share for r in audit.discover_references(spark, sf0001).collect()}
    assert home["lineitem", "l_orderkey", "orders", "o_orderkey"] > 0.9


def test_composite_reference(spark):
    """Single columns match everywhere, pairs don't."""
    child = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (None, 1)], "a int, b int")
    parent = spark.createDataFrame([(1, 1), (2, 2), (2, None)], "x int, y int")
    tables = TableSet(spark, frames={("S", "C"): child, ("S", "P"): parent}, home_schema="S")
    wh = Warehouse(spark, new_run_dir(spark, "references"))
    wh.append("metrics", spark.createDataFrame([("M", "Intégrité", "INT")], "metric_id string, name string, code string")
              .withColumns({c: F.lit(None) for c in ("description", "formula", "updated_at")}))
    refs = spark.createDataFrame([("S", "C", ["a", "b"], "S", "P", ["x", "y"]), ("S", "C", ["a"], "S", "NONE", ["x"])],
                                 "child_schema string, child_table string, child_columns array<string>, "
                                 "parent_schema string, parent_table string, parent_columns array<string>")
    rows = pipeline.check_references(wh, tables, refs, dt.datetime(2026, 1, 1)).collect()
    found = {r.direction: (r.table_name, r.column_names, r.n_rows, r.value, r.status) for r in rows if r.status != "ERROR"}
    assert len(rows) == 4 and found == {"forward": ("S.C", "A,B", 4, 2, "KO"), "reverse": ("S.P", "X,Y", 3, 1, "KO")}
