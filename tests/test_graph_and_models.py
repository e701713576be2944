"""Reference-graph algorithms against a brute force, and learned models on held-out data."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tessera.jobs import models
from tessera.operators import graph, learn
from tessera.sources.tables import read_table


def _brute_levels(nodes, edges):
    parents = {n: {p for c, p in edges if c == n and p != n} for n in nodes}
    level = {}
    changed = True
    while changed:
        changed = False
        for n in nodes:
            if n not in level and all(p in level for p in parents[n]):
                level[n] = 1 + max((level[p] for p in parents[n]), default=-1)
                changed = True
    return level


def _brute_components(nodes, edges):
    adj = {n: set() for n in nodes}
    for c, p in edges:
        adj[c].add(p)
        adj[p].add(c)
    comp = {}
    for n in sorted(nodes):
        if n in comp:
            continue
        stack, seen = [n], {n}
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            comp[x] = (min(seen), len(seen))
    return comp


def _graph(spark, data_dir):
    nodes, edges = graph.ref_nodes_edges(read_table(spark, data_dir, "model_columns"),
                                         read_table(spark, data_dir, "model_refs"))
    return [r[0] for r in nodes.collect()], [(r[0], r[1]) for r in edges.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_graph_matches_brute_force(spark, folder):
    from tests.conftest import data_root
    d = f"{data_root()}/{folder}"
    nodes, edges = _graph(spark, d)
    level = _brute_levels(nodes, edges)
    got = {r["table_name"]: (r["level"], r["in_cycle"]) for r in models.ref_graph_levels(spark, d).collect()}
    assert got == {n: (level.get(n), n not in level) for n in nodes}
    comp = _brute_components(nodes, edges)
    got = {r["table_name"]: (r["component"], r["size"]) for r in models.ref_graph_components(spark, d).collect()}
    assert got == comp


def test_cycles_are_flagged(spark):
    # a made-up model: A -> B -> C -> A is a cycle, D depends on it, E is standalone
    cols = spark.createDataFrame([("S", t, "ID", 1, "int", True, True, None) for t in "ABCDE"],
                                 "schema_name string, table_name string, column_name string, ordinal int, "
                                 "data_type string, is_pk boolean, not_null boolean, note string")
    refs = spark.createDataFrame([("S", c, ["ID"], "S", p, ["ID"]) for c, p in
                                  [("A", "B"), ("B", "C"), ("C", "A"), ("D", "A"), ("E", "E")]],
                                 "child_schema string, child_table string, child_columns array<string>, "
                                 "parent_schema string, parent_table string, parent_columns array<string>")
    got = {r["table_name"]: (r["level"], r["in_cycle"]) for r in graph.ref_graph_levels(cols, refs).collect()}
    assert got == {"S.A": (None, True), "S.B": (None, True), "S.C": (None, True), "S.D": (None, True),
                   "S.E": (0, False)}


def test_anomalies_are_found_on_held_out_injections(spark):
    # made-up history: 40 cases with steady values, a few runs pushed far away
    rng = random.Random(7)
    rows, injected = [], set()
    start = dt.datetime(2026, 1, 1)
    for c in range(40):
        base = rng.uniform(1, 100)
        for k in range(60):
            t = start + dt.timedelta(days=k, hours=c % 5)
            v = base + rng.gauss(0, base * 0.02)
            if rng.random() < 0.03:
                v = base * 3
                injected.add((f"TC_{c}", t))
            rows.append((f"TC_{c}", t, v, "OK"))
    history = spark.createDataFrame(rows, "case_id string, executed_at timestamp_ntz, value double, status string")
    flagged = {(r["case_id"], r["executed_at"]) for r in learn.value_anomalies(history).where("is_anomaly").collect()}
    recall = len(flagged & injected) / len(injected)
    precision = len(flagged & injected) / max(1, len(flagged))
    assert recall >= 0.95 and precision >= 0.9


def _synthetic_history(spark):
    # made-up history with structure: each case has its own failure propensity
    # and failures tend to persist from one run to the next
    rng = random.Random(11)
    rows, cases = [], []
    start = dt.datetime(2026, 1, 1)
    for c in range(120):
        p = rng.choice([0.03, 0.1, 0.5, 0.8])
        cid = f"TC_{c:03d}"
        cases.append((cid, "CUSTOMER_SCHEMA.T", "COMPLETUDE", "MET_EXH", 1.0, 0.0, 0.0, dt.date(2026, 1, 1), 1))
        ko = False
        for k in range(50):
            ko = rng.random() < (0.85 if ko and p >= 0.5 else p)
            rows.append((cid, start + dt.timedelta(days=k), 1.0 if ko else 0.0, "KO" if ko else "OK"))
    history = spark.createDataFrame(rows, "case_id string, executed_at timestamp_ntz, value double, status string")
    registry = spark.createDataFrame(cases, "case_id string, table_name string, kind string, metric_id string, "
                                            "weight double, "
                                            "low double, high double, created_on date, version_id bigint")
    return history, registry


def test_failure_model_learns_structure_when_there_is_some(spark):
    history, registry = _synthetic_history(spark)
    m = learn.evaluate_failure_model(learn.failure_features(history, registry))
    assert m["n_test"] > 500 and m["auc"] > 0.8


def test_failure_model_is_calibrated_on_delivered_history(spark):
    from tests.conftest import data_root
    d = f"{data_root()}/sf0.01"
    history, registry = read_table(spark, d, "result_history"), read_table(spark, d, "test_cases")
    feats = learn.failure_features(history, registry)
    m = learn.evaluate_failure_model(feats)
    # failures in the delivered history do not depend on the case or its past,
    # so the best a model can do is predict the base rate; it must not do worse
    assert m["brier"] <= m["base_rate"] * (1 - m["base_rate"]) + 0.01
    pred = models.predict_case_failure(spark, d)
    assert pred.count() == pred.select("case_id").distinct().count()
    assert pred.where("p_fail < 0 OR p_fail > 1").count() == 0


def test_failures_are_predicted_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    history, registry = _synthetic_history(spark)
    assert len(learn.predict_next_failure(history, registry).collect()) == 120
