"""Small hand-made inputs for the corner cases of each operator.

All rows below are made up for the tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import re

import pytest
from pyspark.sql import functions as F

from tessera.functions.kinds import OTHER, UNIQUENESS, classify_kind
from tessera.operators import checks, generate
from tessera.operators import history as hist
from tessera.operators.checks import RulePredicate


def test_completeness_and_uniqueness_of_empty_table(spark):
    df = spark.createDataFrame([], "k bigint, v string")
    c = {r["column_name"]: r for r in checks.completeness(df).collect()}
    assert c["k"]["missing_percent"] == 0.0 and c["v"]["null_rows"] == 0
    u = checks.uniqueness(df, ["k"]).first()
    assert (u["total_rows"], u["duplicated_keys"], u["surplus_rows"], u["duplicate_percent"]) == (0, 0, 0, 0.0)


def test_uniqueness_counts_keys_not_rows_and_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k bigint")
    u = checks.uniqueness(df, ["k"]).first()
    assert (u["total_rows"], u["duplicated_keys"], u["surplus_rows"]) == (6, 1, 2)
    assert u["duplicate_percent"] == pytest.approx(100 / 6)


def test_uniqueness_does_not_depend_on_key_order(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (3, "b")], "x int, y string")
    a = checks.uniqueness(df, ["x", "y"]).first()
    b = checks.uniqueness(df, ["y", "x"]).first()
    assert a == b and a["duplicated_keys"] == 1


def test_orphans_count_rows_and_ignore_null_and_duplicate_parents(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "k bigint")
    assert checks.orphan_count(child, "k", parent, "k").first()["orphan_rows"] == 2
    # parents 1, 1 are referenced; the NULL parent is not
    assert checks.unreferenced_count(parent, "k", child, "k").first()["unreferenced_parents"] == 1


def test_documentation_ratio_blank_and_missing(spark):
    catalog = spark.createDataFrame(
        [("S", "T", "A", "x"), ("S", "T", "B", " "), ("S", "T", "C", ""), ("S", "T", "D", None)],
        "schema_name string, table_name string, column_name string, comment string")
    declared = spark.createDataFrame(
        [(n, "S", "T", n, 0.5) for n in ["A", "B", "C", "D", "E"]],
        "case_id string, schema_name string, table_name string, column_name string, high double")
    got = {r["case_id"]: r["ratio"] for r in checks.documentation_ratio(declared, catalog).collect()}
    assert got == {"A": 0.0, "B": 0.0, "C": 1.0, "D": 1.0, "E": 1.5}


def test_rule_null_is_not_a_violation_and_bad_rules_are_isolated(spark):
    df = spark.createDataFrame([("O",), ("X",), (None,)], "st string")
    preds = [RulePredicate("ok", "st", "{column} NOT IN ('O')"),
             RulePredicate("missing", "st", "{column} > t.no_such_column"),
             RulePredicate("syntax", "st", "{column} NOT IN (")]
    got = {r["rule_key"]: (r["violations"], r["evaluable"]) for r in checks.rule_violations(df, preds).collect()}
    assert got == {"ok": (1, True), "missing": (None, False), "syntax": (None, False)}


def test_fused_rules_scan_the_table_once(spark):
    df = spark.range(100).withColumn("v", F.col("id") % 7)
    plan = checks.rule_violation_counts(df, {"a": "v < 1", "b": "v > 5", "c": "id < 0"})
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        plan.explain(mode="formatted")
    text = out.getvalue()
    assert len(re.findall(r"^\(\d+\) Range", text, re.M)) == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_verdict_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0), (1.0, 0.0, 1.0), (1.5, 0.0, 1.0), (None, 0.0, 1.0)],
                               "value double, low double, high double")
    got = [r["status"] for r in checks.threshold_verdict(df).collect()]
    assert got == ["OK", "OK", "KO", "ERROR"]


def test_metric_classification_order(spark):
    df = spark.createDataFrame([("Communication", "VAL"), ("Tracabilite", None), ("Intégrité", None),
                                (" Complétude ", "xx"), ("Règle", " val_metier ")], "name string, code string")
    got = [r[0] for r in df.select(classify_kind("name", "code")).collect()]
    assert got == [UNIQUENESS, OTHER, "INTEGRITE", "COMPLETUDE", "VALIDATION_METIER"]


IDENTITY_VECTORS = [
    ("COMPLETUDE", "CUSTOMER_SCHEMA.CUSTOMER", "C_CUSTKEY", "MET_EXH", None, None, "EXH",
     "TC_321bda1c5da6db7f7e184dac89b901ef", "EXH-CUSTOMER_SCHEMA-CUSTOMER-C_CUSTKEY-321BDA1C-0"),
    ("UNICITE", "CUSTOMER_SCHEMA.LINEITEM", "L_ORDERKEY,L_LINENUMBER", "MET_UNI", None, None, "UNI",
     "TC_c66f18fca7120375f550ddbf393cb5ed", "UNI-CUSTOMER_SCHEMA-LINEITEM-L_ORDERKEY_L_LINENUMBER-C66F18FC-0"),
    ("INTEGRITE", "CUSTOMER_SCHEMA.ORDERS", "O_CUSTKEY", "MET_INT", "CUSTOMER_SCHEMA.CUSTOMER", "C_CUSTKEY",
     "INT", "TC_dcded1526340d4b86377c7fd0e5f5a7b", "INT-CUSTOMER_SCHEMA-ORDERS-O_CUSTKEY-DCDED152-0"),
    ("VALIDATION_METIER", "CUSTOMER_SCHEMA.CUSTOMER", "C_ACCTBAL", "MET_VAL_POSITIVE_BALANCE", None, None,
     "VAL_METIER", "TC_edd58239284090a063543b2d321d746b", "VAL_METIER-CUSTOMER_SCHEMA-CUSTOMER-C_ACCTBAL-EDD58239-0"),
]


def test_identity_vectors(spark):
    rows = [(v[7], v[0], v[1], v[2], v[3], 1, 1, v[4], v[5]) for v in IDENTITY_VECTORS]
    cases = spark.createDataFrame(rows, "case_id string, kind string, table_name string, column_names string, "
                                        "metric_id string, source_id int, version_id bigint, ref_table string, "
                                        "ref_column string")
    metrics = spark.createDataFrame([(v[3], v[6]) for v in IDENTITY_VECTORS], "metric_id string, code string")
    got = {r["case_id"]: (r["expected_id"], r["expected_name"], r["matches"])
           for r in generate.case_identity(cases, metrics).collect()}
    for v in IDENTITY_VECTORS:
        assert got[v[7]] == (v[7], v[8], True)


REGISTRY = ("case_id string, name string, source_id int, table_name string, column_names string, "
            "metric_id string, origin string, description string, weight double, frequency string, low double, "
            "high double, created_on date, updated_on date, valid_from date, valid_until date, version_id bigint, "
            "kind string, ref_table string, ref_column string, rule_sql string")


def _case(cid, *, version=1, until=None, since=dt.date(1900, 1, 1), low=0.0, high=0.0, kind="COMPLETUDE",
          table="CUSTOMER_SCHEMA.T", cols="A", name=None, created=dt.date(2026, 1, 1), desc="", rule=None,
          ref_table=None, ref_column=None):
    return (cid, name or f"N-{cid}", 1, table, cols, "MET_EXH", "AUTO_GENERER", desc, 1.0, "J", low, high,
            created, None, since, until, version, kind, ref_table, ref_column, rule)


@pytest.fixture()
def metrics(spark):
    return spark.createDataFrame([("MET_EXH", "Complétude", "EXH")], "metric_id string, name string, code string")


# Scan report bodies below are made up for the tests.
REPORTS = [
    (1, '{"scanEndTimestamp": 1704164645, "checks": ['
        '{"outcome": "pass", "resourceAttributes": [{"name": "TST_IDF", "value": "TC_a"}], '
        '"diagnostics": {"metrics": {"z": "7", "b": 3, "a": 2}}},'
        '{"outcome": "error", "attributes": {"TST_IDF": "TC_b"}, "diagnostics": {"value": 5}},'
        '{"outcome": "warn", "definition": "TST_IDF: TC_c"},'
        '{"outcome": null, "definition": "x TST_IDF: \\"TC_d\\""},'
        '{"outcome": "skipped", "attributes": {"TST_IDF": "TC_e"}},'
        '{"outcome": "other", "attributes": {"TST_IDF": "TC_f"}, "diagnostics": {"value": 0}}]}'),
    (2, '{"scanEndTimestamp": 1704164645000, "checks": []}'),
    (3, '{"scanEndTimestamp": "2024-01-02T03:04:05Z"}'),
    (4, '{"scanEndTimestamp": 0, "scanStartTimestamp": "2024-01-02T05:04:05+02:00"}'),
    (5, '{"scanEndTimestamp": "junk", "dataTimestamp": 1704164645}'),
    (6, '{"checks": [ {"outcome": "fail"'),
    (7, '{"checks": ['
        '{"outcome": "fail", "attributes": {"TST_IDF": "TC_x"}, "diagnostics": {"value": 5}},'
        '{"outcome": "PASS", "attributes": {"TST_IDF": "TC_x"}, "diagnostics": {"value": 0}},'
        '{"outcome": "pass", "attributes": {"TST_IDF": "TC_x"}, "diagnostics": {"value": 1}}]}'),
]


@pytest.fixture()
def report_rows(spark):
    received = dt.datetime(2024, 2, 1)
    return spark.createDataFrame([(i, f"f{i}.json", received, b) for i, b in REPORTS],
                                 "report_id bigint, file_name string, received_at timestamp_ntz, body string")


def test_suggested_bounds_match_nearest_rank_with_ties(spark):
    import math
    import random
    from tessera.operators import history as hist
    rng = random.Random(3)
    rows = []
    start = dt.datetime(2026, 1, 1)
    for c in range(30):
        n = rng.choice([5, 19, 20, 57, 300, 1200])
        for k in range(n):
            v = float(rng.choice([0, 0, 1, 2.5, -3]) if c % 3 == 0 else round(rng.gauss(0, 10), 1))
            rows.append((f"TC_{c}", start + dt.timedelta(minutes=k), v, rng.choice(["OK", "KO", "ERROR"])))
    # made-up history with heavy ties, negative values and unjudged runs
    history = spark.createDataFrame(rows, "case_id string, executed_at timestamp_ntz, value double, status string")
    got = {r["case_id"]: (r["n_values"], r["low"], r["high"]) for r in hist.suggest_bounds(history).collect()}
    want = {}
    for c in {r[0] for r in rows}:
        vals = sorted({(r[1], r[2], r[3]) for r in rows if r[0] == c and r[3] in ("OK", "KO")})
        v = sorted(x[1] for x in vals)
        if len(v) >= 20:
            want[c] = (len(v), v[math.ceil(0.01 * len(v)) - 1], v[math.ceil(0.99 * len(v)) - 1])
    assert got == want


def test_bounds_where_one_value_dominates(spark):
    """Ranks found by running counts agree with sorted values."""
    values = {"busy": [0.0] * 900 + [float(i % 37 - 5) for i in range(300)], "even": [i / 7 for i in range(50)], "few": [1.0] * 19}
    start = dt.datetime(2026, 1, 1)
    rows = [(case, start + dt.timedelta(minutes=i), v, "OK") for case, found in values.items() for i, v in enumerate(found)]
    history = spark.createDataFrame(rows, "case_id string, executed_at timestamp_ntz, value double, status string")
    rank = lambda found, q: sorted(found)[math.ceil(q * len(found)) - 1]
    got = {r["case_id"]: (r["n_values"], r["low"], r["high"]) for r in hist.suggest_bounds(history).collect()}
    assert got == {c: (len(v), rank(v, 0.01), rank(v, 0.99)) for c, v in values.items() if c != "few"}
