"""Case selection and triage against a row-by-row Python version of the same rules."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from tessera.jobs import cases

IDENT = re.compile(r"^[A-Za-z0-9_]+$")
TARGET = re.compile(r"sur ([A-Za-z0-9_]+)\.([A-Za-z0-9_]+)\.([A-Za-z0-9_]+) de r[ée]f[ée]rence", re.I)
KINDS = [("COMPLETUDE", ["compl"], ["EXH"]), ("UNICITE", ["unic"], ["UNI", "UNQ"]),
         ("TRACABILITE", ["traç"], ["TRA"]), ("INTEGRITE", ["intégr", "integr"], ["INT", "FK", "REF"]),
         ("VALIDATION_METIER", ["validation"], ["VAL", "VAL_METIER", "VAL_FORMAT"])]


def classify(name, code):
    n = (name or "").strip().lower()
    c = (code or "").strip().upper()
    for kind, frags, codes in KINDS:
        if c in codes or any(f in n for f in frags):
            return kind
    return "AUTRE"


def latest(folder, version=1, as_of=dt.date(2026, 7, 1)):
    metrics = {m["metric_id"]: m for m in pq.read_table(f"{folder}/metrics.parquet").to_pylist()}
    rows = []
    for r in pq.read_table(f"{folder}/test_cases.parquet").to_pylist():
        if r["metric_id"] not in metrics or r["origin"] != "AUTO_GENERER" or r["version_id"] != version:
            continue
        if not r["table_name"].strip().upper().startswith("CUSTOMER_SCHEMA."):
            continue
        if r["valid_until"] is not None and not r["valid_until"] > as_of:
            continue
        m = metrics[r["metric_id"]]
        rows.append({**r, "kind": r["kind"] or classify(m["name"], m["code"])})
    best = {}
    for r in rows:
        key = (r["name"], r["table_name"], r["column_names"], r["metric_id"])
        rank = (r["created_on"] is not None, r["created_on"] or dt.date.min, r["case_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return [r for _, r in best.values()]


def triage(r):
    desc = r["description"] or ""
    m = TARGET.search(desc)
    ref_table = r["ref_table"] or (f"{m.group(1)}.{m.group(2)}" if m else None)
    ref_column = r["ref_column"] or (m.group(3) if m else None)
    rule = r["rule_sql"]
    if rule is None and "RULE_SQL:" in desc:
        rule = desc[desc.index("RULE_SQL:") + len("RULE_SQL:"):].strip() or None
    table = (r["table_name"] or "").strip()
    parts = table.split(".")
    cols = [c.strip() for c in (r["column_names"] or "").split(",")]
    targets = ((ref_table or "").split(".") + [ref_column or ""]) if r["kind"] == "INTEGRITE" else []
    if r["low"] is None or r["high"] is None:
        return "fatal", "null bound"
    if any(p and not IDENT.match(p) for p in parts + cols + targets):
        return "fatal", "bad identifier"
    if table == "":
        return "skipped", "no table"
    if (r["column_names"] or "").strip() == "":
        return "skipped", "no column"
    if r["kind"] == "INTEGRITE" and (not ref_table or not ref_column):
        return "skipped", "no target"
    if r["kind"] == "VALIDATION_METIER" and not (rule or "").strip():
        return "skipped", "no rule"
    if r["kind"] == "AUTRE":
        return "skipped", "unknown kind"
    if r["kind"] == "TRACABILITE" and len(parts) < 2:
        return "skipped", "no schema"
    return "runnable", None


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_triage_matches_python_rules(spark, name):
    from tests.conftest import data_root
    folder = f"{data_root()}/{name}"
    want = sorted((r["case_id"], r["kind"], *triage(r)) for r in latest(folder))
    got = sorted(tuple(r) for r in cases.triage_cases(spark, folder).collect())
    assert got == want
