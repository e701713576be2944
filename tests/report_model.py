"""A row-by-row Python model of scan-report normalisation, for testing the Spark jobs."""

from __future__ import annotations

import datetime as _dt
import json
import re

import pyarrow.parquet as pq

STATUS = {"PASS": "OK", "FAIL": "KO", "WARN": "KO", "SKIPPED": "NOT_EVALUATED",
          "OK": "OK", "KO": "KO", "NOT_EVALUATED": "NOT_EVALUATED", "ERROR": "ERROR"}
RANK = {"OK": 0, "KO": 1, "NOT_EVALUATED": 2, "ERROR": 3}


def load(data_dir):
    return pq.read_table(f"{data_dir}/scan_reports.parquet").to_pylist()


def parse(body):
    try:
        d = json.loads(body)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def timestamp_of(v):
    if _number(v):
        if v == 0:
            return None
        secs = v / 1000.0 if v > 1e12 else v
        return _dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=round(secs * 1_000_000))
    if isinstance(v, str) and re.match(r"^\d{4}-\d{2}-\d{2}", v):
        try:
            t = _dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        except ValueError:
            return None
        if t.tzinfo is not None:
            t = t.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return t
    return None


def report_time(doc):
    for f in ("scanEndTimestamp", "scanStartTimestamp", "dataTimestamp"):
        t = timestamp_of(doc.get(f))
        if t is not None:
            return t
    return None


def _text(v):
    if isinstance(v, str):
        return v
    if _number(v):
        return str(v)
    return None


def case_id(chk):
    for item in chk.get("resourceAttributes") or []:
        if isinstance(item, dict) and item.get("name") == "TST_IDF":
            val = _text(item.get("value"))
            if val:
                return val
    attrs = chk.get("attributes")
    if isinstance(attrs, dict):
        val = _text(attrs.get("TST_IDF"))
        if val:
            return val
    d = chk.get("definition")
    if isinstance(d, str):
        m = re.search(r'TST_IDF:\s*"([^"]+)"', d)
        if m:
            return m.group(1)
    return None


def status_of(chk):
    o = chk.get("outcome")
    o = o if isinstance(o, str) else None
    return STATUS.get(o.upper(), "ERROR") if o is not None else "ERROR"


def _num_or_bool(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if _number(v):
        return float(v)
    return None


def value_of(chk, status):
    if status in ("ERROR", "NOT_EVALUATED"):
        return None
    diag = chk.get("diagnostics") or {}
    if diag.get("value") is not None:
        return _num_or_bool(diag["value"])
    for v in (diag.get("metrics") or {}).values():
        x = _num_or_bool(v)
        if x is not None:
            return x
    return None


def checks(rows):
    """(row index, report_id, pos, check, report time or fallback) for every check of parsable reports."""
    for i, r in enumerate(rows):
        doc = parse(r["body"])
        if doc is None:
            continue
        t = report_time(doc) or r["received_at"]
        cl = doc.get("checks")
        if not isinstance(cl, list):
            continue
        for pos, chk in enumerate(cl):
            yield i, r["report_id"], pos, chk, t
