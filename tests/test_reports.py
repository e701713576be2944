"""Report jobs against a row-by-row Python model of the same rules."""

from __future__ import annotations

import pytest
from tests import report_model as m
from tests.oracle import _key, _norm


def _string(chk, key):
    v = chk.get(key)
    return v if isinstance(v, str) else None


def rows_of(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def expected(rows, cols):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def data(request):
    from tests.conftest import data_root
    d = f"{data_root()}/{request.param}"
    return d, m.load(d)


def test_ingest_matches_a_row_by_row_merge(spark, data):
    import math
    import tempfile

    import pyarrow.parquet as pq

    from tessera.plans import pipeline
    from tessera.sinks.store import Warehouse
    from tessera.sources.tables import read_table
    d, rows = data
    best = {}
    for i, rid, pos, chk, t in m.checks(rows):
        cid = m.case_id(chk)
        if cid is None:
            continue
        st = m.status_of(chk)
        cand = ((m.RANK[st], pos, rid), (cid, t, m.value_of(chk, st), st))
        k = (cid, t)
        if k not in best or cand[0] < best[k][0]:
            best[k] = cand
    history = pq.read_table(f"{d}/result_history.parquet").to_pylist()
    kept = {}
    for h in history:
        if (h["case_id"], h["executed_at"]) in best:
            continue
        v = h["value"]
        key = (h["case_id"], h["executed_at"], "NaN" if isinstance(v, float) and math.isnan(v) else v, h["status"])
        kept[key] = key
    want = list(kept.values()) + [c[1] for c in best.values()]
    wh = Warehouse.over(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"), d)
    got = pipeline.ingest_scan_reports(wh, read_table(spark, d, "scan_reports"))
    cols = ["case_id", "executed_at", "value", "status"]
    assert rows_of(got, cols) == expected(want, cols)
