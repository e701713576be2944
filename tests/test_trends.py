"""Measure shifts, coverage over time, patterns of rejection and the suite's report, against SQL and plain loops."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest

from tessera.jobs import audit, history
from tessera.operators.history import failing_since, runs
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [(history.find_measure_shifts, history.MEASURE_SHIFTS_SQL), (history.case_coverage_timeline, history.CASE_COVERAGE_SQL),
         (audit.explain_rejected_sales, audit.REJECTED_PATTERNS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    data_dir = f"{data_root()}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_failing_since_equals_a_plain_loop(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/result_history.parquet")
    rows = sorted(map(tuple, runs(stored).select("case_id", "executed_at", "status").collect()))
    expected = {}
    for case, its in groupby(rows, key=lambda r: r[0]):
        since = None
        for _, at, status in its:
            since = (since or at) if status == "KO" else None
        if since:
            expected[case] = since
    assert {r["case_id"]: r["since"] for r in failing_since(stored).collect()} == expected
