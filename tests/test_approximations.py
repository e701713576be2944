"""Approximate profiles against exact answers, within their stated error bounds."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from tessera.jobs import audit


@pytest.fixture(scope="module", params=["odd", "sf0.01", "sf0.1"])
def folder(request):
    from tests.conftest import data_root
    return f"{data_root()}/{request.param}"


def test_distinct_estimates_within_five_percent(spark, folder):
    exact = {r["column_name"]: (r["distinct_values"], r["non_null"])
             for r in audit.column_profile_store_sales(spark, folder).collect()}
    approx = {r["column_name"]: (r["approx_distinct"], r["non_null"])
              for r in audit.approx_distinct_store_sales(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for col, (d, nn) in exact.items():
        assert approx[col][1] == nn
        assert abs(approx[col][0] - d) <= 0.05 * d, col


def test_quantiles_within_one_percent_of_rank(spark, folder):
    table = pq.read_table(f"{folder}/store_sales.parquet").to_pydict()
    got = {(r["column_name"], r["q"]): r["value"] for r in audit.approx_value_quantiles(spark, folder).collect()}
    for col in audit.SALES_AMOUNT_COLUMNS:
        vals = sorted(float(v) for v in table[col] if v is not None)
        n = len(vals)
        for q in (0.01, 0.5, 0.99):
            v = got[(col, q)]
            # ranks (1-based) holding this value must come within 0.01 * n of q * n
            lo = next(i for i, x in enumerate(vals, 1) if x >= v)
            hi = max(i for i, x in enumerate(vals, 1) if x <= v)
            assert vals[lo - 1] == v
            closest = min(max(q * n, lo), hi)
            assert abs(closest - q * n) <= 0.01 * n


def test_sampled_rates_within_tolerance(spark, folder):
    table = pq.read_table(f"{folder}/store_sales.parquet").to_pydict()
    n = len(table["ss_quantity"])
    bad_q = sum(1 for v in table["ss_quantity"] if v is not None and v <= 0)
    bad_p = sum(1 for s, lp in zip(table["ss_sales_price"], table["ss_list_price"])
                if s is not None and lp is not None and s > lp)
    exact = {"sales_quantity_positive": bad_q / n, "sales_price_below_list": bad_p / n}
    for r in audit.sampled_rule_violation_rate(spark, folder, seed=11).collect():
        p = exact[r["rule_id"]]
        tol = 4 * math.sqrt(p * (1 - p) / (0.01 * n)) + 1 / (0.01 * n)
        if r["sampled_rows"] == 0:
            assert r["rate"] is None
        else:
            assert abs(r["rate"] - p) <= tol
