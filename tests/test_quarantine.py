"""Rejected sale lines against a row-by-row version of the rules."""

from __future__ import annotations

from collections import Counter

import pytest

from tessera.jobs import audit
from tessera.operators import checks, quarantine


def test_reasons_of_made_up_rows(spark):
    rows = [(1, 5), (1, 5), (1, 5), (9, 5), (None, -5), (9, -5), (None, None)]
    df = spark.createDataFrame(rows, "k int, v int")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "p int")
    rules = [checks.RulePredicate("low", "v", "{column} < 0"), checks.RulePredicate("low", "v", "{column} < 1"),
             checks.RulePredicate("bad", "v", "sum({column}) > 0"), checks.RulePredicate("a", "k", "{column} = 9")]
    judged, report = quarantine.rejection_reasons(df, parent, "k", "p", rules, "orphan")
    found = Counter((r["k"], r["v"], ",".join(r["reasons"])) for r in judged.collect())
    assert found == Counter([(1, 5, ""), (1, 5, "duplicate"), (1, 5, "duplicate"), (9, 5, "orphan,a"), (None, -5, "low"), (9, -5, "orphan,a,low"), (None, None, "")])
    assert [r["rule_id"] for r in report.where("not evaluable").collect()] == ["bad"]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_rejected_sales(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    sales = [tuple(r) for r in spark.read.parquet(f"{data_dir}/store_sales.parquet").collect()]
    rejected = audit.quarantine_sales_lines(spark, data_dir).collect()
    assert sum("duplicate" in r["reasons"].split(",") for r in rejected) == len(sales) - len(set(sales))
    stores = {r[0] for r in spark.read.parquet(f"{data_dir}/store.parquet").select("s_store_sk").collect()}
    at = spark.read.parquet(f"{data_dir}/store_sales.parquet").columns.index("ss_store_sk")
    assert sum("orphan_store" in r["reasons"].split(",") for r in rejected) == sum(s[at] is not None and s[at] not in stores for s in sales)
