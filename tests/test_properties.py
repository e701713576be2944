"""Property tests of the keyed checks against brute force on random small tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import checks

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
SETTINGS = dict(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(**SETTINGS)
@given(rows=st.lists(st.tuples(keys, keys), max_size=40))
def test_uniqueness_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int")
    got = checks.uniqueness(df, ["a", "b"]).first()
    counts = Counter(r for r in rows if None not in r)
    dup = [n for n in counts.values() if n > 1]
    assert got["total_rows"] == len(rows)
    assert got["duplicated_keys"] == len(dup)
    assert got["surplus_rows"] == sum(n - 1 for n in dup)
    swapped = checks.uniqueness(df, ["b", "a"]).first()
    assert swapped == got


@settings(**SETTINGS)
@given(child=st.lists(keys, max_size=40), parent=st.lists(keys, max_size=15))
def test_orphans_and_unreferenced_match_brute_force(spark, child, parent):
    c = spark.createDataFrame([(k,) for k in child], "k int")
    p = spark.createDataFrame([(k,) for k in parent], "k int")
    parents = {k for k in parent if k is not None}
    children = {k for k in child if k is not None}
    assert checks.orphan_count(c, "k", p, "k").first()[0] == sum(1 for k in child if k is not None
                                                                  and k not in parents)
    assert checks.unreferenced_count(p, "k", c, "k").first()[0] == sum(1 for k in parent if k is None
                                                                        or k not in children)


@settings(**SETTINGS)
@given(values=st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=3)), max_size=40))
def test_fused_and_separate_rule_counts_agree(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    preds = {"neg": "v < 0", "zero": "v = 0", "big": "v NOT IN (0, 1)"}
    fused = checks.rule_violation_counts(df, preds).first().asDict()
    for name, sql in preds.items():
        assert checks.rule_violation_counts(df, {name: sql}).first()[0] == fused[name]
    assert fused["neg"] == sum(1 for v in values if v is not None and v < 0)
    assert fused["big"] == sum(1 for v in values if v is not None and v not in (0, 1))
