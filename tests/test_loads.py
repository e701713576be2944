"""Releases, key tracking and placeholders: against SQL, step by step on made-up rows, and by their plans."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tessera.jobs import audit, loads
from tessera.session import new_run_dir
from tessera.sinks import parents, releases
from tessera.sinks.seen_keys import SeenKeys
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(loads.release_sales_days, loads.RELEASED_DAYS_SQL), (loads.track_sales_line_uniqueness, loads.TRACKED_UNIQUENESS_SQL),
                                     (loads.restore_missing_parents, loads.MISSING_PARENTS_SQL)], ids=["release", "track", "restore"])
def test_matches_sql(spark, folder, job, sql):
    data_dir = f"{data_root()}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def name_of(label):
    return f"{label}_{uuid.uuid4().hex[:8]}"


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def released(spark, rows, published, held):
    """Load made-up ``(day, v)`` lines; null is missing, a negative value breaks the rule."""
    lines = spark.createDataFrame(rows, "day int, v int")
    found = releases.release_days(lines, "day", F.col("v").isNull(), F.col("v") < 0, new_run_dir(spark, "test-release"), published, held)
    return {r["day"]: tuple(r)[1:] for r in found.collect()}


def test_days_are_released_held_and_replaced(spark):
    published, held = name_of("published"), name_of("held")
    lines = lambda name: sorted(map(tuple, spark.table(name).select("v", "day").collect()), key=str)
    exact = [(1, None)] + [(1, 5)] * 49  # just within the limit
    assert released(spark, [*exact, (2, -1), (2, 3), (None, 4)], published, held) == {1: (50, 1, 0, True), 2: (2, 0, 1, False), None: (1, 0, 0, True)}
    assert len(lines(published)) == 51 and lines(held) == [(-1, 2), (3, 2)]
    assert released(spark, [(2, 7), (1, -1), (3, 1)], published, held)[2] == (1, 0, 0, True)
    assert lines(published) == [(1, 3), (4, None), (7, 2)] and lines(held) == [(-1, 1)]
    broken = spark.createDataFrame([(2, 1), (9, 0)], "day int, v int")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        releases.release_days(broken, "day", F.lit(False), F.expr("1 / v > 0"), new_run_dir(spark, "test-release"), published, held)
    assert lines(published) == [(1, 3), (4, None), (7, 2)]


def test_days_beyond_the_sketch_are_counted_from_files(spark, monkeypatch):
    monkeypatch.setattr(releases, "MOST_DAYS", 10)
    found = released(spark, [(i % 500, i % 3 - 1) for i in range(3000)], name_of("published"), name_of("held"))
    assert found == {d: (6, 0, 2, False) for d in range(500)}


def test_keys_are_tracked_load_by_load(spark):
    rows = [(1, 1, 1), (1, 1, 2), (2, 1, 1), (2, 3, 3), (2, 3, 3), (2, 3, 3), (3, 1, 1), (3, None, 1), (3, None, 1), (None, 1, 2)]  # made up
    lines = spark.createDataFrame(rows, "day int, a int, b int")
    step, whole = (SeenKeys(spark, name_of("keys"), ["a", "b"], new_run_dir(spark, "test-keys"), 4) for _ in range(2))
    for day in (F.col("day") == 1, F.col("day") == 2, F.col("day") == 3, F.col("day").isNull()):
        step.add(lines.where(day), "day")
    whole.add(lines, "day")
    expected = [(1, 2, 0, 2, 0, 0.0), (2, 4, 2, 6, 2, 100 * 2 / 6), (3, 3, 0, 9, 2, 100 * 2 / 9), (None, 1, 1, 10, 3, 30.0)]
    assert [tuple(r) for r in step.progress().collect()] == [tuple(r) for r in whole.progress().collect()] == expected
    assert exchanges(step._seen()) == 0


def test_placeholders_give_way_to_real_rows(spark):
    # Made-up parents and children.
    parent = spark.createDataFrame([(1, "one"), (None, "none")], "id int, label string")
    child = spark.createDataFrame([(1,), (2,), (2,), (3_000_000_000,), (None,)], "parent_id long")
    ref = ("child", "parent_id", "parent", "id")
    store = parents.ReferenceStore(spark, name_of("refs"), new_run_dir(spark, "test-refs"), 4)
    store.store_keys(ref, child)
    missing = store.missing([ref], {"parent": parent})
    assert sorted(map(tuple, missing.collect())) == [("parent", 2, 2, "child"), ("parent", 3_000_000_000, 1, "child")]
    store.store_parent("parent", "id", parent, missing)
    assert store.orphans(ref).first()[0] == 0 and store.missing([ref], {"parent": store.parent("parent")}).count() == 0
    arrived = spark.createDataFrame([(2, "two"), (5, "five")], "id int, label string")
    rows = parents.with_arrivals(store.parent("parent"), "id", arrived).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, "one", False), (2, "two", False), (3_000_000_000, None, True), (5, "five", False), (None, "none", False)]


def test_checking_a_stored_reference_shuffles_no_keys(spark):
    data_dir = f"{data_root()}/sf0.01"
    ref = ("lineitem", "l_orderkey", "orders", "o_orderkey")
    tables = {t: spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("lineitem", "orders")}
    store = parents.ReferenceStore(spark, name_of("refs"), new_run_dir(spark, "test-refs"))
    store.store_keys(ref, tables["lineitem"])
    store.store_parent("orders", "o_orderkey", tables["orders"], store.missing([ref], tables).limit(0))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        orphans = store.orphans(ref)
        assert exchanges(orphans) == 1  # the totals
        want = {r["child_table"]: r["orphan_rows"] for r in audit.orphan_counts_home(spark, data_dir).collect()}
        assert orphans.first()[0] == want["lineitem"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
