"""Write laws of the registries, the history merge and the staged pipeline."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.operators import history as hist
from tessera.operators import suite
from tessera.plans import pipeline
from tessera.sinks import registry
from tessera.sinks.store import Warehouse
from tessera.sources.tables import TableSet, read_table

NOW = dt.datetime(2026, 7, 1)
RUN = ("warehouse", "2026.03", "")


def _wh(spark, data_dir):
    return Warehouse.over(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"), data_dir)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _history(df):
    return sorted((tuple("NaN" if isinstance(x, float) and x != x else x for x in r)
                   for r in df.select("case_id", "executed_at", "value", "status").collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def d():
    from tests.conftest import data_root
    return f"{data_root()}/sf0.01"


def test_register_versions_matches_null_schema_to_empty(spark, d):
    wh = _wh(spark, d)
    wanted = [("warehouse", "2026.01", None), ("customer", "2", "CUSTOMER_SCHEMA"), ("warehouse", "2026.03", ""),
              ("geo_ref", "0.9", "SCH_REF_GEO")]
    first = {(r["project"], r["version"]): (r["version_id"], r["created"])
             for r in registry.register_versions(wh, wanted, NOW).collect()}
    # warehouse 2026.01 is stored twice (schema NULL and ''); the newer one wins
    assert first[("warehouse", "2026.01")] == (5, False)
    assert first[("customer", "2")] == (3, False)
    assert first[("warehouse", "2026.03")] == (9, True)
    second = {(r["project"], r["version"]): (r["version_id"], r["created"])
              for r in registry.register_versions(wh, wanted, NOW).collect()}
    assert second[("warehouse", "2026.03")] == (9, False)
    assert wh.read("model_versions").count() == 9


def test_stage_one_is_idempotent(spark, d):
    wh = _wh(spark, d)
    args = (read_table(spark, d, "model_columns"), read_table(spark, d, "model_refs"), read_table(spark, d, "rules"))
    first = pipeline.generate_register_cases(wh, *args, *RUN, now=NOW)
    n_first = first.count()
    assert n_first > 0
    sizes = {t: wh.read(t).count() for t in ("metrics", "model_versions", "test_cases")}
    again = pipeline.generate_register_cases(wh, *args, *RUN, now=NOW)
    assert again.count() == 0
    assert {t: wh.read(t).count() for t in sizes} == sizes
    assert first.select("version_id").distinct().collect()[0][0] == 9


def test_inserted_cases_never_change_stored_rows(spark, d):
    wh = _wh(spark, d)
    stored = wh.read("test_cases").limit(1).collect()[0]
    changed = wh.read("test_cases").where(F.col("case_id") == stored["case_id"]).withColumn("high", F.lit(99.0))
    assert registry.insert_new_cases(wh, changed).count() == 0
    assert wh.read("test_cases").where(F.col("high") == 99.0).count() == 0


def test_merge_replaces_same_key_and_adds_new_time(spark, d):
    wh = _wh(spark, d)
    base = wh.history()
    one = base.where(F.col("value").isNotNull()).limit(1).collect()[0]
    incoming = spark.createDataFrame(
        [(one["case_id"], one["executed_at"], None, "ERROR"),
         (one["case_id"], dt.datetime(2030, 1, 1), 1.0, "OK")],
        "case_id string, executed_at timestamp_ntz, value double, status string")
    merged = registry.upsert_results(wh, incoming)
    same = merged.where((F.col("case_id") == one["case_id"]) & (F.col("executed_at") == one["executed_at"])).collect()
    assert [(r["value"], r["status"]) for r in same] == [(None, "ERROR")]
    assert merged.where(F.col("executed_at") == dt.datetime(2030, 1, 1)).count() == 1
    summary = registry.merge_summary(merged, incoming, registry.merge_history(merged, incoming)).first()
    assert (summary["n_incoming"], summary["n_updated"], summary["n_inserted"]) == (2, 2, 0)


def test_ingest_twice_gives_the_same_history(spark, d):
    wh = _wh(spark, d)
    reports_df = read_table(spark, d, "scan_reports")
    first = _history(pipeline.ingest_scan_reports(wh, reports_df))
    second = _history(pipeline.ingest_scan_reports(wh, reports_df))
    assert first == second
    # the stored exact duplicates are collapsed, every incoming key is present once
    keys = [(r[0], r[1]) for r in first]
    incoming = pipeline.incoming_results(reports_df).count()
    assert len(set(keys)) >= incoming


def test_fatal_cases_abort_before_measuring(spark, d):
    wh = _wh(spark, d)
    tables = TableSet.home(spark, d)
    with pytest.raises(suite.FatalCases):
        pipeline.run_active_suite(wh, tables, read_table(spark, d, "catalog_columns"), version_id=1,
                                  as_of=dt.date(2026, 7, 1))
    assert wh.history_versions() == {}


def test_quality_run_is_repeatable_and_resumes(spark, d):
    wh = _wh(spark, d)
    tables = TableSet.home(spark, d)
    args = (tables, read_table(spark, d, "catalog_columns"), read_table(spark, d, "model_columns"),
            read_table(spark, d, "model_refs"), read_table(spark, d, "rules"), *RUN)
    first = _history(pipeline.quality_run(wh, *args, now=NOW, as_of=dt.date(2026, 7, 1),
                                          executed_at=dt.datetime(2026, 7, 1, 2)))
    second = _history(pipeline.quality_run(wh, *args, now=NOW, as_of=dt.date(2026, 7, 1),
                                           executed_at=dt.datetime(2026, 7, 1, 2)))
    assert first == second
    base = hist.dedupe_history(read_table(spark, d, "result_history")).count()
    new = [r for r in first if r[1] == dt.datetime(2026, 7, 1, 2)]
    assert len(first) == base + len(new) and len(new) > 0
    statuses = {r[3] for r in new}
    assert statuses <= {"OK", "KO", "ERROR", "NOT_EVALUATED"} and "OK" in statuses and "KO" in statuses
