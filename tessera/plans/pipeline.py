"""The scheduled batch run, stage by stage.

1. :func:`generate_register_cases`: get or create the model version, create
   missing rule metrics, derive every case of that version and append the new
   ones to the case registry.
2. :func:`run_active_suite`: select the active cases of a schema and version,
   measure and judge them on the audited tables, and merge the results into
   the result history.
3. :func:`ingest_scan_reports`: turn raw scan reports into normalised
   results, keep one per case and report, and merge them into the history.

Every stage writes through a :class:`~tessera.sinks.store.Warehouse`: appends
are committed batches and the history is replaced by a new logged version,
and every stage only writes what is missing.  A run that fails in the middle
can therefore simply be started again; it resumes without duplicates.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.names import HOME_SCHEMA
from tessera.functions.outcomes import verdict
from tessera.operators import generate, releases, reports, selection, suite
from tessera.sinks import registry
from tessera.sinks.store import Warehouse
from tessera.sources.reports import parse_reports
from tessera.sources.tables import TableSet

#: Columns of a declared model's tables that cases are derived from.
REGISTERED_MODEL = {
    "columns": "schema_name string, table_name string, column_name string, ordinal int, is_pk boolean, not_null boolean",
    "rules": "rule_id string, name string, description string, formula string, targets array<struct<schema_name: string, "
             "table_name: string, column_name: string, rule_sql: string, low: double, high: double>>",
}


def generate_register_cases(wh: Warehouse, model_columns: DataFrame, model_refs: DataFrame,
                            rules: DataFrame, project: str, version: str, target_schema: str | None,
                            now: _dt.datetime, source_id: int = 1, scope=None, defaults: dict | None = None,
                            repo_url: str | None = None, repo_tag: str | None = None) -> DataFrame:
    """Stage one; returns the rows appended to the case registry."""
    versions = registry.register_versions(wh, [(project, version, target_schema)], now, repo_url, repo_tag)
    version_id = versions.select("version_id").collect()[0][0]
    registry.register_rule_metrics(wh, rules, model_columns, now)
    cases = generate.generate_cases(model_columns, model_refs, rules, wh.read("metrics"),
                                    version_id=version_id, source_id=source_id, scope=scope,
                                    created_on=now.date(), defaults=defaults)
    return registry.insert_new_cases(wh, cases)


def upgrade_model_version(wh: Warehouse, model_columns: DataFrame, model_refs: DataFrame, rules: DataFrame,
                          project: str, version: str, target_schema: str | None, replaced: int,
                          now: _dt.datetime, **options) -> DataFrame:
    """Release a model version and compare its cases with those of the version it replaces.

    ``replaced`` is that version's id; ``options`` are those of
    :func:`generate_register_cases`.  See :func:`tessera.operators.releases.compare_cases`
    for the result.  A second run appends nothing and returns the same.
    """
    metrics = wh.read("metrics").select("metric_id", "name", "code")
    generate_register_cases(wh, model_columns, model_refs, rules, project, version, target_schema, now, **options)
    released = registry.resolve_versions(wh.spark, wh.read("model_versions"), [(project, version, target_schema)], now).first()["version_id"]
    cases = wh.read("test_cases").where(F.col("origin") == generate.GENERATED_ORIGIN)
    return releases.compare_cases(cases.where(F.col("version_id") == replaced), cases.where(F.col("version_id") == released), metrics)


def check_references(wh: Warehouse, tables: TableSet, model_refs: DataFrame, now: _dt.datetime,
                     version_id: int = 1) -> DataFrame:
    """Register both integrity cases of each declared reference and measure them on whole keys.

    Returns ``direction, table_name, column_names, ref_table, ref_columns,
    n_rows, value, status``: rows of the tested table, and those without a NULL
    in the key that match no row of the other table.  References whose tables
    or columns can't be found have NULL counts and status ERROR.
    """
    spark = wh.spark
    none = lambda name: spark.createDataFrame([], REGISTERED_MODEL[name])
    cases = generate.generate_cases(none("columns"), model_refs, none("rules"), wh.read("metrics"), version_id, created_on=now.date())
    registry.insert_new_cases(wh, cases)
    named = wh.read("test_cases").join(cases.select("case_id"), "case_id", "left_semi").select(
        "table_name", "column_names", "direction", F.col("ref_table").alias("t_ref_table"), F.col("ref_columns").alias("t_ref_columns"), "low", "high")
    counted, unknown = suite.reference_counts(named.collect(), tables)  # definitions, one for each end of a reference
    rows = [(c, None, None) for c in unknown]
    for same, counts in counted:
        n = counts.first()
        rows += [(c, n["parent_rows"], n["unreferenced_parents"] - n["incomplete_parents"]) if c["direction"] == suite.REVERSE
                 else (c, n["child_rows"], n["orphan_rows"]) for c in same]
    found = spark.createDataFrame(
        [(c["direction"], c["table_name"], c["column_names"], c["t_ref_table"], c["t_ref_columns"], n, value, c["low"], c["high"]) for c, n, value in rows],
        "direction string, table_name string, column_names string, ref_table string, ref_columns string, n_rows bigint, value bigint, low double, high double")
    return found.withColumn("status", verdict(F.col("value").cast("double"), F.col("low"), F.col("high"))).drop("low", "high")


def run_active_suite(wh: Warehouse, tables: TableSet, catalog: DataFrame, schema: str = HOME_SCHEMA,
                     version_id: int = 1, as_of=None, executed_at=None, allow_legacy: bool = True,
                     on_fatal: str = "abort", describe: tuple[str, ...] = ()) -> DataFrame:
    """Stage two; returns one judged result per selected case (also merged into the history).

    Fatal cases abort the run before anything is measured, unless
    ``on_fatal="report"`` asks to report them as ERROR and run the rest.
    ``describe`` names registry columns to return with each result.
    """
    as_of = as_of or _dt.date.today()
    executed_at = executed_at or _dt.datetime.combine(as_of, _dt.time())
    selected = selection.legacy_fallback(wh.read("test_cases"), wh.read("metrics"), schema, version_id,
                                         as_of, allow_legacy)
    results = suite.run_suite(selected, tables, catalog, executed_at, on_fatal, describe)
    path = f"{wh.root}/suite_runs/{executed_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    results.write.parquet(path)
    written = wh.spark.read.schema(results.schema).parquet(path)
    # The history holds one row per case and time, even where an id is selected twice.
    registry.upsert_results(wh, registry.prefer_incoming(written.select("case_id", "executed_at", "value", "status")))
    return written


def incoming_results(scan_reports: DataFrame) -> DataFrame:
    """Normalised results of raw reports, one per (case_id, executed_at).

    Per delivered report and case the best check is kept; across reports
    sharing a key, the same preference decides.
    """
    checks = reports.normalized_checks(scan_reports)
    per_report = reports.consolidate_results(checks)
    return registry.prefer_incoming(per_report)


def quarantine_reports(wh: Warehouse, scan_reports: DataFrame) -> DataFrame:
    """Write the reports whose body does not parse to the quarantine and return them."""
    bad = parse_reports(scan_reports).where(~F.col("parse_ok")).select(*scan_reports.columns)
    path = f"{wh.root}/quarantine/{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    bad.write.parquet(path)
    return wh.spark.read.schema(bad.schema).parquet(path)


def ingest_scan_reports(wh: Warehouse, scan_reports: DataFrame) -> DataFrame:
    """Stage four; returns the whole result history after the merge."""
    quarantine_reports(wh, scan_reports)
    return registry.upsert_results(wh, incoming_results(scan_reports))


def quality_run(wh: Warehouse, tables: TableSet, catalog: DataFrame, model_columns: DataFrame,
                model_refs: DataFrame, rules: DataFrame, project: str, version: str,
                target_schema: str | None, now: _dt.datetime, schema: str = HOME_SCHEMA,
                as_of=None, executed_at=None) -> DataFrame:
    """The whole scheduled run; returns the result history after the merge."""
    generate_register_cases(wh, model_columns, model_refs, rules, project, version, target_schema, now)
    version_id = registry.resolve_versions(wh.spark, wh.read("model_versions"),
                                           [(project, version, target_schema)], now).collect()[0]["version_id"]
    run_active_suite(wh, tables, catalog, schema, version_id, as_of, executed_at)
    return wh.history()
