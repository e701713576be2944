"""Model and registry jobs against plain SQL over the same tables."""

from __future__ import annotations

import pytest

from tessera.jobs import cases
from tests.oracle import assert_same, duck

CASES = [
    (cases.classify_metrics, cases.METRIC_KINDS_SQL),
    (cases.metric_per_kind, cases.METRIC_PER_KIND_SQL),
    (cases.completeness_cases, cases.COMPLETENESS_CASES_SQL),
    (cases.uniqueness_cases, cases.UNIQUENESS_CASES_SQL),
    (cases.documentation_cases, cases.DOCUMENTATION_CASES_SQL),
    (cases.integrity_cases, cases.INTEGRITY_CASES_SQL),
    (cases.rule_cases, cases.RULE_CASES_SQL),
    (cases.scope_model, cases.SCOPE_MODEL_SQL),
    (cases.case_identity, cases.CASE_IDENTITY_SQL),
    (cases.active_cases, cases.ACTIVE_CASES_SQL),
    (cases.latest_cases, cases.LATEST_CASES_SQL),
    (cases.legacy_fallback, cases.LEGACY_FALLBACK_SQL),
    (cases.decode_descriptions, cases.DECODE_DESCRIPTIONS_SQL),
    (cases.resolve_case_tables, cases.RESOLVE_CASE_TABLES_SQL),
    (cases.model_catalog_drift, cases.MODEL_CATALOG_DRIFT_SQL),
    (cases.documentation_rollup, cases.DOCUMENTATION_ROLLUP_SQL),
    (cases.generate_cases, cases.GENERATED_CASES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)
