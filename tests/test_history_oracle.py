"""History jobs against plain SQL over the same tables."""

from __future__ import annotations

import pytest

from tessera.jobs import history
from tessera.operators import history as ops
from tessera.sources.tables import read_table
from tests.oracle import assert_same, duck


def dedupe(spark, data_dir):
    return ops.dedupe_history(read_table(spark, data_dir, "result_history"))


def alerts(spark, data_dir):
    return ops.failure_transitions(read_table(spark, data_dir, "result_history"))


CASES = [
    (history.latest_status_per_case, history.LATEST_STATUS_SQL),
    (dedupe, history.DEDUPED_HISTORY_SQL),
    (history.flapping_cases, history.FLAPPING_SQL),
    (history.longest_failure_streak, history.FAILURE_STREAK_SQL),
    (alerts, history.FAILURE_ALERTS_SQL),
    (history.daily_table_score, history.DAILY_SCORE_SQL),
    (history.history_registry_mismatch, history.REGISTRY_MISMATCH_SQL),
    (history.threshold_verdict_history, history.THRESHOLD_VERDICT_SQL),
    (history.suggest_bounds_from_history, history.SUGGESTED_BOUNDS_SQL),
    (history.daily_status_counts, history.DAILY_STATUS_COUNTS_SQL),
    (history.metric_usage, history.METRIC_USAGE_SQL),
    (history.case_health_by_table, history.CASE_HEALTH_SQL),
    (history.stale_cases, history.STALE_CASES_SQL),
    (history.case_value_drift, history.CASE_VALUE_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)
