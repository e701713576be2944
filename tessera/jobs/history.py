"""Jobs over the stored result history (``result_history``) and the case registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.names import HOME_SCHEMA
from tessera.jobs.cases import AS_OF, LATEST_CASES_SQL, METRIC_KINDS_SQL
from tessera.operators import history as hist
from tessera.operators import selection
from tessera.operators.coverage import coverage_timeline
from tessera.operators.generate import GENERATED_ORIGIN
from tessera.operators.shifts import measure_shifts
from tessera.sources.tables import read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def latest_status_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent stored result of every case and how often it ran."""
    return hist.latest_status(_t(spark, data_dir, "result_history"))


def case_health_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current outcome counts per audited table and check kind."""
    return hist.case_health_by_table(_t(spark, data_dir, "result_history"), _t(spark, data_dir, "test_cases"),
                                     _t(spark, data_dir, "metrics"))


def flapping_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each case's status changes from one run to the next."""
    return hist.flapping_cases(_t(spark, data_dir, "result_history"))


def longest_failure_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive failing results of each case and when it began."""
    return hist.longest_failure_streak(_t(spark, data_dir, "result_history"))


def daily_table_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted daily share of passing case weight per table."""
    return hist.daily_table_score(_t(spark, data_dir, "result_history"), _t(spark, data_dir, "test_cases"))


def stale_cases(spark: SparkSession, data_dir: str, schema: str = HOME_SCHEMA, version_id: int = 1,
                as_of=AS_OF, days: int = 30) -> DataFrame:
    """Latest active cases without a result in the last ``days`` days before ``as_of``."""
    active = selection.active_cases(_t(spark, data_dir, "test_cases"), _t(spark, data_dir, "metrics"),
                                    schema, version_id, as_of)
    return hist.stale_cases(selection.latest_cases(active), _t(spark, data_dir, "result_history"), as_of, days)


def history_registry_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results for unknown cases and registered cases that never ran."""
    return hist.history_registry_mismatch(_t(spark, data_dir, "result_history"), _t(spark, data_dir, "test_cases"))


def threshold_verdict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored results re-judged against their case's bounds."""
    return hist.threshold_verdict_history(_t(spark, data_dir, "result_history"), _t(spark, data_dir, "test_cases"))


def suggest_bounds_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-rank 1st and 99th percentile bounds per case from its history."""
    return hist.suggest_bounds(_t(spark, data_dir, "result_history"))


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend of stored outcomes: results and cases per UTC day and status."""
    return hist.daily_status_counts(_t(spark, data_dir, "result_history"))


def metric_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cases and tables use each metric; metrics cases name but nobody registered."""
    return hist.metric_usage(_t(spark, data_dir, "metrics"), _t(spark, data_dir, "test_cases"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of the same history questions over views named after
# the tables, used to cross-check the jobs above on another engine.

_RANK = ("CASE status WHEN 'OK' THEN 0 WHEN 'KO' THEN 1 WHEN 'NOT_EVALUATED' THEN 2 "
         "WHEN 'ERROR' THEN 3 ELSE 4 END")
_RUNS = f"""(SELECT case_id, executed_at,
         first(value ORDER BY {_RANK}, value DESC NULLS LAST) AS value,
         first(status ORDER BY {_RANK}, value DESC NULLS LAST) AS status, count(*) AS n_rows
  FROM result_history GROUP BY case_id, executed_at)"""

LATEST_STATUS_SQL = f"""
SELECT case_id, max(executed_at) AS last_executed_at, first(value ORDER BY executed_at DESC) AS value,
       first(status ORDER BY executed_at DESC) AS status, count(*) AS n_runs
FROM {_RUNS} GROUP BY case_id"""

DEDUPED_HISTORY_SQL = f"SELECT case_id, executed_at, value, status, n_rows - 1 AS n_dropped FROM {_RUNS}"

FLAPPING_SQL = f"""
SELECT case_id, count(*) AS n_runs,
       count(*) FILTER (WHERE prev IS NOT NULL AND status <> prev) AS n_changes,
       CASE WHEN count(*) > 1 THEN count(*) FILTER (WHERE prev IS NOT NULL AND status <> prev) / (count(*) - 1)
       END AS flap_rate
FROM (SELECT *, lag(status) OVER (PARTITION BY case_id ORDER BY executed_at) AS prev FROM {_RUNS})
GROUP BY case_id"""

FAILURE_STREAK_SQL = f"""
WITH g AS (SELECT case_id, executed_at, status,
                  row_number() OVER (PARTITION BY case_id ORDER BY executed_at)
                  - row_number() OVER (PARTITION BY case_id, status = 'KO' ORDER BY executed_at) AS grp
           FROM {_RUNS}),
     s AS (SELECT case_id, grp, count(*) AS n, min(executed_at) AS start_at FROM g WHERE status = 'KO'
           GROUP BY case_id, grp)
SELECT case_id, first(n ORDER BY n DESC, start_at) AS longest, first(start_at ORDER BY n DESC, start_at) AS streak_start
FROM s GROUP BY case_id"""

FAILURE_ALERTS_SQL = f"""
SELECT case_id, executed_at, prev_at AS previous_at
FROM (SELECT *, lag(status) OVER w AS prev, lag(executed_at) OVER w AS prev_at FROM {_RUNS}
      WINDOW w AS (PARTITION BY case_id ORDER BY executed_at))
WHERE status = 'KO' AND prev = 'OK'"""

_REGISTRY = """(SELECT case_id,
         first(upper(regexp_replace(table_name, '^\\s+|\\s+$', '', 'g'))
               ORDER BY created_on DESC NULLS LAST, version_id DESC NULLS LAST) AS table_name,
         first(coalesce(weight, 1.0) ORDER BY created_on DESC NULLS LAST, version_id DESC NULLS LAST) AS w
  FROM test_cases GROUP BY case_id)"""

DAILY_SCORE_SQL = f"""
WITH d AS (SELECT case_id, CAST(executed_at AS DATE) AS day, first(status ORDER BY executed_at DESC) AS status
           FROM {_RUNS} GROUP BY case_id, CAST(executed_at AS DATE))
SELECT r.table_name, d.day,
       coalesce(sum(r.w) FILTER (WHERE d.status = 'OK'), 0.0)
         / sum(r.w) FILTER (WHERE d.status IN ('OK', 'KO')) AS score,
       count(*) AS n_cases
FROM d JOIN {_REGISTRY} r USING (case_id)
GROUP BY r.table_name, d.day HAVING count(*) FILTER (WHERE d.status IN ('OK', 'KO')) > 0"""

REGISTRY_MISMATCH_SQL = """
SELECT case_id, 'unknown_case' AS side, count(*) AS n_results FROM result_history h
WHERE NOT EXISTS (SELECT 1 FROM test_cases t WHERE t.case_id = h.case_id) GROUP BY case_id
UNION ALL
SELECT DISTINCT case_id, 'never_run', CAST(0 AS BIGINT) FROM test_cases t
WHERE NOT EXISTS (SELECT 1 FROM result_history h WHERE h.case_id = t.case_id)"""

THRESHOLD_VERDICT_SQL = """
WITH b AS (SELECT case_id, any_value(low) AS low, any_value(high) AS high
           FROM (SELECT DISTINCT case_id, low, high FROM test_cases) GROUP BY case_id HAVING count(*) = 1),
     v AS (SELECT h.case_id, h.executed_at, h.value, b.low, b.high, h.status,
                  CASE WHEN h.value IS NULL THEN 'ERROR' WHEN b.low IS NULL OR b.high IS NULL THEN NULL
                       WHEN h.value >= b.low AND h.value <= b.high AND NOT isnan(h.value) THEN 'OK'
                       ELSE 'KO' END AS verdict
           FROM result_history h JOIN b USING (case_id))
SELECT *, coalesce(verdict = status, false) AS agrees FROM v"""

SUGGESTED_BOUNDS_SQL = """
WITH v AS (SELECT DISTINCT case_id, executed_at, value, status FROM result_history
           WHERE status IN ('OK', 'KO') AND value IS NOT NULL AND NOT isnan(value)),
     o AS (SELECT case_id, value, row_number() OVER (PARTITION BY case_id ORDER BY value) AS rn,
                  count(*) OVER (PARTITION BY case_id) AS n FROM v)
SELECT case_id, n AS n_values, max(value) FILTER (WHERE rn = ceil(0.01 * n)) AS low,
       max(value) FILTER (WHERE rn = ceil(0.99 * n)) AS high
FROM o WHERE n >= 20 GROUP BY case_id, n"""

DAILY_STATUS_COUNTS_SQL = """
SELECT CAST(executed_at AS DATE) AS day, status, count(*) AS n_results, count(DISTINCT case_id) AS n_cases
FROM result_history GROUP BY CAST(executed_at AS DATE), status"""

METRIC_USAGE_SQL = f"""
WITH m AS ({METRIC_KINDS_SQL}),
     u AS (SELECT metric_id, count(DISTINCT case_id) AS n_cases,
                  count(DISTINCT upper(regexp_replace(table_name, '^\\s+|\\s+$', '', 'g'))) AS n_tables,
                  max(created_on) AS last_created_on
           FROM test_cases GROUP BY metric_id)
SELECT coalesce(m.metric_id, u.metric_id) AS metric_id, m.kind, m.metric_id IS NOT NULL AS registered,
       coalesce(u.n_cases, 0) AS n_cases, coalesce(u.n_tables, 0) AS n_tables, u.last_created_on
FROM m FULL OUTER JOIN u ON m.metric_id = u.metric_id"""

CASE_HEALTH_SQL = f"""
WITH l AS (SELECT case_id, first(status ORDER BY executed_at DESC) AS status FROM {_RUNS} GROUP BY case_id),
     r AS (SELECT case_id,
                  first(upper(regexp_replace(table_name, '^\\s+|\\s+$', '', 'g'))
                        ORDER BY created_on DESC NULLS LAST, version_id DESC NULLS LAST) AS table_name,
                  first(kind ORDER BY created_on DESC NULLS LAST, version_id DESC NULLS LAST) AS kind,
                  first(metric_id ORDER BY created_on DESC NULLS LAST, version_id DESC NULLS LAST) AS metric_id
           FROM test_cases GROUP BY case_id),
     k AS (SELECT r.case_id, r.table_name, coalesce(r.kind, m.kind) AS kind
           FROM r LEFT JOIN ({METRIC_KINDS_SQL}) m ON m.metric_id = r.metric_id)
SELECT coalesce(k.table_name, 'UNKNOWN') AS table_name,
       CASE WHEN k.case_id IS NULL THEN 'UNKNOWN' ELSE k.kind END AS kind,
       count(*) AS n_cases, count(*) FILTER (WHERE l.status = 'OK') AS n_ok,
       count(*) FILTER (WHERE l.status = 'KO') AS n_ko,
       count(*) FILTER (WHERE l.status = 'NOT_EVALUATED') AS n_not_evaluated,
       count(*) FILTER (WHERE l.status = 'ERROR') AS n_error
FROM l LEFT JOIN k USING (case_id)
GROUP BY 1, 2"""

STALE_CASES_SQL = f"""
WITH c AS (SELECT DISTINCT case_id FROM ({LATEST_CASES_SQL}))
SELECT c.case_id, max(h.executed_at) FILTER (WHERE h.executed_at < TIMESTAMP '2026-07-01 00:00:00')
         AS last_executed_at
FROM c LEFT JOIN result_history h ON h.case_id = c.case_id
GROUP BY c.case_id
HAVING count(h.case_id) FILTER (WHERE h.executed_at >= TIMESTAMP '2026-06-01 00:00:00'
                                  AND h.executed_at < TIMESTAMP '2026-07-01 00:00:00') = 0"""


CASE_VALUE_DRIFT_SQL = """
WITH counting AS (SELECT * FROM measure_log WHERE isfinite(value)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY executed_at DESC, measure_id DESC) AS place FROM counting),
usual AS (SELECT case_id, count(*) AS n_before, median(value) AS usual FROM ranked WHERE place > 1 GROUP BY case_id)
SELECT r.case_id, executed_at AS last_executed_at, value, low, high, coalesce(n_before, 0) AS n_before, usual,
       CASE WHEN isfinite(low) AND isfinite(high) AND low < high THEN (value - usual) / (high - low) END AS drift,
       CASE WHEN isfinite(low) AND isfinite(high) AND low < high THEN least(value - low, high - value) / (high - low) END AS room
FROM ranked r LEFT JOIN usual USING (case_id) WHERE place = 1
"""


def case_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each case's latest measure moved from its usual level, to warn before it fails."""
    return hist.case_value_drift(read_table(spark, data_dir, "measure_log"))


def find_measure_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each case's measured level changed, and by how much."""
    return measure_shifts(_t(spark, data_dir, "measure_log"))


MEASURE_SHIFTS_SQL = """
WITH m AS (SELECT case_id, executed_at, measure_id, CAST(CAST(round(value, 4) AS DECIMAL(17,4)) * 10000 AS HUGEINT) AS v
           FROM measure_log WHERE value IS NOT NULL AND NOT isnan(value) AND abs(value) <= 1e12),
     c AS (SELECT case_id, CAST(count(*) AS HUGEINT) AS n, sum(v) AS total, min(v) < max(v) AS moves, stddev_pop(v / 10000.0) AS spread
           FROM m GROUP BY case_id HAVING count(*) > 1),
     s AS (SELECT m.*, row_number() OVER w - 1 AS k, sum(v) OVER w - v AS so_far FROM m WINDOW w AS (PARTITION BY case_id ORDER BY executed_at, measure_id)),
     b AS (SELECT s.*, c.* EXCLUDE (case_id), abs(n * CAST(so_far AS HUGEINT) - k * CAST(total AS HUGEINT)) AS d FROM s JOIN c ON s.case_id = c.case_id WHERE k > 0),
     f AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY d DESC, k) = 1)
SELECT case_id, CAST(n AS BIGINT) AS n_values, CASE WHEN moves THEN executed_at END AS shifted_at, CASE WHEN moves THEN k END AS n_before,
       CASE WHEN moves THEN so_far / 10000.0 / k END AS mean_before, CASE WHEN moves THEN (total - so_far) / 10000.0 / (n - k) END AS mean_after,
       CASE WHEN moves THEN d / 10000.0 / n / spread / sqrt(n) END AS strength FROM f"""


def case_coverage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cases and tables of each schema were under test over time."""
    cases = _t(spark, data_dir, "test_cases").where((F.col("origin") == GENERATED_ORIGIN) & (F.col("valid_until").isNull() | (F.col("valid_until") > F.col("created_on"))))
    spans = cases.select(*selection.resolved_name(), "case_id", F.col("created_on").alias("from_day"), F.col("valid_until").alias("until_day"))
    return coverage_timeline(spans.where("schema_name is not null and table_only is not null"))


CASE_COVERAGE_SQL = """
WITH p AS (SELECT case_id, created_on AS a, coalesce(valid_until, DATE '9999-12-31') AS b,
                  string_split(upper(regexp_replace(table_name, '^\\s+|\\s+$', '', 'g')), '.') AS parts FROM test_cases WHERE origin = 'AUTO_GENERER'),
     r AS (SELECT case_id, a, b, CASE len(parts) WHEN 3 THEN parts[2] WHEN 2 THEN parts[1] ELSE 'CUSTOMER_SCHEMA' END AS s, parts[-1] AS t
           FROM p WHERE a < b AND len(parts) <= 3 AND NOT list_contains(parts, '')),
     d AS (SELECT DISTINCT s, unnest([a, b]) AS day FROM r),
     n AS (SELECT d.s, d.day, count(DISTINCT r.case_id) AS n_cases, count(DISTINCT r.t) AS n_tables
           FROM d LEFT JOIN r ON r.s = d.s AND r.a <= d.day AND d.day < r.b GROUP BY d.s, d.day),
     c AS (SELECT * FROM n WINDOW w AS (PARTITION BY s ORDER BY day)
           QUALIFY n_cases IS DISTINCT FROM lag(n_cases) OVER w OR n_tables IS DISTINCT FROM lag(n_tables) OVER w),
     e AS (SELECT *, lead(day) OVER (PARTITION BY s ORDER BY day) AS until FROM c)
SELECT s AS schema_name, day AS from_day, nullif(until, DATE '9999-12-31') AS until_day, n_cases, n_tables FROM e WHERE n_cases > 0"""
