"""Jobs over the declared model and the case registry.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds the model tables
(``model_columns``, ``model_refs``, ``rules``, ``metrics``,
``catalog_columns``) and the case registry (``test_cases``) as Parquet.
Parameters default to those of a scheduled run on the home schema.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.names import HOME_SCHEMA
from tessera.operators import checks, generate, model, selection
from tessera.jobs.audit import DOCUMENTATION_RATIO_SQL
from tessera.sources.tables import read_table

AS_OF = _dt.date(2026, 7, 1)
GENERATION_SCOPE = ("CUSTOMER_SCHEMA", "GEO", "BILLING")
GENERATED_CASE_COLUMNS = ["case_id", "name", "kind", "table_name", "column_names", "metric_id", "low", "high",
                "version_id", "ref_table", "ref_column", "rule_sql"]


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def scope_model(spark: SparkSession, data_dir: str, scope=GENERATION_SCOPE) -> DataFrame:
    """Declared tables in or out of the scope of a generation run."""
    return generate.scope_model(_t(spark, data_dir, "model_columns"), scope)


def classify_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered metric with its check kind."""
    return generate.classify_metrics(_t(spark, data_dir, "metrics")).select("metric_id", "kind")


def metric_per_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric each structural check kind uses."""
    return generate.metric_per_kind(_t(spark, data_dir, "metrics")).select("kind", "metric_id", "code")


def completeness_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness cases: primary-key parts and not-null columns."""
    out = generate.completeness_cases(_t(spark, data_dir, "model_columns"), _t(spark, data_dir, "metrics"))
    return out.select("table_name", F.col("column_names").alias("column_name"), "metric_id")


def uniqueness_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness cases: one per table with a primary key."""
    out = generate.uniqueness_cases(_t(spark, data_dir, "model_columns"), _t(spark, data_dir, "metrics"))
    return out.select("table_name", "column_names", "key_columns", "metric_id")


def integrity_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity cases: both directions of every declared reference."""
    out = generate.integrity_cases(_t(spark, data_dir, "model_refs"), _t(spark, data_dir, "metrics"))
    return out.select("table_name", "column_names", "ref_table", "ref_columns", "direction", "metric_id")


def documentation_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documentation cases: one per declared column."""
    out = generate.documentation_cases(_t(spark, data_dir, "model_columns"), _t(spark, data_dir, "metrics"))
    return out.select("table_name", F.col("column_names").alias("column_name"), "metric_id")


def rule_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-rule cases: rule targets that name a declared column."""
    out = generate.rule_cases(_t(spark, data_dir, "rules"), _t(spark, data_dir, "model_columns"))
    return out.select("rule_id", "target_pos", "table_name", "column_name", "rule_sql", "low", "high",
                      "metric_id", "target")


def case_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed id and name of every registered case, and whether the stored id agrees."""
    return generate.case_identity(_t(spark, data_dir, "test_cases"), _t(spark, data_dir, "metrics"))


def generate_cases(spark: SparkSession, data_dir: str, version_id: int = 9,
                   created_on=AS_OF) -> DataFrame:
    """All derived cases of one model version, identified, with defaults and validity."""
    out = generate.generate_cases(_t(spark, data_dir, "model_columns"), _t(spark, data_dir, "model_refs"),
                                  _t(spark, data_dir, "rules"), _t(spark, data_dir, "metrics"),
                                  version_id=version_id, source_id=1, created_on=created_on)
    return out.select(*GENERATED_CASE_COLUMNS)


def active_cases(spark: SparkSession, data_dir: str, schema: str = HOME_SCHEMA, version_id: int = 1,
                 as_of=AS_OF) -> DataFrame:
    """Registered cases that may run on ``as_of`` for one schema and version."""
    out = selection.active_cases(_t(spark, data_dir, "test_cases"), _t(spark, data_dir, "metrics"),
                                 schema, version_id, as_of)
    return out.select(*selection.SELECTED_CASE_COLUMNS)


def latest_cases(spark: SparkSession, data_dir: str, schema: str = HOME_SCHEMA, version_id: int = 1,
                 as_of=AS_OF) -> DataFrame:
    """The newest registration of each logical active case."""
    active = selection.active_cases(_t(spark, data_dir, "test_cases"), _t(spark, data_dir, "metrics"),
                                    schema, version_id, as_of)
    return selection.latest_cases(active).select(*selection.SELECTED_CASE_COLUMNS)


def legacy_fallback(spark: SparkSession, data_dir: str, schema: str = HOME_SCHEMA, version_id: int = 7,
                    as_of=AS_OF, allow: bool = True) -> DataFrame:
    """Latest cases of a version, falling back to legacy rows when it has none."""
    out = selection.legacy_fallback(_t(spark, data_dir, "test_cases"), _t(spark, data_dir, "metrics"),
                                    schema, version_id, as_of, allow)
    return out.select(*selection.SELECTED_CASE_COLUMNS, "legacy")


def decode_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity target and rule predicate recovered from every registry description."""
    out = selection.decode_descriptions(_t(spark, data_dir, "test_cases"))
    return out.select("case_id", F.col("decoded_ref_table").alias("ref_table"),
                      F.col("decoded_ref_column").alias("ref_column"),
                      F.col("decoded_rule_sql").alias("rule_sql"))


def selected_cases(spark: SparkSession, data_dir: str, schema: str = HOME_SCHEMA, version_id: int = 1,
                   as_of=AS_OF, allow_legacy: bool = True) -> DataFrame:
    """Cases a run would take: latest cases after the legacy fallback, all registry columns."""
    return selection.legacy_fallback(_t(spark, data_dir, "test_cases"), _t(spark, data_dir, "metrics"),
                                     schema, version_id, as_of, allow_legacy)


def triage_cases(spark: SparkSession, data_dir: str, schema: str = HOME_SCHEMA, version_id: int = 1,
                 as_of=AS_OF) -> DataFrame:
    """Runnable, skipped or fatal label of every latest case, with its reason."""
    active = selection.active_cases(_t(spark, data_dir, "test_cases"), _t(spark, data_dir, "metrics"),
                                    schema, version_id, as_of)
    out = selection.triage_cases(selection.latest_cases(active))
    return out.select("case_id", "kind", "disposition", "reason")


def resolve_case_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry table name resolved to a catalog schema and table."""
    return selection.resolve_case_tables(_t(spark, data_dir, "test_cases"), _t(spark, data_dir, "catalog_columns"))


def model_catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared model against the live catalog, column by column."""
    return model.model_catalog_drift(_t(spark, data_dir, "model_columns"), _t(spark, data_dir, "catalog_columns"))


def documentation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undocumented declared columns per table, per schema and overall."""
    declared = checks.declared_column_set(_t(spark, data_dir, "model_columns"))
    ratios = checks.documentation_ratio(declared, _t(spark, data_dir, "catalog_columns"))
    return model.documentation_rollup(ratios)


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of the same derivations over views named after the
# tables, used to cross-check the jobs above on another engine.

def _norm_sql(c: str) -> str:
    """SQL for a trimmed (all white space), upper-cased name."""
    return f"upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


_KIND_CASE = """CASE
  WHEN contains(n, 'compl') OR c = 'EXH' THEN 'COMPLETUDE'
  WHEN contains(n, 'unic') OR c IN ('UNI', 'UNQ') THEN 'UNICITE'
  WHEN contains(n, 'traç') OR c = 'TRA' THEN 'TRACABILITE'
  WHEN contains(n, 'intégr') OR contains(n, 'integr') OR c IN ('INT', 'FK', 'REF') THEN 'INTEGRITE'
  WHEN contains(n, 'validation') OR c IN ('VAL', 'VAL_METIER', 'VAL_FORMAT') THEN 'VALIDATION_METIER'
  ELSE 'AUTRE' END"""

_CLASSIFIED = f"""(SELECT *, {_KIND_CASE} AS kind FROM (
  SELECT metric_id, code,
         coalesce(lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')), '') AS n,
         coalesce({_norm_sql('code')}, '') AS c FROM metrics))"""

METRIC_KINDS_SQL = f"SELECT metric_id, kind FROM {_CLASSIFIED}"

_PER_KIND = f"""(SELECT kind, min(metric_id) AS metric_id, arg_min(c, metric_id) AS code FROM {_CLASSIFIED}
  WHERE kind IN ('COMPLETUDE', 'UNICITE', 'INTEGRITE', 'TRACABILITE') GROUP BY kind)"""

METRIC_PER_KIND_SQL = f"SELECT kind, metric_id, code FROM {_PER_KIND}"

_DECLARED = f"""(SELECT s, t, c, min(ordinal) AS o, bool_or(coalesce(is_pk, false)) AS pk,
         bool_or(coalesce(not_null, false)) AS nn
  FROM (SELECT {_norm_sql('schema_name')} AS s, {_norm_sql('table_name')} AS t, {_norm_sql('column_name')} AS c, ordinal, is_pk, not_null
        FROM model_columns) GROUP BY s, t, c)"""

COMPLETENESS_CASES_SQL = f"""
SELECT d.s || '.' || d.t AS table_name, d.c AS column_name, k.metric_id
FROM {_DECLARED} d JOIN {_PER_KIND} k ON k.kind = 'COMPLETUDE' WHERE d.pk OR d.nn"""

UNIQUENESS_CASES_SQL = f"""
SELECT d.s || '.' || d.t AS table_name, string_agg(d.c, ',' ORDER BY d.o, d.c) AS column_names,
       string_agg(d.c, ',' ORDER BY d.c) AS key_columns, k.metric_id
FROM {_DECLARED} d JOIN {_PER_KIND} k ON k.kind = 'UNICITE' WHERE d.pk
GROUP BY d.s, d.t, k.metric_id"""

DOCUMENTATION_CASES_SQL = f"""
SELECT d.s || '.' || d.t AS table_name, d.c AS column_name, k.metric_id
FROM {_DECLARED} d JOIN {_PER_KIND} k ON k.kind = 'TRACABILITE'"""

INTEGRITY_CASES_SQL = f"""
WITH r AS (SELECT DISTINCT {_norm_sql('child_schema')} || '.' || {_norm_sql('child_table')} AS child,
                  list_transform(child_columns, lambda x: {_norm_sql('x')}) AS cc,
                  {_norm_sql('parent_schema')} || '.' || {_norm_sql('parent_table')} AS parent,
                  list_transform(parent_columns, lambda x: {_norm_sql('x')}) AS pc FROM model_refs),
     n AS (SELECT child, parent,
                  CASE WHEN len(cc) > 0 THEN array_to_string(cc, ',') ELSE 'UNKNOWN' END AS ccs,
                  CASE WHEN len(pc) > 0 THEN array_to_string(pc, ',') ELSE 'UNKNOWN' END AS pcs FROM r),
     f AS (SELECT child AS table_name, ccs AS column_names, parent AS ref_table, pcs AS ref_columns,
                  'forward' AS direction FROM n
           UNION SELECT parent, pcs, child, ccs, 'reverse' FROM n)
SELECT f.*, k.metric_id FROM f JOIN {_PER_KIND} k ON k.kind = 'INTEGRITE'"""

RULE_CASES_SQL = f"""
WITH t AS (SELECT rule_id, unnest(targets) AS tg, unnest(range(len(targets))) AS target_pos FROM rules)
SELECT rule_id, CAST(target_pos AS INTEGER) AS target_pos,
       {_norm_sql('tg.schema_name')} || '.' || {_norm_sql('tg.table_name')} AS table_name, {_norm_sql('tg.column_name')} AS column_name,
       tg.rule_sql AS rule_sql, coalesce(tg.low, 0.0) AS low, coalesce(tg.high, 0.0) AS high,
       'MET_VAL_' || upper(rule_id) AS metric_id, upper(rule_id) AS target
FROM t WHERE EXISTS (SELECT 1 FROM {_DECLARED} d
                     WHERE d.s = {_norm_sql('tg.schema_name')} AND d.t = {_norm_sql('tg.table_name')}
                       AND d.c = {_norm_sql('tg.column_name')})"""

SCOPE_MODEL_SQL = f"""
SELECT s AS schema_name, t AS table_name, regexp_replace(s, '^SCH_REF_', '') AS scope_name,
       regexp_replace(s, '^SCH_REF_', '') IN ('CUSTOMER_SCHEMA', 'GEO', 'BILLING')
         OR starts_with(t, 'CUSTOMER_SCHEMA_') OR starts_with(t, 'GEO_') OR starts_with(t, 'BILLING_') AS in_scope
FROM (SELECT DISTINCT {_norm_sql('schema_name')} AS s, {_norm_sql('table_name')} AS t FROM model_columns)"""

_COLS_SORTED = f"array_to_string(list_sort(list_transform(string_split(column_names, ','), lambda x: {_norm_sql('x')})), ',')"
_KEY = f"""concat_ws('|', coalesce({_norm_sql('tc.kind')}, ''), coalesce({_norm_sql('tc.table_name')}, ''),
  replace(coalesce({_norm_sql(_COLS_SORTED)}, ''), ' ', ''), coalesce(tc.metric_id, 'None'),
  coalesce(CAST(tc.source_id AS VARCHAR), 'None'), coalesce(CAST(tc.version_id AS VARCHAR), 'None'),
  CASE WHEN {_norm_sql('tc.kind')} = 'INTEGRITE'
         THEN {_norm_sql("coalesce(tc.ref_table, 'None') || '.' || coalesce(tc.ref_column, 'UNKNOWN')")}
       WHEN {_norm_sql('tc.kind')} = 'VALIDATION_METIER' AND regexp_replace(tc.metric_id, '^MET_VAL_', '') <> ''
         THEN {_norm_sql("regexp_replace(tc.metric_id, '^MET_VAL_', '')")} END)"""

CASE_IDENTITY_SQL = f"""
WITH k AS (SELECT tc.case_id, {_KEY} AS key, {_norm_sql('tc.table_name')} AS tn, {_norm_sql('tc.kind')} AS kind,
                  replace(coalesce({_norm_sql('tc.column_names')}, ''), ',', '_') AS cols,
                  CASE WHEN m.metric_id IS NOT NULL THEN coalesce({_norm_sql('m.code')}, '')
                       ELSE CASE {_norm_sql('tc.kind')} WHEN 'COMPLETUDE' THEN 'EXH' WHEN 'UNICITE' THEN 'UNI'
                            WHEN 'INTEGRITE' THEN 'INT' WHEN 'TRACABILITE' THEN 'TRA'
                            WHEN 'VALIDATION_METIER' THEN 'VAL_METIER' END END AS code
           FROM test_cases tc LEFT JOIN metrics m ON m.metric_id = tc.metric_id WHERE tc.kind IS NOT NULL)
SELECT case_id, 'TC_' || substr(sha256(key), 1, 32) AS expected_id,
       substr(concat_ws('-', coalesce(code, ''),
                        CASE WHEN strpos(tn, '.') > 0 THEN split_part(tn, '.', 1) ELSE '' END,
                        CASE WHEN strpos(tn, '.') > 0 THEN substr(tn, strpos(tn, '.') + 1) ELSE tn END,
                        cols, upper(substr(sha256(key), 1, 8)), '0'), 1, 255) AS expected_name,
       case_id = 'TC_' || substr(sha256(key), 1, 32) AS matches
FROM k"""

_ACTIVE = f"""(SELECT tc.*, coalesce(tc.kind, mk.kind) AS kind_resolved
  FROM test_cases tc JOIN {_CLASSIFIED} mk ON mk.metric_id = tc.metric_id
  WHERE tc.origin = 'AUTO_GENERER' AND tc.version_id = {{version}}
    AND starts_with({_norm_sql('tc.table_name')}, 'CUSTOMER_SCHEMA.')
    AND (tc.valid_until IS NULL OR tc.valid_until > DATE '2026-07-01'))"""

_CASE_OUT = "case_id, name, table_name, column_names, metric_id, kind_resolved AS kind, low, high, created_on"

ACTIVE_CASES_SQL = f"SELECT {_CASE_OUT} FROM {_ACTIVE.format(version=1)}"

_LATEST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name, table_name, column_names, metric_id
      ORDER BY created_on DESC NULLS LAST, case_id DESC, low ASC NULLS LAST, high ASC NULLS LAST,
               kind_resolved ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM {active})) WHERE rn = 1)"""

LATEST_CASES_SQL = f"SELECT {_CASE_OUT} FROM {_LATEST.format(active=_ACTIVE.format(version=1))}"

LEGACY_FALLBACK_SQL = f"""
WITH v AS (SELECT {_CASE_OUT}, false AS legacy FROM {_LATEST.format(active=_ACTIVE.format(version=7))}),
     l AS (SELECT {_CASE_OUT}, true AS legacy
           FROM {_LATEST.format(active=_ACTIVE.replace('tc.version_id = {version}', 'tc.version_id IS NULL'))})
SELECT * FROM v UNION ALL SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM {_ACTIVE.format(version=7)})"""

_TARGET_RE = "(?i)sur ([A-Za-z0-9_]+)\\.([A-Za-z0-9_]+)\\.([A-Za-z0-9_]+) de r[ée]f[ée]rence"
DECODE_DESCRIPTIONS_SQL = f"""
SELECT case_id,
       CASE WHEN regexp_matches(coalesce(description, ''), '{_TARGET_RE}')
            THEN regexp_extract(description, '{_TARGET_RE}', 1) || '.' || regexp_extract(description, '{_TARGET_RE}', 2)
       END AS ref_table,
       CASE WHEN regexp_matches(coalesce(description, ''), '{_TARGET_RE}')
            THEN regexp_extract(description, '{_TARGET_RE}', 3) END AS ref_column,
       CASE WHEN strpos(coalesce(description, ''), 'RULE_SQL:') > 0
            THEN nullif(regexp_replace(substr(description, strpos(description, 'RULE_SQL:') + 9),
                                       '^\\s+|\\s+$', '', 'g'), '') END AS rule_sql
FROM test_cases"""

RESOLVE_CASE_TABLES_SQL = f"""
WITH p AS (SELECT table_name, string_split({_norm_sql('table_name')}, '.') AS parts
           FROM (SELECT DISTINCT table_name FROM test_cases)),
     r AS (SELECT table_name,
                  CASE WHEN len(parts) > 3 OR list_contains(parts, '') THEN NULL
                       WHEN len(parts) = 3 THEN parts[2] WHEN len(parts) = 2 THEN parts[1]
                       ELSE 'CUSTOMER_SCHEMA' END AS schema_name,
                  CASE WHEN len(parts) > 3 OR list_contains(parts, '') THEN NULL
                       ELSE parts[len(parts)] END AS table_only FROM p)
SELECT r.*, EXISTS (SELECT 1 FROM catalog_columns c WHERE {_norm_sql('c.schema_name')} = r.schema_name
                    AND {_norm_sql('c.table_name')} = r.table_only) AS in_catalog FROM r"""

MODEL_CATALOG_DRIFT_SQL = f"""
WITH d AS (SELECT s, t, c, first(data_type ORDER BY ordinal, data_type) AS declared_type
           FROM (SELECT {_norm_sql('schema_name')} AS s, {_norm_sql('table_name')} AS t, {_norm_sql('column_name')} AS c, ordinal, data_type
                 FROM model_columns) GROUP BY s, t, c),
     p AS (SELECT DISTINCT {_norm_sql('schema_name')} AS s, {_norm_sql('table_name')} AS t, {_norm_sql('column_name')} AS c
           FROM catalog_columns)
SELECT coalesce(d.s, p.s) AS schema_name, coalesce(d.t, p.t) AS table_name, coalesce(d.c, p.c) AS column_name,
       CASE WHEN d.s IS NOT NULL AND p.s IS NOT NULL THEN 'both' WHEN d.s IS NOT NULL THEN 'declared_only'
            ELSE 'physical_only' END AS state, d.declared_type
FROM d FULL OUTER JOIN p ON d.s = p.s AND d.t = p.t AND d.c = p.c"""

DOCUMENTATION_ROLLUP_SQL = f"""
WITH r AS ({DOCUMENTATION_RATIO_SQL})
SELECT schema_name, table_name, count(*) AS n_columns, count(*) FILTER (WHERE ratio > 0) AS n_undocumented,
       count(*) FILTER (WHERE ratio > 0) / count(*) AS share
FROM r GROUP BY ROLLUP (schema_name, table_name)"""

_SORTED_KEY_COLS = ("array_to_string(list_sort(list_transform(string_split(column_names, ','), "
                    f"lambda x: {_norm_sql('x')})), ',')")

GENERATED_CASES_SQL = f"""
WITH k AS {_PER_KIND},
     d AS {_DECLARED},
     r AS (SELECT DISTINCT {_norm_sql('child_schema')} AS cs, {_norm_sql('child_table')} AS ct,
                  list_transform(child_columns, lambda x: {_norm_sql('x')}) AS cc,
                  {_norm_sql('parent_schema')} AS ps, {_norm_sql('parent_table')} AS pt,
                  list_transform(parent_columns, lambda x: {_norm_sql('x')}) AS pc FROM model_refs),
     sides AS (SELECT cs AS s, ct AS t, cc AS cols, ps || '.' || pt AS ref_table, pc AS refs, 0 AS o2 FROM r
               UNION SELECT ps, pt, pc, cs || '.' || ct, cc, 1 FROM r),
     tg AS (SELECT rule_id, unnest(targets) AS tg, unnest(range(len(targets))) AS target_pos FROM rules),
     u AS (
       SELECT 'COMPLETUDE' AS kind, d.s, d.t, d.c AS column_names, k.metric_id, k.code,
              0.0 AS low, 0.0 AS high, NULL AS ref_table, NULL AS ref_column, NULL AS rule_sql, NULL AS target,
              0 AS o1, 0 AS o2, '' AS o3
       FROM d JOIN k ON k.kind = 'COMPLETUDE' WHERE d.pk OR d.nn
       UNION ALL
       SELECT 'UNICITE', d.s, d.t, string_agg(d.c, ',' ORDER BY d.o, d.c), k.metric_id, k.code,
              0.0, 0.0, NULL, NULL, NULL, NULL, 1, 0, ''
       FROM d JOIN k ON k.kind = 'UNICITE' WHERE d.pk GROUP BY d.s, d.t, k.metric_id, k.code
       UNION ALL
       SELECT DISTINCT 'INTEGRITE', s, t,
              CASE WHEN len(cols) > 0 THEN array_to_string(cols, ',') ELSE 'UNKNOWN' END, k.metric_id, k.code,
              0.0, 0.0, ref_table, CASE WHEN len(refs) > 0 THEN refs[1] ELSE 'UNKNOWN' END, NULL,
              ref_table || '.' || CASE WHEN len(refs) > 0 THEN refs[1] ELSE 'UNKNOWN' END, 2, o2,
              CASE WHEN len(refs) > 0 THEN array_to_string(refs, ',') ELSE 'UNKNOWN' END
       FROM sides JOIN k ON k.kind = 'INTEGRITE'
       UNION ALL
       SELECT 'TRACABILITE', d.s, d.t, d.c, k.metric_id, k.code, 0.0, 0.0, NULL, NULL, NULL, NULL, 3, 0, ''
       FROM d JOIN k ON k.kind = 'TRACABILITE'
       UNION ALL
       SELECT 'VALIDATION_METIER', {_norm_sql('tg.schema_name')}, {_norm_sql('tg.table_name')},
              {_norm_sql('tg.column_name')}, 'MET_VAL_' || upper(rule_id), 'VAL_METIER',
              coalesce(tg.low, 0.0), coalesce(tg.high, 0.0), NULL, NULL, tg.rule_sql, upper(rule_id),
              4, target_pos, rule_id
       FROM tg WHERE EXISTS (SELECT 1 FROM d WHERE d.s = {_norm_sql('tg.schema_name')}
                             AND d.t = {_norm_sql('tg.table_name')} AND d.c = {_norm_sql('tg.column_name')})),
     keyed AS (SELECT *, s || '.' || t AS table_name,
                      sha256(concat_ws('|', kind, s || '.' || t,
                                       replace({_SORTED_KEY_COLS}, ' ', ''), metric_id, '1', '9',
                                       {_norm_sql('target')})) AS h FROM u),
     named AS (SELECT *, 'TC_' || substr(h, 1, 32) AS case_id,
                      substr(concat_ws('-', code, s, t, replace(column_names, ',', '_'),
                                       upper(substr(h, 1, 8)), '0'), 1, 255) AS name FROM keyed)
SELECT case_id, name, kind, table_name, column_names, metric_id, low, high, CAST(9 AS BIGINT) AS version_id,
       ref_table, ref_column, rule_sql
FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY o1, o2, o3, column_names) AS rn FROM named)
WHERE rn = 1"""

# DuckDB counts the bytes of a character as edits, so others than ASCII become one byte first.
CHECK_REQUESTS_SQL = f"""
WITH k AS (SELECT DISTINCT {_norm_sql('schema_name')} || '.' || {_norm_sql('table_name')} AS t, {_norm_sql('column_name')} AS c FROM catalog_columns),
     n AS (SELECT DISTINCT {_norm_sql('target')} AS name FROM check_requests),
     d AS (SELECT name, t, c, levenshtein(regexp_replace(name, '[^\x00-\x7F]', '~', 'g'), t || '.' || c) AS distance FROM n, k),
     b AS (SELECT name, distance, count(*) AS n, min(t) AS t, min(c) AS c FROM d WHERE distance <= 2 GROUP BY name, distance
           QUALIFY distance = min(distance) OVER (PARTITION BY name))
SELECT request_id, target, CASE WHEN b.n IS NULL THEN 'unknown' WHEN distance = 0 THEN 'exact' WHEN b.n = 1 THEN 'corrected' ELSE 'unclear' END AS state,
       CASE WHEN b.n = 1 THEN t || '.' || b.c END AS matched, distance,
       CASE WHEN b.n = 1 AND m.kind IN ('COMPLETUDE', 'UNICITE', 'TRACABILITE')
            THEN 'TC_' || substr(sha256(concat_ws('|', m.kind, t, b.c, r.metric_id, '1', '1')), 1, 32) END AS case_id
FROM check_requests r LEFT JOIN b ON b.name = {_norm_sql('r.target')} LEFT JOIN {_CLASSIFIED} m ON m.metric_id = r.metric_id"""
