"""Analytics over the result history.

The history holds one row per case and execution time, with occasional
duplicates.  A *run* is one (case, execution time); when several rows share
it, the best status wins (OK, KO, NOT_EVALUATED, ERROR), then the greatest
value (NaN above every number, NULL last).  Per-case questions are answered
with aggregations (combined map-side) or with the bucketed windows of
:mod:`tessera.operators.sequences`, so a case holding a large share of the
history is never processed by a single task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.kinds import classify_kind
from tessera.functions.names import norm
from tessera.functions.outcomes import KO, OK, status_rank
from tessera.functions.times import ntz_lit
from tessera.operators.sequences import running_max, time_bucket, with_previous
from tessera.session import written


def run_preference() -> Column:
    """Sort key whose maximum is the preferred row of a run."""
    v = F.col("value")
    return F.struct((-status_rank("status")).alias("r"), v.isNotNull().alias("nn"), v.alias("v"))


def runs(history: DataFrame) -> DataFrame:
    """One row per (case_id, executed_at) with the preferred value and status, and ``n_rows``."""
    return (history.groupBy("case_id", "executed_at")
            .agg(F.max_by(F.struct("value", "status"), run_preference()).alias("_b"),
                 F.count(F.lit(1)).alias("n_rows"))
            .select("case_id", "executed_at", "_b.value", "_b.status", "n_rows"))


def dedupe_history(history: DataFrame) -> DataFrame:
    """Repaired history: one row per (case_id, executed_at) plus ``n_dropped``."""
    return runs(history).select("case_id", "executed_at", "value", "status",
                                (F.col("n_rows") - 1).cast("bigint").alias("n_dropped"))


def latest_status(history: DataFrame) -> DataFrame:
    """Per case: the latest run's value and status, its time and the number of runs."""
    r = runs(history)
    return (r.groupBy("case_id")
            .agg(F.max_by(F.struct("executed_at", "value", "status"), F.col("executed_at")).alias("_l"),
                 F.count(F.lit(1)).alias("n_runs"))
            .select("case_id", F.col("_l.executed_at").alias("last_executed_at"),
                    F.col("_l.value").alias("value"), F.col("_l.status").alias("status"),
                    F.col("n_runs").cast("bigint")))


def registry_view(test_cases: DataFrame, metrics: DataFrame | None = None) -> DataFrame:
    """One registry row per case_id: the latest registration (created_on, then version).

    Gives the case's normalised table, kind (stored, else classified from its
    metric) and weight.
    """
    best = F.struct(F.col("created_on").isNotNull().alias("d0"), F.col("created_on").alias("d"),
                    F.col("version_id").isNotNull().alias("v0"), F.col("version_id").alias("v"))
    cols = ["table_name", "kind", "metric_id", "weight", "low", "high"]
    reg = (test_cases.groupBy("case_id")
           .agg(F.max_by(F.struct(*cols), best).alias("_r"))
           .select("case_id", *[F.col(f"_r.{c}").alias(c) for c in cols]))
    reg = reg.withColumn("table_name", norm("table_name"))
    if metrics is not None:
        m = metrics.select(F.col("metric_id").alias("_mid"), classify_kind("name", "code").alias("_mkind"))
        reg = (reg.join(m, reg["metric_id"] == m["_mid"], "left")
               .withColumn("kind", F.coalesce(F.col("kind"), F.col("_mkind"))).drop("_mid", "_mkind"))
    return reg


def case_health_by_table(history: DataFrame, test_cases: DataFrame, metrics: DataFrame) -> DataFrame:
    """Current outcome counts per audited table and check kind."""
    latest = latest_status(history)
    reg = registry_view(test_cases, metrics).select("case_id", "table_name", "kind", F.lit(True).alias("_known"))
    j = latest.join(reg, "case_id", "left")
    table = F.when(F.col("_known"), F.col("table_name")).otherwise(F.lit("UNKNOWN"))
    kind = F.when(F.col("_known"), F.col("kind")).otherwise(F.lit("UNKNOWN"))
    s = F.col("status")
    out = (j.groupBy(table.alias("table_name"), kind.alias("kind"))
           .agg(F.count_if(s == "OK").alias("n_ok"), F.count_if(s == "KO").alias("n_ko"),
                F.count_if(s == "NOT_EVALUATED").alias("n_not_evaluated"),
                F.count_if(s == "ERROR").alias("n_error")))
    return out.select("table_name", "kind",
                      (F.col("n_ok") + F.col("n_ko") + F.col("n_not_evaluated") + F.col("n_error"))
                      .cast("bigint").alias("n_cases"),
                      *[F.col(c).cast("bigint") for c in ("n_ok", "n_ko", "n_not_evaluated", "n_error")])


def daily_table_score(history: DataFrame, test_cases: DataFrame) -> DataFrame:
    """Weighted share of passing case weight per table and UTC day, among judged cases.

    NULL when all judged cases weigh nothing.
    """
    r = runs(history).withColumn("day", F.to_date("executed_at"))
    daily = (r.groupBy("case_id", "day")
             .agg(F.max_by(F.struct("value", "status"), F.col("executed_at")).alias("_l"))
             .select("case_id", "day", F.col("_l.status").alias("status")))
    reg = registry_view(test_cases).select("case_id", "table_name",
                                           F.coalesce(F.col("weight"), F.lit(1.0)).alias("w"))
    j = daily.join(reg, "case_id", "inner")
    ok_w = F.sum(F.when(F.col("status") == OK, F.col("w")).otherwise(0.0))
    judged_w = F.sum(F.when(F.col("status").isin(OK, KO), F.col("w")).otherwise(0.0))
    out = (j.groupBy("table_name", "day")
           .agg(ok_w.alias("_ok"), judged_w.alias("_judged"),
                F.count_if(F.col("status").isin(OK, KO)).alias("_n_judged"),
                F.count(F.lit(1)).alias("n_cases")))
    return (out.where(F.col("_n_judged") > 0)
            .select("table_name", "day", F.try_divide("_ok", "_judged").alias("score"),
                    F.col("n_cases").cast("bigint")))


def flapping_cases(history: DataFrame) -> DataFrame:
    """Per case: runs, status changes between consecutive runs, and the change rate."""
    r = with_previous(runs(history), "case_id", "executed_at", ["status"])
    changed = F.col("prev_executed_at").isNotNull() & ~F.col("status").eqNullSafe(F.col("prev_status"))
    out = r.groupBy("case_id").agg(F.count(F.lit(1)).alias("n_runs"), F.count_if(changed).alias("n_changes"))
    return out.select("case_id", F.col("n_runs").cast("bigint"), F.col("n_changes").cast("bigint"),
                      F.when(F.col("n_runs") > 1, F.col("n_changes") / (F.col("n_runs") - 1)).alias("flap_rate"))


def failure_transitions(history: DataFrame) -> DataFrame:
    """Runs with status KO whose previous run of the same case is OK (``previous_at`` its time)."""
    r = with_previous(runs(history), "case_id", "executed_at", ["status"])
    return (r.where((F.col("status") == KO) & (F.col("prev_status") == OK))
            .select("case_id", "executed_at", F.col("prev_executed_at").alias("previous_at")))


def longest_failure_streak(history: DataFrame) -> DataFrame:
    """Per case with a KO run: its longest run of consecutive KO results and when it began."""
    r = with_previous(runs(history), "case_id", "executed_at", ["status"])
    ko = F.col("status") == KO
    start = ko & ~F.coalesce(F.col("prev_status") == KO, F.lit(False))
    r = r.withColumn("_start_at", F.when(start, F.col("executed_at")))
    r = running_max(r, "case_id", "executed_at", "_start_at", "streak_start")
    streaks = (r.where(ko).groupBy("case_id", "streak_start").agg(F.count(F.lit(1)).alias("n")))
    best = F.struct((-F.col("n")).alias("n"), F.col("streak_start").alias("t"))
    return (streaks.groupBy("case_id")
            .agg(F.min_by(F.struct("n", "streak_start"), best).alias("_s"))
            .select("case_id", F.col("_s.n").cast("bigint").alias("longest"),
                    F.col("_s.streak_start").alias("streak_start")))


def failing_since(history: DataFrame) -> DataFrame:
    """``case_id, since`` of the cases whose last run is KO: when the unbroken series of KO runs began that ends there.

    Each day of a case gives its last other run and the first KO run after it;
    these short summaries decide, so a busy case is spread over its days.
    """
    day, ko = time_bucket("executed_at"), F.col("status") == KO
    days = Window.partitionBy("case_id", "day")
    r = runs(history).select("case_id", day.alias("day"), "executed_at", ko.alias("ko"))
    r = r.withColumn("sound", F.max(F.when(~F.col("ko"), F.col("executed_at"))).over(days))
    after = F.col("ko") & (F.col("sound").isNull() | (F.col("executed_at") > F.col("sound")))
    per_day = r.groupBy("case_id", "day").agg(F.max("sound").alias("sound"), F.min(F.when(after, F.col("executed_at"))).alias("begun"))
    last = F.to_date(F.max("sound").over(Window.partitionBy("case_id")))
    return (per_day.withColumn("last", last).where("last is null or day >= last")
            .groupBy("case_id").agg(F.min("begun").alias("since")).where("since is not null"))


def stale_cases(latest: DataFrame, history: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Latest cases without a result in [as_of - days, as_of), with their last run before as_of."""
    as_of_ts = _dt.datetime.combine(as_of, _dt.time()) if isinstance(as_of, _dt.date) and \
        not isinstance(as_of, _dt.datetime) else as_of
    since = as_of_ts - _dt.timedelta(days=days)
    before = history.where(F.col("executed_at") < ntz_lit(as_of_ts))
    per_case = (before.groupBy("case_id")
                .agg(F.max("executed_at").alias("last_executed_at"),
                     F.count_if(F.col("executed_at") >= ntz_lit(since)).alias("_recent")))
    ids = latest.select("case_id").distinct()
    j = ids.join(per_case, "case_id", "left")
    return (j.where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
            .select("case_id", "last_executed_at"))


def history_registry_mismatch(history: DataFrame, test_cases: DataFrame) -> DataFrame:
    """Results of unknown cases (with their row count) and registered cases that never ran."""
    hist_ids = history.groupBy("case_id").agg(F.count(F.lit(1)).alias("n_results"))
    reg_ids = test_cases.select("case_id").distinct()
    unknown = (hist_ids.join(reg_ids, "case_id", "left_anti")
               .select("case_id", F.lit("unknown_case").alias("side"), F.col("n_results").cast("bigint")))
    never = (reg_ids.join(hist_ids.select("case_id"), "case_id", "left_anti")
             .select("case_id", F.lit("never_run").alias("side"), F.lit(0).cast("bigint").alias("n_results")))
    return unknown.unionByName(never)


def threshold_verdict_history(history: DataFrame, test_cases: DataFrame) -> DataFrame:
    """Stored results re-judged against their case's bounds, where the bounds are unambiguous.

    Only cases registered with exactly one distinct (low, high) pair (NULLs
    compared as values) are judged.  ``verdict``: ERROR for a NULL value, NULL
    when a bound is NULL, OK inside [low, high], KO otherwise (NaN included).
    """
    bounds = (test_cases.groupBy("case_id", "low", "high").agg(F.lit(1).alias("_x"))
              .groupBy("case_id").agg(F.count(F.lit(1)).alias("_n"),
                                      F.first("low").alias("low"), F.first("high").alias("high"))
              .where(F.col("_n") == 1).drop("_n"))
    j = history.join(bounds, "case_id", "inner")
    v, lo, hi = F.col("value"), F.col("low"), F.col("high")
    verdict = (F.when(v.isNull(), F.lit("ERROR"))
               .when(lo.isNull() | hi.isNull(), F.lit(None).cast("string"))
               .when((v >= lo) & (v <= hi) & ~F.isnan(v), F.lit("OK"))
               .otherwise(F.lit("KO")))
    return j.select("case_id", "executed_at", "value", "low", "high", "status", verdict.alias("verdict"),
                    F.coalesce(verdict == F.col("status"), F.lit(False)).alias("agrees"))


def suggest_bounds(history: DataFrame, min_values: int = 20, low_q: float = 0.01,
                   high_q: float = 0.99, n_buckets: int = 100) -> DataFrame:
    """Nearest-rank percentile bounds per case from its judged, finite measurements.

    Values come from distinct (executed_at, value, status) rows with status
    OK or KO and a non-NULL, non-NaN value.  Cases with fewer than
    ``min_values`` values get no row.  ``low`` is the ceil(low_q * n)-th
    smallest value and ``high`` the ceil(high_q * n)-th.

    The ranks are exact but never need all values of a case in one task:
    repeated values shrink to one row with their number, approximate cut
    points split each case's values into about ``n_buckets`` value ranges, a
    count per (case, range) locates the range that holds each wanted rank, and
    running counts over the distinct values of that one range find the value.
    """
    vals = (history.where(F.col("status").isin(OK, KO) & F.col("value").isNotNull() & ~F.isnan("value"))
            .select("case_id", "executed_at", "value", "status").distinct()
            .select("case_id", "value"))
    qs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = written(vals.groupBy("case_id")
            .agg(F.percentile_approx("value", qs, 10 * n_buckets).alias("cuts"),
                 F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_values)
            .select("case_id", "n", F.array_distinct("cuts").alias("cuts"),
                    F.ceil(F.col("n") * F.lit(low_q)).alias("k_low"),
                    F.ceil(F.col("n") * F.lit(high_q)).alias("k_high")), "cut-points")
    # bucket b holds values v with cuts[b-1] < v <= cuts[b] (b counted from 0)
    counted = vals.groupBy("case_id", "value").agg(F.count(F.lit(1)).alias("times"))
    # A busy case is split where it is joined, and then partitioned by value range too.
    bucketed = (counted.join(cuts.select("case_id", "cuts"), "case_id")
                .select("case_id", "value", "times", F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("b"))
                .repartition("case_id", "b"))
    per_bucket = bucketed.groupBy("case_id", "b").agg(F.sum("times").alias("c"))
    w = Window.partitionBy("case_id").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (per_bucket.withColumn("upto", F.sum("c").over(w))
             .withColumn("before", F.col("upto") - F.col("c"))
             .join(cuts.select("case_id", "k_low", "k_high"), "case_id"))
    targets = (spans.where((F.col("k_low") > F.col("before")) & (F.col("k_low") <= F.col("upto")))
               .select("case_id", "b", F.lit("low").alias("which"), (F.col("k_low") - F.col("before")).alias("r"))
               .unionByName(
                   spans.where((F.col("k_high") > F.col("before")) & (F.col("k_high") <= F.col("upto")))
                   .select("case_id", "b", F.lit("high").alias("which"),
                           (F.col("k_high") - F.col("before")).alias("r"))))
    inside = bucketed.join(targets.select("case_id", "b").distinct(), ["case_id", "b"], "left_semi")
    wr = Window.partitionBy("case_id", "b").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("last_rank", F.sum("times").over(wr))
    picked = ranked.join(targets, ["case_id", "b"]).where(
        (F.col("r") <= F.col("last_rank")) & (F.col("r") > F.col("last_rank") - F.col("times")))
    out = picked.groupBy("case_id").agg(
        F.max(F.when(F.col("which") == "low", F.col("value"))).alias("low"),
        F.max(F.when(F.col("which") == "high", F.col("value"))).alias("high"))
    return (out.join(cuts.select("case_id", "n"), "case_id")
            .select("case_id", F.col("n").cast("bigint").alias("n_values"), "low", "high"))


def daily_status_counts(history: DataFrame) -> DataFrame:
    """Per UTC day and status: stored results (duplicates included) and distinct cases."""
    return (history.groupBy(F.to_date("executed_at").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("n_results"), F.count_distinct("case_id").alias("n_cases"))
            .select("day", "status", F.col("n_results").cast("bigint"), F.col("n_cases").cast("bigint")))


def metric_usage(metrics: DataFrame, test_cases: DataFrame) -> DataFrame:
    """How the registry uses each metric, including metrics cases name but nobody registered.

    One row per metric id found in either table: its classified kind (NULL
    when unregistered), whether it is registered, the number of distinct
    cases and of distinct (normalised) tables using it, and the latest
    registration date.
    """
    m = metrics.select("metric_id", classify_kind("name", "code").alias("kind"), F.lit(True).alias("registered"))
    used = (test_cases.groupBy("metric_id")
            .agg(F.count_distinct("case_id").alias("n_cases"),
                 F.count_distinct(norm("table_name")).alias("n_tables"),
                 F.max("created_on").alias("last_created_on")))
    j = m.join(used, "metric_id", "full_outer")
    return j.select("metric_id", "kind", F.coalesce("registered", F.lit(False)).alias("registered"),
                    F.coalesce("n_cases", F.lit(0)).cast("bigint").alias("n_cases"),
                    F.coalesce("n_tables", F.lit(0)).cast("bigint").alias("n_tables"), "last_created_on")


def _finite(col: str) -> F.Column:
    return F.col(col).isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(float("inf")))


def case_value_drift(measures: DataFrame) -> DataFrame:
    """Per case: how far its latest value lies from its usual one, as a share of its bounds.

    ``usual`` is the median of the case's earlier and simultaneous values;
    ``drift`` is positive when the value rose, and ``room`` is what is left to
    the nearer bound, negative outside.  Both are NULL without real bounds.
    Values are counted before they are brought together per case, so a case
    that is measured all the time costs one row for each distinct value.
    """
    counting = measures.where(_finite("value"))
    newest = F.max_by(F.struct("measure_id", "executed_at", "value", "low", "high"), F.struct("executed_at", "measure_id"))
    latest = counting.groupBy("case_id").agg(newest.alias("latest"))
    others = (counting.join(latest.select("case_id", F.col("latest.measure_id").alias("latest_id")), "case_id")
              .where(F.col("measure_id") != F.col("latest_id")).groupBy("case_id", "value").agg(F.count(F.lit(1)).alias("n")))
    usual = others.groupBy("case_id").agg(F.sum("n").alias("n_before"), F.percentile("value", 0.5, F.col("n")).alias("usual"))
    out = latest.select("case_id", F.col("latest.executed_at").alias("last_executed_at"), "latest.value", "latest.low", "latest.high").join(usual, "case_id", "left")
    width = F.when(_finite("low") & _finite("high") & (F.col("low") < F.col("high")), F.col("high") - F.col("low"))
    return out.select("case_id", "last_executed_at", "value", "low", "high", F.coalesce("n_before", F.lit(0)).cast("bigint").alias("n_before"), "usual",
                      ((F.col("value") - F.col("usual")) / width).alias("drift"),
                      (F.least(F.col("value") - F.col("low"), F.col("high") - F.col("value")) / width).alias("room"))
