"""Ordered-run helpers that do not put a whole key into one task.

Looking at the previous run of a case, or a running total over its runs, is
naturally a window partitioned by case.  When one case holds a large share
of all results, that window sends all of its rows to a single task.  These
helpers partition the window by (key, time bucket) instead and stitch the
buckets together through a small per-bucket summary (one row per key and
bucket), whose own window is short.  The result equals the plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: str) -> Column:
    """Bucket of a timestamp used to split a key's runs: its UTC day."""
    return F.to_date(F.col(ts))


def sequence_context(runs: DataFrame, key: str, ts: str, prev=(), sums=(), maxes=(),
                     exclusive_sums: bool = False) -> DataFrame:
    """Add the key's previous run and running aggregates in one pass.

    - ``prev``: columns of the previous run, as ``prev_<col>``, plus
      ``prev_<ts>`` (NULL for a key's first run);
    - ``sums``: ``cum_<col>``, the sum over the key's runs up to this one
      (earlier runs only with ``exclusive_sums``);
    - ``maxes``: ``max_<col>``, the greatest non-NULL value up to this one.

    ``runs`` must hold one row per (key, ts).  One window sorted by
    (key, bucket, ts), one per-bucket summary and one join.
    """
    prev, sums, maxes = list(prev), list(sums), list(maxes)
    b = "_bucket"
    df = runs.withColumn(b, time_bucket(ts))
    w = Window.partitionBy(key, b).orderBy(ts)
    w_sum = w.rowsBetween(Window.unboundedPreceding, -1 if exclusive_sums else Window.currentRow)
    w_max = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_struct = F.struct(F.col(ts).alias("t"), *[F.col(c) for c in prev])
    local = df
    if prev:
        local = local.withColumn("_lp", F.lag(prev_struct).over(w))
    for c in sums:
        local = local.withColumn(f"_ls_{c}", F.coalesce(F.sum(c).over(w_sum), F.lit(0)))
    for c in maxes:
        local = local.withColumn(f"_lm_{c}", F.max(c).over(w_max))
    aggs = []
    if prev:
        aggs.append(F.max_by(prev_struct, F.col(ts)).alias("_last"))
    aggs += [F.sum(c).alias(f"_bs_{c}") for c in sums] + [F.max(c).alias(f"_bm_{c}") for c in maxes]
    summary = df.groupBy(key, b).agg(*aggs)
    ws = Window.partitionBy(key).orderBy(b)
    ws_before = ws.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    if prev:
        carry_cols.append(F.lag("_last").over(ws).alias("_cp"))
    carry_cols += [F.coalesce(F.sum(f"_bs_{c}").over(ws_before), F.lit(0)).alias(f"_cs_{c}") for c in sums]
    carry_cols += [F.max(f"_bm_{c}").over(ws_before).alias(f"_cm_{c}") for c in maxes]
    carry = summary.select(key, b, *carry_cols)
    out = local.join(carry, [key, b], "left")
    drop = [b]
    if prev:
        out = out.withColumn("_prev", F.coalesce(F.col("_lp"), F.col("_cp")))
        out = out.withColumn(f"prev_{ts}", F.col("_prev.t"))
        for c in prev:
            out = out.withColumn(f"prev_{c}", F.col(f"_prev.{c}"))
        drop += ["_lp", "_cp", "_prev"]
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_ls_{c}") + F.coalesce(F.col(f"_cs_{c}"), F.lit(0)))
        drop += [f"_ls_{c}", f"_cs_{c}"]
    for c in maxes:
        out = out.withColumn(f"max_{c}", F.greatest(F.col(f"_lm_{c}"), F.col(f"_cm_{c}")))
        drop += [f"_lm_{c}", f"_cm_{c}"]
    return out.drop(*drop)


def with_previous(runs: DataFrame, key: str, ts: str, cols) -> DataFrame:
    """Add ``prev_<ts>`` and ``prev_<col>`` for each column: the key's previous run."""
    return sequence_context(runs, key, ts, prev=cols)


def running_max(runs: DataFrame, key: str, ts: str, col: str, out: str) -> DataFrame:
    """Add ``out``: the greatest non-NULL ``col`` over the key's runs up to this one."""
    return sequence_context(runs, key, ts, maxes=[col]).withColumnRenamed(f"max_{col}", out)


def running_sums(runs: DataFrame, key: str, ts: str, cols, exclusive: bool = False) -> DataFrame:
    """Add ``cum_<col>`` for each column: the sum over the key's runs up to this one.

    With ``exclusive`` the current run is left out (sums over earlier runs).
    """
    return sequence_context(runs, key, ts, sums=cols, exclusive_sums=exclusive)
