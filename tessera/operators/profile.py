"""Column profiles and cheap estimates over an audited table.

All profiles are aggregations over the table: exact counts, mergeable
sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) or a Bernoulli row sample.  They shuffle partial aggregates, not
raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _entries(columns, fields) -> F.Column:
    return F.array(*[F.struct(F.lit(c.lower()).alias("column_name"),
                              *[F.col(f"{f}_{i}").alias(f) for f in fields])
                     for i, c in enumerate(columns)])


def _canonical(col: F.Column, dtype: T.DataType) -> F.Column:
    """Text that is equal exactly when two values of one column are equal."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)  # -0.0 equals 0.0
    if isinstance(dtype, T.BinaryType):
        return F.hex(col)
    return col.cast("string")


def column_profile(df: DataFrame, columns=None) -> DataFrame:
    """Per column: non-NULL rows and exact distinct non-NULL values.

    Values compare by value in the column's own type (decimals by value, -0.0
    equal to 0.0).  Every row is laid out long as (column, canonical value)
    cells; the aggregation by cell is combined map-side, so only the distinct
    cells of each split are shuffled, and a second small aggregation counts
    them per column.
    """
    columns = list(df.columns) if columns is None else list(columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(*[F.struct(F.lit(i).alias("i"), _canonical(F.col(f"`{c}`"), types[c]).alias("v"))
                      for i, c in enumerate(columns)])
    pairs = df.select(F.inline(cells)).groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    per_col = pairs.groupBy("i").agg(F.count("v").alias("distinct_values"),
                                     F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("n"))), F.lit(0))
                                     .alias("non_null"))
    names = F.array(*[F.lit(c.lower()) for c in columns])
    return per_col.select(F.element_at(names, F.col("i") + 1).alias("column_name"),
                          F.col("non_null").cast("bigint"), F.col("distinct_values").cast("bigint"))


def approx_distinct(df: DataFrame, columns=None, rsd: float = 0.01) -> DataFrame:
    """Per column: HyperLogLog++ estimate of distinct non-NULL values and exact non-NULL rows.

    Columns are laid out long, as (column index, 64-bit hash of the value), and
    aggregated by column index: one compact sketch per column and partition
    instead of one very wide aggregation buffer, which keeps the sketch
    precise (``rsd`` 1%) and the aggregation fast.
    """
    columns = list(df.columns) if columns is None else list(columns)
    cells = F.array(*[F.struct(F.lit(i).alias("i"),
                               F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias("h"))
                      for i, c in enumerate(columns)])
    long = df.select(F.inline(cells))
    per_col = long.groupBy("i").agg(F.approx_count_distinct("h", rsd).alias("approx_distinct"),
                                    F.count("h").alias("non_null"))
    names = F.array(*[F.lit(c.lower()) for c in columns])
    return per_col.select(F.element_at(names, F.col("i") + 1).alias("column_name"),
                          F.col("approx_distinct").cast("bigint"), F.col("non_null").cast("bigint"))


def approx_quantiles(df: DataFrame, columns, qs=(0.01, 0.5, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per (column, q): an approximate quantile of the non-NULL values.

    ``percentile_approx`` keeps a mergeable summary per partition; with
    ``accuracy`` 10000 the rank error is at most 1/10000 of the row count.
    """
    qs = [float(q) for q in qs]
    aggs = [F.percentile_approx(F.col(f"`{c}`").cast("double"), qs, accuracy).alias(f"v{i}")
            for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c.lower()).alias("column_name"), F.lit(q).alias("q"),
                                 F.col(f"v{i}")[j].alias("value"))
                        for i, c in enumerate(columns) for j, q in enumerate(qs)])
    return wide.select(F.inline(entries)).select("column_name", "q", F.col("value").cast("double"))


def sampled_violation_rates(df: DataFrame, predicates: dict[str, str], fraction: float = 0.01,
                            seed: int | None = None) -> DataFrame:
    """Violation rate of each predicate estimated on a Bernoulli row sample.

    Every row enters the sample independently with probability ``fraction``;
    ``rate`` is violating sampled rows over sampled rows.
    """
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    aggs = [F.count(F.lit(1)).alias("sampled_rows")]
    aggs += [F.count_if(F.expr(sql)).alias(f"r{i}") for i, sql in enumerate(predicates.values())]
    wide = sample.alias("t").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(name).alias("rule_id"), F.col(f"r{i}").alias("bad"))
                        for i, name in enumerate(predicates)])
    return (wide.select("sampled_rows", F.inline(entries))
            .select("rule_id",
                    F.when(F.col("sampled_rows") > 0, F.col("bad") / F.col("sampled_rows")).alias("rate"),
                    F.col("sampled_rows").cast("bigint")))


def quality_by_key(df: DataFrame, key: str, measures: dict[str, F.Column]) -> DataFrame:
    """Per value of ``key`` (NULL its own group): row count and conditional counts.

    The aggregation is combined map-side, so a key holding a large share of
    the rows costs one partial row per input split.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"),
                               *[F.count_if(cond).alias(name) for name, cond in measures.items()])


def violations_by_key(df: DataFrame, key: str, predicates: dict[str, str]) -> DataFrame:
    """Per value of ``key`` and rule: rows and violating rows, from one scan.

    All rule predicates are counted in one aggregation by key (combined
    map-side), then laid out as one row per (key, rule).
    """
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(F.expr(sql)).alias(f"r{i}")
                                               for i, sql in enumerate(predicates.values())]
    wide = df.alias("t").groupBy(key).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(name).alias("rule_id"), F.col(f"r{i}").alias("violations"))
                        for i, name in enumerate(predicates)])
    return wide.select(key, F.col("_n").cast("bigint").alias("n_rows"), F.inline(entries)).select(
        key, "rule_id", "n_rows", F.col("violations").cast("bigint"))
