"""When a case's measured level changed: the greatest cumulative deviation from its mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.sequences import time_bucket

#: Greater measures are taken for faults.
MOST = 1e12


def measure_shifts(measures: DataFrame) -> DataFrame:
    """The most likely change of level of each case with two usable measures or more.

    ``measures`` has ``case_id, executed_at, measure_id, value``.  Returns
    ``case_id, n_values, shifted_at`` (the first measure at the new level),
    ``n_before, mean_before, mean_after`` and ``strength``, all null but the
    first two if no value differs.

    Sums run over each day of a case, then over its days: partial sums add up
    in any grouping, so a busy case is spread over many tasks.  They are
    decimals, so the grouping doesn't show in the result.
    """
    value = F.col("value").cast("double")
    usable = value.isNotNull() & ~F.isnan(value) & (F.abs(value) <= MOST)
    rows = measures.where(usable).select("case_id", time_bucket("executed_at").alias("day"), "executed_at", "measure_id",
                                         F.round(value, 4).cast("decimal(17,4)").alias("v"))
    cases = rows.groupBy("case_id").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("total"), F.min("v").alias("least"), F.max("v").alias("most"),
                                        F.stddev_pop(F.col("v").cast("double")).alias("spread")).where("n > 1")
    earlier_days = Window.partitionBy("case_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    no_sum = F.lit(0).cast("decimal(27,4)")
    days = rows.groupBy("case_id", "day").agg(F.count(F.lit(1)).alias("n_day"), F.sum("v").alias("sum_day")).select(
        "case_id", "day", F.coalesce(F.sum("n_day").over(earlier_days), F.lit(0)).alias("k_before"),
        F.coalesce(F.sum("sum_day").over(earlier_days), no_sum).cast("decimal(27,4)").alias("sum_before"))
    in_day = Window.partitionBy("case_id", "day").orderBy("executed_at", "measure_id")
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    local = rows.select("case_id", "day", "executed_at", (F.row_number().over(in_day) - 1).alias("k_day"),
                        F.coalesce(F.sum("v").over(before), no_sum).alias("sum_so_far"))
    joined = local.join(days.join(cases, "case_id"), ["case_id", "day"])  # a day of a case has one row here
    k, so_far = F.col("k_day") + F.col("k_before"), (F.col("sum_so_far") + F.col("sum_before")).cast("decimal(27,4)")
    whole = lambda c: c.cast("decimal(10,0)")
    deviation = F.abs(whole(F.col("n")) * so_far - whole(k) * F.col("total"))  # n times the deviation
    best = joined.withColumns({"k": k, "so_far": so_far, "deviation": deviation}).where("k > 0").groupBy("case_id").agg(
        F.max(F.struct("deviation", (-F.col("k")).alias("first"), "executed_at", "k", "so_far")).alias("b"))
    found = cases.join(best, "case_id")
    number = lambda c: F.col(c).cast("double")
    shifted = lambda c: F.when(F.col("least") < F.col("most"), c)
    return found.select(
        "case_id", F.col("n").alias("n_values"), shifted(F.col("b.executed_at")).alias("shifted_at"), shifted(F.col("b.k")).alias("n_before"),
        shifted(number("b.so_far") / F.col("b.k")).alias("mean_before"),
        shifted((F.col("total") - F.col("b.so_far")).cast("double") / (F.col("n") - F.col("b.k"))).alias("mean_after"),
        shifted(number("b.deviation") / F.col("n") / F.when(F.col("spread") > 0, F.col("spread")) / F.sqrt("n")).alias("strength"))
