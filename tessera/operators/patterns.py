"""Where marked rows gather: combinations of column values in which they are unusually frequent."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standing_out(rows: DataFrame, columns: list[str], marked: str, size: int = 3, least: int = 3, least_permille: int = 5, least_lift: int = 2) -> DataFrame:
    """``pattern, n_lines, n_marked, share, lift`` of value combinations where ``marked`` rows stand out.

    A pattern gives one to ``size`` of ``columns`` a value each; null is a value
    like any other.  It needs ``least`` marked rows, ``least_permille`` of all
    marked ones, and ``least_lift`` times their overall share.

    A combination can only be frequent if each of its values is.  So the
    frequent single values are found first: no more than 1000 /
    ``least_permille`` for each column.  Each row then forms only the
    combinations of those that it holds, and they are counted before they are
    shuffled.
    """
    total, n_marked = rows.agg(F.count(F.lit(1)), F.count_if(marked)).first()
    enough = lambda c: (c >= least) & (c * 1000 >= least_permille * n_marked)
    columns = sorted(columns)
    singles = F.array(*(F.struct(F.lit(i).alias("i"), F.col(f"`{c}`").cast("string").alias("value")) for i, c in enumerate(columns)))
    frequent: dict[int, list] = {i: [] for i in range(len(columns))}
    for r in rows.where(marked).select(F.inline(singles)).groupBy("i", "value").count().where(enough(F.col("count"))).collect():
        frequent[r["i"]].append(r["value"])

    def item(i: int) -> Column:
        """``column=value``, or null if that value isn't frequent."""
        value = F.col(f"`{columns[i]}`").cast("string")
        known = value.isin([v for v in frequent[i] if v is not None])
        if None in frequent[i]:
            known = value.isNull() | known
        return F.when(known, F.concat(F.lit(f"{columns[i]}="), F.coalesce(value, F.lit("NULL"))))

    items = rows.select(F.col(marked).alias("marked"), *(item(i).alias(f"i{i}") for i in range(len(columns))))
    joined = [_joined(group) for n in range(1, size + 1) for group in combinations([i for i in frequent if frequent[i]], n)]
    if not joined:
        joined = [F.lit(None).cast("string")]
    counts = items.select("marked", F.explode(F.array_compact(F.array(*joined))).alias("pattern")).groupBy("pattern").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("marked").alias("n_marked"))
    stands_out = enough(F.col("n_marked")) & (F.col("n_marked") * total >= F.lit(least_lift * n_marked) * F.col("n_lines"))
    share = F.col("n_marked") / F.col("n_lines")
    return counts.where(stands_out).select("pattern", "n_lines", "n_marked", share.alias("share"), (share / F.lit(n_marked / max(total, 1))).alias("lift"))


def _joined(group: tuple[int, ...]) -> Column:
    """The items of some columns with commas between them; null if one of them is."""
    parts = [F.col(f"i{i}") for i in group]
    return F.concat(parts[0], *(x for p in parts[1:] for x in (F.lit(","), p)))
