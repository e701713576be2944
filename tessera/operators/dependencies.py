"""Columns that follow from others: dependencies that hold in all rows, as candidates for rules."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a value's print, and how many prints fit into a long.
BITS, PRINTS = 4, 16
#: Most column sets that one pass over the rows forms keys for.
SETS_AT_ONCE = 128
#: Most keys that are shuffled before their files are removed, and the setting that removes them.
KEYS_AT_ONCE, CLEAN_UP = 50_000_000, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _keys(rows: DataFrame, sets: list[tuple[str, ...]], carried: list[str], values: list[str] | None = None) -> DataFrame:
    """``i, k1, k2``, and the ``carried`` columns, for each row and set ``i`` of columns without a null in it.

    The key of the columns' values is a hash of 96 bits.  With ``values``,
    ``v`` is a hash of the value in the column ``values[i]``, which isn't null
    either.
    """
    def key(i: int) -> Column:
        columns = [F.col(f"`{c}`") for c in sets[i]]
        fields = [F.lit(i).alias("i"), F.xxhash64(*columns).alias("k1"), F.hash(*columns).alias("k2")]
        if values is not None:
            columns.append(F.col(f"`{values[i]}`"))
            fields.append(F.xxhash64(columns[-1]).alias("v"))
        return F.when(reduce(Column.__and__, (c.isNotNull() for c in columns)), F.struct(*fields))

    parts = [rows.select(*carried, F.inline(F.array(*(key(i) for i in range(start, min(start + SETS_AT_ONCE, len(sets)))))))
             for start in range(0, len(sets), SETS_AT_ONCE)]
    return reduce(DataFrame.unionAll, parts).where("i is not null")


def _survey(rows: DataFrame, columns: list[str], sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], tuple[int, set[str]]]:
    """Per set of columns, the rows that share its values with another row, and columns that surely don't follow from it.

    Each value has a print of a few bits.  If the prints in a group of equal
    keys differ, so do the values.
    """
    words = range(0, len(columns), PRINTS)

    def word(start: int, missing: int) -> Column:
        prints = (F.shiftleft(F.when(F.col(f"`{c}`").isNull(), F.lit(missing)).otherwise(F.xxhash64(f"`{c}`").bitwiseAND(2**BITS - 1)).cast("long"), BITS * i)
                  for i, c in enumerate(columns[start:start + PRINTS]))
        return reduce(Column.bitwiseOR, prints)

    carried = [f"{form}{w}" for w in words for form in ("any", "all")]
    prints = rows.select("*", *(c for w in words for c in (word(w, 0).alias(f"any{w}"), word(w, 2**BITS - 1).alias(f"all{w}"))))
    groups = _keys(prints, sets, carried).groupBy("i", "k1", "k2").agg(
        F.count(F.lit(1)).alias("n"), *(f(c).alias(c) for w in words for f, c in ((F.bit_or, f"any{w}"), (F.bit_and, f"all{w}"))))
    found = groups.groupBy("i").agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("n"),
                                    *(F.bit_or(F.col(f"any{w}").bitwiseAND(F.bitwise_not(f"all{w}"))).alias(f"differ{w}") for w in words))
    return {sets[r["i"]]: (r["n"], {c for i, c in enumerate(columns) if r[f"differ{i - i % PRINTS}"] >> BITS * (i % PRINTS) & 2**BITS - 1})
            for r in found.collect()}


def _confirm(rows: DataFrame, pairs: list[tuple[tuple[str, ...], str]]) -> dict[tuple[tuple[str, ...], str], tuple[int, bool]]:
    """Per set of columns and dependent column: rows that share the set's values with another row, and whether it depends."""
    groups = _keys(rows, [x for x, _ in pairs], [], [a for _, a in pairs]).groupBy("i", "k1", "k2").agg(
        F.count(F.lit(1)).alias("n"), (F.min("v") == F.max("v")).alias("same"))
    found = groups.groupBy("i").agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("n"), F.bool_and("same").alias("holds"))
    return {pairs[r["i"]]: (r["n"], r["holds"]) for r in found.collect()}


def minimal_dependencies(rows: DataFrame, size: int = 3, least_percent: int = 1) -> DataFrame:
    """``determinants, dependent, n_support`` of the dependencies that hold in all ``rows``, which must be distinct.

    Up to ``size`` columns determine another if no two rows agree in them and
    differ in it; rows with a null in any of these columns take no part.  Only
    dependencies without a superfluous determinant are returned.  ``n_support``
    counts the rows that share their determinants with another one and must
    be ``least_percent`` of all rows.  An empty table has no dependencies.

    The search goes from single columns to larger sets.  A set is formed only
    if none of its parts determines the column already and each has enough
    support, as neither can change when columns are added.  One pass over the
    rows rules out nearly all dependencies of a level, and a second one
    confirms the rest.  What is shuffled is of fixed size for each group of
    equal values, so a frequent value doesn't fill a task.  Large tables are
    searched for a few sets at a time, so that disks hold the keys of those
    only.  ``rows`` is read many times and should be a written table.
    """
    columns = sorted(rows.columns)
    total = rows.count()
    found = []
    undecided = {((), a) for a in columns}
    at_once = max(1, KEYS_AT_ONCE // max(1, total))

    def in_turn(look, items: list) -> dict:
        return {x: f for i in range(0, len(items), at_once) for x, f in look(items[i:i + at_once]).items()}

    conf = rows.sparkSession.conf
    before = conf.get(CLEAN_UP, None)
    conf.set(CLEAN_UP, "true")
    try:
        for n in range(1, size + 1):
            dependents = {x: [a for a in columns if a not in x and all((part, a) in undecided for part in combinations(x, n - 1))]
                          for x in combinations(columns, n)}
            sets = [x for x, a in dependents.items() if a]
            if not sets or not total:
                break
            surveyed = {x: s for x, s in in_turn(lambda some: _survey(rows, columns, some), sets).items() if s[0] * 100 >= least_percent * total}
            confirmed = in_turn(lambda some: _confirm(rows, some), [(x, a) for x, (_, differ) in surveyed.items() for a in dependents[x] if a not in differ])
            found += [(",".join(x).lower(), a.lower(), support) for (x, a), (support, holds) in confirmed.items()
                      if holds and support * 100 >= least_percent * total]
            # A column that is null wherever the set isn't has no group to confirm: it holds, without support.
            undecided = {(x, a) for x, (_, differ) in surveyed.items() for a in dependents[x]
                         if a in differ or not confirmed.get((x, a), (0, True))[1]}
    finally:
        conf.unset(CLEAN_UP) if before is None else conf.set(CLEAN_UP, before)
    return rows.sparkSession.createDataFrame(found, "determinants string, dependent string, n_support bigint")
