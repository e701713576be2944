"""Checks that people asked for by hand, with names that may be mistyped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.kinds import COMPLETENESS, DOCUMENTATION, UNIQUENESS
from tessera.functions.names import norm, norm_or_empty
from tessera.operators.generate import DEFAULTS, classify_metrics, identify, registry_rows
from tessera.session import written

MANUAL_ORIGIN = "MANUEL"
#: Kinds that need no more than a column to check.
COLUMN_KINDS = (COMPLETENESS, UNIQUENESS, DOCUMENTATION)


def _shortened(names: DataFrame, most: int) -> DataFrame:
    """``name, part``: a hash of each text that a name becomes when up to ``most`` characters are deleted."""
    levels = [names.select("name", F.col("name").alias("left"), F.lit(1).alias("at"))]
    for _ in range(most):
        # Characters are deleted from left to right, so that no pair is deleted twice.
        cut = levels[-1].where(F.length("left") >= F.col("at")).select("name", "left", F.explode(F.sequence("at", F.length("left"))).alias("at"))
        levels.append(cut.select("name", F.concat(F.expr("left(left, at - 1)"), F.expr("substr(left, at + 1)")).alias("left"), "at"))
    return reduce(DataFrame.unionAll, levels).select("name", F.xxhash64("left").alias("part"))


def _alike(names: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """``name, known``: each name with the known ones within ``most`` edits.

    Two such names become the same text when up to ``most`` characters are
    deleted from each.  They meet on a hash of such texts, so only similar
    names are ever compared, and a schema that most names begin with makes no
    busy key.  Names too long to be near a known one are left out before.
    """
    longest = known.agg(F.max(F.length("name"))).first()[0]
    if longest is None:
        return names.select("name", F.col("name").alias("known")).limit(0)
    # Spark takes the shortened names for as few as the names and would send them all to each task.
    shortened = _shortened(known, most).withColumnRenamed("name", "known").hint("shuffle_hash")
    return (_shortened(names.where(F.length("name") <= longest + most), most).join(shortened, "part")
            .where(F.levenshtein("name", "known", most) >= 0).select("name", "known").distinct())


def _heads(names: DataFrame, tails: DataFrame) -> DataFrame:
    """``name, head``: what may be left of a name without its last part, which a dot or a known tail begins."""
    cuts = names.select("name", F.explode(F.sequence(F.lit(0), F.length("name"))).alias("at")).select(
        "name", F.expr("left(name, at)").alias("head"), F.expr("substr(name, at + 1)").alias("tail"))
    return cuts.where("startswith(tail, '.')").unionByName(cuts.join(tails, "tail", "left_semi")).select("name", "head").distinct()


def _candidates(names: DataFrame, known: DataFrame) -> DataFrame:
    """``name, known``: pairs of names, among them all within two edits.

    Known names are taken apart at their last dot, as there are far fewer
    tables than columns.  If that dot is unchanged in a name, what stands
    before it is within two edits of the table.  Else at most one other edit
    is left, so the name begins with the table or ends with the column.
    """
    parts = known.select(F.col("name").alias("known"), F.regexp_extract("name", r"(?s)^(.*)\.", 1).alias("table"),
                         F.regexp_extract("name", r"(?s)([^.]*)$", 1).alias("tail"))
    tables = parts.select(F.col("table").alias("name")).distinct()
    heads = written(_heads(names, parts.select("tail").distinct()), "name-heads")
    near = _alike(heads.select(F.col("head").alias("name")).distinct(), tables, 2).select(F.col("name").alias("head"), F.col("known").alias("table"))
    begun = names.select("name", F.explode(F.sequence(F.lit(0), F.length("name"))).alias("at")).select("name", F.expr("left(name, at)").alias("table"))
    of_table = heads.join(near, "head").select("name", "table").unionAll(begun.join(tables.withColumnRenamed("name", "table"), "table", "left_semi").select("name", "table"))
    return of_table.distinct().join(parts, "table").select("name", "known")


def nearest_names(names: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """``name, distance, n_nearest, nearest`` for each distinct ``name`` that has a known one within ``most`` edits.

    An edit inserts, deletes or replaces a character.  ``n_nearest`` known names
    are equally near; ``nearest`` is the first of them in order.
    """
    names, known = names.select("name").where("name is not null").distinct(), known.select("name").where("name is not null").distinct()
    exact = names.join(known, "name", "left_semi").select("name", F.lit(0).alias("distance"), F.lit(1).cast("long").alias("n_nearest"), F.col("name").alias("nearest"))
    longest = known.agg(F.max(F.length("name"))).first()[0] or 0
    rest = written(names.join(known, "name", "left_anti").where(F.length("name") <= longest + most), "inexact-names")
    dotted = F.contains("name", F.lit(".")) if most <= 2 else F.lit(False)
    pairs = (_alike(rest, known.where(~dotted), most).unionAll(_candidates(rest, known.where(dotted)))
             .withColumn("distance", F.levenshtein("name", "known", most)).where("distance >= 0"))
    by_distance = pairs.groupBy("name", "distance").agg(F.count(F.lit(1)).alias("n"), F.min("known").alias("nearest"))
    near = by_distance.groupBy("name").agg(F.min(F.struct("distance", "n", "nearest")).alias("b"))
    return exact.unionAll(near.select("name", "b.distance", "b.n", "b.nearest"))


def catalog_names(catalog: DataFrame) -> DataFrame:
    """``name, table_name, column_name`` of each column of the live catalog, names normalised."""
    schema, table, column = norm("schema_name"), norm("table_name"), norm("column_name")
    return (catalog.select(F.concat_ws(".", schema, table, column).alias("name"), F.struct(schema.alias("schema"), table.alias("table"), column.alias("column")).alias("c"))
            .groupBy("name").agg(F.min("c").alias("c")).select("name", "c.*"))


def resolve_requests(requests: DataFrame, catalog: DataFrame, nearest: DataFrame, metrics: DataFrame, source_id: int, version_id: int) -> DataFrame:
    """The requests with the column each one means and the case it asks for.

    ``nearest`` are the :func:`nearest_names` of their normalised targets among
    :func:`catalog_names`.  ``state`` is ``exact``, ``corrected`` (one nearest
    name), ``unclear`` (several) or ``unknown`` (none, also for a null target).
    ``matched`` and ``case_id`` are null for the last two; there is no case
    either for a metric that measures more than a column.
    """
    state = (F.when(F.col("distance").isNull(), "unknown").when(F.col("distance") == 0, "exact")
             .when(F.col("n_nearest") == 1, "corrected").otherwise("unclear"))
    columns = catalog_names(catalog).withColumnRenamed("name", "matched")
    kinds = classify_metrics(metrics).where(F.col("kind").isin(*COLUMN_KINDS)).select("metric_id", "kind", norm_or_empty("code").alias("code"))
    found = (requests.withColumn("name", norm("target")).join(nearest, "name", "left").withColumn("state", state)
             .withColumn("matched", F.when(F.col("state").isin("exact", "corrected"), F.col("nearest")))
             .join(columns, "matched", "left").join(kinds, "metric_id", "left")
             .withColumn("table_name", F.concat_ws(".", "schema", "table")).withColumn("column_names", F.col("column"))
             .withColumn("target_text", F.col("target")).withColumn("target", F.lit(None).cast("string")))
    named = identify(found.drop("name"), source_id, version_id).withColumnRenamed("name", "case_name")
    asked = F.col("matched").isNotNull() & F.col("kind").isNotNull()
    return named.select("request_id", "requested_at", F.col("target_text").alias("target"), "state", "matched", "distance",
                        F.when(asked, F.col("case_id")).alias("case_id"), "case_name", "kind", "table_name", "column_names", "metric_id", "high")


def requested_cases(resolved: DataFrame, source_id: int, version_id: int, created_on) -> DataFrame:
    """One registry row for each case asked for; the earliest request sets its upper bound."""
    fields = [c for c in resolved.columns if c != "case_id"]
    first = (resolved.where("case_id is not null").groupBy("case_id")
             .agg(F.min_by(F.struct(*fields), F.struct("requested_at", "request_id")).alias("r")).select("case_id", "r.*"))
    null = F.lit(None).cast("string")
    cases = first.withColumns({"name": F.col("case_name"), "low": F.lit(DEFAULTS["low"]), "ref_table": null, "ref_column": null, "rule_sql": null,
                               "ref_columns": null, "direction": null, "description": F.concat(F.lit("Asked for as "), "target")})
    return registry_rows(cases, source_id, version_id, created_on, origin=MANUAL_ORIGIN)
