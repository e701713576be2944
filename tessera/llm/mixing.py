"""Mixing sources to target weights along a curriculum.

Each source has a weight that may change in the course of training.  The
integral of that schedule, scaled to the words that the source is to supply,
is the source's demand up to any moment.  A source offers its documents in a
fixed shuffled order, again and again; inverting the demand at the number of
words offered before a document gives the moment at which it is trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import numbered, save, words_in

#: Parts that each source's shuffled order is cut into, so that no source is one task.
SLICES = 4096


def source_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Adds ``target`` to ``sources`` (one row each, with ``source_size`` and ``weight``).

    Sources share the sum of all sizes by weight.  None supplies more than
    ``max_repeats`` times its size; what it can't is shared by the others.
    Going from the source that is full first to the last, the share per
    weight rises while sources are full and falls after, so its greatest
    value is the one at which all shares add up.
    """
    order = Window.orderBy((F.col("most") / F.col("load")).asc_nulls_last(), "source")
    # One row per source: a summary, whose size is the number of sources.
    filled = (sources.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("load", F.when(F.col("weight") > 0, F.col("weight").cast("double")))
              .withColumn("open_size", F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(F.when(F.col("load").isNotNull(), F.col("most"))).over(
                  order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open_load", F.sum("load").over(order.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", F.max(F.col("open_size") / F.col("open_load")).over(Window.partitionBy())))
    target = F.coalesce(F.least("most", F.col("load") * F.col("level")), F.lit(0.0))
    return filled.withColumn("target", target).drop("most", "load", "open_size", "open_load", "level")


def _segments(schedule: str) -> F.Column:
    """The schedule's straight pieces: start, length, weights at both ends, and the integral before each."""
    knots = F.array_sort(schedule)
    pieces = F.transform(F.slice(knots, F.lit(2), F.size(knots) - 1), lambda b, i: F.struct(
        knots[i]["at"].alias("at"), (b["at"] - knots[i]["at"]).alias("long"), knots[i]["weight"].alias("first"), b["weight"].alias("last")))
    area = lambda p: p["long"] * (p["first"] + p["last"]) / 2
    return F.transform(pieces, lambda p, i: F.struct(
        p["at"].alias("at"), p["long"].alias("long"), p["first"].alias("first"), p["last"].alias("last"),
        F.aggregate(F.slice(pieces, F.lit(1), i), F.lit(0.0), lambda s, q: s + area(q)).alias("before")))


def _moment(demand: F.Column) -> F.Column:
    """When the integral of the schedule reaches ``demand``: the inverse within the piece that holds it."""
    piece = F.element_at(F.filter("segments", lambda p: p["before"] <= demand), -1)
    rise = (piece["last"] - piece["first"]) / F.nullif(piece["long"], F.lit(0.0))
    rest = demand - piece["before"]
    root = piece["first"] + F.sqrt(F.greatest(F.lit(0.0), piece["first"] * piece["first"] + 2 * rise * rest))
    return F.coalesce(piece["at"] + F.least(piece["long"], F.try_divide(2 * rest, root)), F.lit(0.0))


def mix(docs: DataFrame, schedules: DataFrame, max_repeats: float = 3.0, row: str | None = None) -> DataFrame:
    """Per row of ``docs`` (``doc_id, source, size``): what a training run takes of it, and when.

    ``schedules`` has ``source`` and ``schedule``, an array of
    ``struct<at: double, weight: double>`` from 0 to 1, straight between its
    points; sources without one supply nothing.  Returns ``doc_id, source,
    size, source_size, target, taken, positions``: words taken, repeats
    counted, and the moment (0 to 1) of each pass that takes any.  The run
    ends inside the last document of a source, whose ``taken`` counts the
    words up to there, so each source's words add up to its target.  Null is
    a source of its own.  Reruns agree: the order depends on ids and sizes.
    """
    key = F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("s"), F.col("source").cast("string")))
    items = docs.select(*([row] if row else []), "doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    items = (items.withColumn("key", key).withColumn("draw", F.xxhash64("doc_id", F.lit("order of training")))
             .withColumn("slice", F.pmod("draw", F.lit(SLICES))))
    slices = items.groupBy("key", "slice").agg(F.sum("size").alias("slice_size"), F.first("source").alias("source"))
    sources = slices.groupBy("key").agg(F.sum("slice_size").alias("source_size"), F.first("source").alias("source"))
    planned = schedules.select(key.alias("key"), _segments("schedule").alias("segments"))
    last = F.element_at("segments", -1)
    sources = source_targets(
        sources.join(planned, "key", "left")
        .withColumn("weight", F.coalesce(last["before"] + last["long"] * (last["first"] + last["last"]) / 2, F.lit(0.0))), max_repeats)
    starts = F.sum("slice_size").over(Window.partitionBy("key").orderBy("slice")) - F.col("slice_size")
    slices = slices.select("key", "slice", starts.alias("start")).join(
        sources.select("key", "source_size", "target", "weight", "segments"), "key")

    within = F.sum("size").over(Window.partitionBy("key", "slice").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    placed = items.withColumn("within", within - F.col("size")).join(slices, ["key", "slice"])
    placed = placed.withColumn("offset", F.col("start") + F.col("within"))
    passes = F.when((F.col("size") > 0) & (F.col("offset") < F.floor("target")),
                    F.transform(F.sequence(F.lit(0), F.floor((F.floor("target") - F.col("offset") - 1) / F.col("source_size"))),
                                lambda k: F.col("offset") + k * F.col("source_size"))).otherwise(F.array().cast("array<bigint>"))
    took = F.aggregate("passes", F.lit(0).cast("bigint"), lambda s, at: s + F.least(F.col("size"), F.floor("target") - at))
    return (placed.withColumn("passes", passes).withColumn("taken", took)
            .withColumn("positions", F.transform("passes", lambda at: _moment(at / F.col("target") * F.col("weight"))))
            .select(*([row] if row else []), "doc_id", "source", "size", "source_size", "target", "taken", "positions"))


def cycled_schedules(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), tilt: float = 0.5) -> DataFrame:
    """A schedule for each source: ``weights`` in turn, by the source's name, null last.

    A heavier source starts above its weight and a lighter one below, by
    ``tilt`` of it, and both end as far on the other side; the mean is the weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    middle = sorted(weights)[len(weights) // 2]
    knot = lambda at, w: F.struct(F.lit(at).alias("at"), F.lit(w).alias("weight"))
    lean = lambda w: tilt * ((w > middle) - (w < middle))
    plans = F.array(*(F.array(knot(0.0, w * (1 + lean(w))), knot(1.0, w * (1 - lean(w)))) for w in weights))
    return docs.select("source").distinct().select("source", plans[(turn % len(weights)).cast("int")].alias("schedule"))


def training_order(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeats: float = 3.0) -> DataFrame:
    """The documents of a training run in their order, each as often as the run takes it."""
    rows, row = numbered(docs, "documents")
    sized = save(rows.select(row, "doc_id", "source", words_in(F.col("text")).alias("size")), "document-sizes")
    at = mix(sized, cycled_schedules(sized, weights), max_repeats, row).select(F.col(row), F.explode("positions").alias("trained_at"))
    return rows.join(at, row).repartitionByRange("trained_at").sortWithinPartitions("trained_at").select(*docs.columns)
