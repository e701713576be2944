"""Exact deduplication: documents whose texts are the same but for white space.

Texts are grouped by a 128-bit hash of their characters without white space.
Two different texts with one hash are told apart by their bytes: the distinct
(hash, text) pairs are counted per hash, and where a hash has several texts,
its rows are grouped by the text itself.

Copies shrink to one row per map task before anything is shuffled, so a text
that a third of all documents share costs no more than any other.  Rows meet
their group through an equi-join, which adaptive execution splits when skewed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import BLANKS, numbered, save


def without_blanks(text: Column) -> Column:
    """The text without its white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{BLANKS}]+", "")


def content_hash(text: Column) -> Column:
    """MD5 as 16 bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", row: str | None = None,
                     digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Per row: ``doc_id, keep_id, group_size, kept, text_sha256`` (and ``row``, if given).

    Of equal texts the one with the most characters stays, then the smallest
    id, nulls last; of repeated rows with one id, exactly one is ``kept``.
    Null and empty texts form one group.  An empty table gives an empty one.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                         (F.col(row) if row else F.monotonically_increasing_id()).alias("row"))
    bare = source.withColumn("bare", without_blanks(F.col("text"))).withColumn("digest", digest(F.col("bare")))
    collided = save(bare.select("digest", "bare").distinct().groupBy("digest").count()
                    .filter("count > 1").select("digest", F.lit(True).alias("collided")), "hash-collisions")
    rows = save(bare.join(collided, "digest", "left").select(
        "row", "doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("chars"),
        F.when(F.col("collided"), F.concat("digest", F.encode("bare", "UTF-8"))).otherwise(F.col("digest")).alias("content"),
        F.unhex(F.sha2("bare", 256)).alias("sha256")), "text-hashes")
    # Written, so that the join below starts from two plain shuffles, whose hot partitions Spark can split.
    groups = save(rows.groupBy("content").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("best")), "text-groups")
    out = rows.join(groups, "content").select(
        "row", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))
    return out.withColumnRenamed("row", row) if row else out.drop("row")


def deduplicate(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with their columns."""
    rows, row = numbered(docs, "documents")
    kept = exact_duplicates(rows, doc_id, text, row).filter("kept").select(row)
    return rows.join(kept, row, "left_semi").drop(row)
