"""Helpers shared by the corpus operators: written intermediate tables, row numbers and id ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import new_run_dir

#: White space, as a character class: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"\x20\x09-\x0D"


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` into the session's shared folder and read it back.

    The written table cuts the lineage: a lost executor costs the readers
    nothing, and what was drawn while writing (row numbers) stays as it is.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def numbered(docs: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``docs`` written with a number for each row, and that column's name.

    Repeated rows and null ids can then be told apart.
    """
    row = free_name(docs, "row_number")
    return save(docs.withColumn(row, F.monotonically_increasing_id()), label), row


def words_in(text: Column) -> Column:
    """Number of words, runs of anything but white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("long")


def held_out(doc_id: Column) -> Column:
    """Whether a labelled row is kept for testing: a fifth of all ids, by their CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
