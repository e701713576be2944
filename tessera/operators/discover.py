"""Finding references between tables that have no declared model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import TableSet


def integer_values(name: str, df: DataFrame) -> DataFrame | None:
    """``table_name, column_name, value, n``: how often each value (or NULL) is in each int or bigint column."""
    columns = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType))]
    if not columns:
        return None
    cells = F.array(*(F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("value")) for c in columns))
    return (df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count("*").alias("n"))
            .select(F.lit(name.lower()).alias("table_name"), "column_name", "value", "n"))


def discover_references(tables: TableSet, schema: str, names) -> DataFrame:
    """Columns that share values with a key column, as candidates for references.

    A key column has rows, no NULL and no value twice.  Returns ``table_name,
    column_name, key_table, key_column, n_rows, n_matched, share, n_unused``:
    rows of the column that aren't NULL, those whose value the key has, and
    values of the key that the column never holds.  Each table is read once
    and reduced to its distinct values, on which columns then meet; a value
    has at most one row for each column there.
    """
    frames = [integer_values(name, df) for name in names if (df := tables.get(schema, name)) is not None]
    frames = [f for f in frames if f is not None]
    if not frames:
        raise ValueError(f"schema {schema!r} has none of these tables with an int or bigint column: {', '.join(names)}")
    values = reduce(DataFrame.unionByName, frames)
    column = ["table_name", "column_name"]
    totals = values.groupBy(*column).agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n_rows"), F.count("value").alias("n_values"),
        ((F.max("n") == 1) & (F.count_if(F.col("value").isNull()) == 0)).alias("is_key"))
    keys = totals.where("is_key").select(F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"), F.col("n_values").alias("n_keys"))
    key_values = (values.select(F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"), "value")
                  .join(keys.select("key_table", "key_column"), ["key_table", "key_column"], "left_semi"))
    other = (F.col("table_name") != F.col("key_table")) | (F.col("column_name") != F.col("key_column"))
    matched = (values.join(key_values, "value").where(other).groupBy(*column, "key_table", "key_column")
               .agg(F.sum("n").alias("n_matched"), F.count("*").alias("n_used")))
    return (matched.join(totals.select(*column, "n_rows"), column).join(keys, ["key_table", "key_column"])
            .select(*column, "key_table", "key_column", "n_rows", "n_matched",
                    (F.col("n_matched") / F.col("n_rows")).alias("share"), (F.col("n_keys") - F.col("n_used")).alias("n_unused")))
