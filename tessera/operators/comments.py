"""Comments for undocumented columns, taken from documented columns that hold the same values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.names import norm
from tessera.session import new_run_dir
from tessera.sources.tables import TableSet

#: About how many values of an undocumented column are looked up in the others.
SAMPLED_VALUES = 10_000


def comparable(column: str, kind: T.DataType) -> Column | None:
    """A hash that is equal for equal values: numbers of any type, texts, and dates with times; None for other types."""
    value = F.col(f"`{column}`")
    if isinstance(kind, T.NumericType):
        exact = value.try_cast("decimal(38,10)")
        text = F.when(exact == value, exact.cast("string")).otherwise(value.cast("string"))
    elif isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        text = value.cast("timestamp_ntz").cast("string")
    elif isinstance(kind, T.StringType):
        text = value
    else:
        return None
    family = "number" if isinstance(kind, T.NumericType) else "text" if isinstance(kind, T.StringType) else "time"
    return F.when(value.isNotNull(), F.xxhash64(F.lit(family), text))


def _values(tables: TableSet, schema: str, columns: list) -> DataFrame | None:
    """``id, value``: the hash of each value that isn't null in the given columns."""
    parts = []
    for table in sorted({c["table_name"] for c in columns}):
        df = tables.get(schema, table)
        fields = {f.name.upper(): f for f in df.schema.fields}
        hashes = {f"{table}.{c['column_name']}".lower(): comparable(fields[c["column_name"]].name, fields[c["column_name"]].dataType)
                  for c in columns if c["table_name"] == table}
        cells = [F.struct(F.lit(i).alias("id"), h.alias("value")) for i, h in hashes.items() if h is not None]
        if cells:
            parts.append(df.select(F.inline(F.array(*cells))).where("value is not null"))
    return reduce(DataFrame.unionAll, parts) if parts else None


def suggest_comments(tables: TableSet, catalog: DataFrame, schema: str, names, sampled: int = SAMPLED_VALUES) -> DataFrame:
    """``table_name, column_name, source_column, comment, overlap`` for each undocumented column of the named tables.

    The source is the documented column that holds the greatest share of the
    column's distinct values (ties: the first by name).  Source, comment and
    overlap are null if none holds any.  A column without a comment or with an
    empty one is undocumented; one with only white space is neither.

    A column with more than about ``sampled`` distinct values is judged by a
    random part of them, chosen by hash, so the share of 10,000 values is
    within 0.025 of the true one.  That sample is the only thing looked up:
    its size depends on the number of columns, not of rows, and large tables
    are read but not shuffled.
    """
    spark = catalog.sparkSession
    physical = [(name.upper(), c.upper()) for name in names if (df := tables.get(schema, name)) is not None for c in df.columns]
    known = spark.createDataFrame(physical, "table_name string, column_name string")
    columns = (catalog.where(norm("schema_name") == schema.upper())
               .select(norm("table_name").alias("table_name"), norm("column_name").alias("column_name"), "comment")
               .join(known, ["table_name", "column_name"], "left_semi")
               .groupBy("table_name", "column_name").agg(F.max("comment").alias("comment")).collect())
    bare = [c for c in columns if not c["comment"]]
    documented = {f"{c['table_name']}.{c['column_name']}".lower(): c["comment"] for c in columns if c["comment"] and c["comment"].strip()}

    best: dict[str, tuple] = {}
    wanted = _values(tables, schema, bare)
    sources = _values(tables, schema, [c for c in columns if c["comment"] and c["comment"].strip()])
    if wanted is not None and sources is not None:
        counts = {r["id"]: r["n"] for r in wanted.groupBy("id").agg(F.approx_count_distinct("value").alias("n")).collect()}
        # Hashes are spread evenly, so a limit on them picks a share of the distinct values.
        limits = [(F.lit(i), F.lit(int(min(1.0, sampled / n) * 2**63) - 1)) for i, n in counts.items()]
        limit = F.create_map(*(x for pair in limits for x in pair))[F.col("id")] if limits else F.lit(0)
        path = new_run_dir(spark, "sampled-values")  # once written, its size is known when joins are planned
        wanted.where(F.shiftrightunsigned("value", 1) <= limit).distinct().write.parquet(path)
        sample = spark.read.schema("id string, value long").parquet(path)
        sizes = {r["id"]: r["count"] for r in sample.groupBy("id").count().collect()}
        shared = (sources.withColumnRenamed("id", "source").join(sample, "value").select("id", "source", "value").distinct()
                  .groupBy("id", "source").count())
        top = shared.groupBy("id").agg(F.min(F.struct((-F.col("count")).alias("n"), "source")).alias("top"))
        best = {r["id"]: (r["top"]["source"], documented[r["top"]["source"]], -r["top"]["n"] / sizes[r["id"]]) for r in top.collect()}
    rows = [(c["table_name"].lower(), c["column_name"].lower(), *best.get(f"{c['table_name']}.{c['column_name']}".lower(), (None, None, None))) for c in bare]
    return spark.createDataFrame(rows, "table_name string, column_name string, source_column string, comment string, overlap double")
