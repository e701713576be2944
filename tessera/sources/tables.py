"""Audited tables and the live column catalog.

Audited tables are addressed the way registry rows name them: ``TABLE``,
``SCHEMA.TABLE`` or ``DATABASE.SCHEMA.TABLE``, trimmed and case-insensitive.
A :class:`TableSet` maps each schema to a folder of Parquet tables (one
``<table>.parquet`` per table, lower-case names), to a database of the session
catalog, or to DataFrames supplied by the caller.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.functions.names import HOME_SCHEMA, norm

HOME_TABLES = ("customer", "orders", "lineitem", "nation", "region", "supplier", "part",
               "store", "store_sales")

_IDENT = re.compile(r"^[A-Za-z0-9_]+$")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def resolve_name(name: str, home_schema: str = HOME_SCHEMA):
    """(schema, table) of a 1- to 3-part table name, or None when unusable."""
    if name is None:
        return None
    parts = name.strip().upper().split(".")
    if len(parts) == 3:
        parts = parts[1:]
    if len(parts) == 1:
        parts = [home_schema, parts[0]]
    if len(parts) != 2 or any(not p for p in parts):
        return None
    return parts[0], parts[1]


class TableSet:
    """Audited tables by schema and name, loaded lazily and cached per name."""

    def __init__(self, spark: SparkSession, folders: dict[str, str] | None = None,
                 frames: dict[tuple[str, str], DataFrame] | None = None,
                 home_schema: str = HOME_SCHEMA, databases: dict[str, str | None] | None = None):
        self.spark = spark
        self.databases = {k.upper(): v for k, v in (databases or {}).items()}
        self.folders = {k.upper(): v for k, v in (folders or {}).items()}
        self.frames = {(s.upper(), t.upper()): df for (s, t), df in (frames or {}).items()}
        self.home_schema = home_schema
        self._missing: set[tuple[str, str]] = set()

    @classmethod
    def home(cls, spark: SparkSession, root: str, home_schema: str = HOME_SCHEMA) -> "TableSet":
        """The home schema read from one folder of Parquet tables."""
        return cls(spark, folders={home_schema: root}, home_schema=home_schema)

    @classmethod
    def from_catalog(cls, spark: SparkSession, schema: str = HOME_SCHEMA, database: str | None = None) -> "TableSet":
        """A schema whose tables and views are those of a catalog database (None: the current one and temporary views)."""
        return cls(spark, databases={schema: database}, home_schema=schema)

    def _read(self, schema: str, table: str) -> DataFrame:
        if schema in self.databases:
            database = self.databases[schema]
            return self.spark.table(f"`{table.lower()}`" if database is None else f"`{database}`.`{table.lower()}`")
        return read_table(self.spark, self.folders[schema], table.lower())

    def get(self, schema: str, table: str) -> DataFrame | None:
        key = (schema.upper(), table.upper())
        if key in self.frames:
            return self.frames[key]
        if key in self._missing or key[0] not in self.folders and key[0] not in self.databases:
            return None
        if not (_IDENT.match(key[0]) and _IDENT.match(key[1])):
            return None
        try:
            df = self._read(*key)
            df.schema  # resolve now: a missing path fails here, not in a later job
        except AnalysisException:
            self._missing.add(key)
            return None
        self.frames[key] = df
        return df

    def scan_table(self, name: str) -> DataFrame | None:
        """The audited table a registry name points to, or None."""
        resolved = resolve_name(name, self.home_schema)
        return None if resolved is None else self.get(*resolved)


def scan_table(tables: TableSet, name: str) -> DataFrame | None:
    """Read an audited table by a trimmed, case-insensitive 1- to 3-part name."""
    return tables.scan_table(name)


CATALOG_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("comment", T.StringType()),
])


def column_catalog(tables: TableSet, names, schema: str | None = None) -> DataFrame:
    """One row per physical column of the named tables, from their schemas.

    Only schema metadata is read (no data): the type in Spark's simple form and
    the column comment stored with the data, NULL when there is none.
    """
    schema = (schema or tables.home_schema).upper()
    rows = []
    for name in names:
        df = tables.get(schema, name)
        if df is None:
            continue
        for i, field in enumerate(df.schema.fields, start=1):
            rows.append((schema, name.upper(), field.name.upper(), i,
                         field.dataType.simpleString(), field.metadata.get("comment")))
    return tables.spark.createDataFrame(rows, CATALOG_SCHEMA)


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach column comments (kept by Parquet files written from Spark)."""
    for col, text in comments.items():
        df = df.withMetadata(col, {**df.schema[col].metadata, "comment": text})
    return df


def normalized_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with trimmed, upper-cased names."""
    return catalog.select(norm("schema_name").alias("schema_name"),
                          norm("table_name").alias("table_name"),
                          norm("column_name").alias("column_name"),
                          *[c for c in catalog.columns if c not in ("schema_name", "table_name", "column_name")])


