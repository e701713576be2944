"""Soundness along a chain of references.

A row is sound when its reference key is NULL or matches at least one sound
row of the parent table; the top table of the chain is sound by definition.
Walking the chain from the top, each level needs only the distinct keys of
the sound rows above it, so every join is between a table and a set of
distinct keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import written


@dataclass(frozen=True)
class ChainLink:
    """One table of a chain: its name, own key and the key pointing to the parent."""

    name: str
    table: DataFrame
    key: str
    parent_key: str | None  # None for the top of the chain


def chain_soundness(chain: list[ChainLink]) -> DataFrame:
    """Per table of the chain (top first): ``table_name, n_rows, n_broken``.

    Each table is read and joined once.  The keys of sound rows are written
    before the next table is joined to them, so that Spark can split a parent
    key that very many rows point to.
    """
    results = []
    sound_keys = None
    for i, link in enumerate(chain):
        key = F.col(link.key).alias("_key")
        if link.parent_key is None or sound_keys is None:
            flagged = link.table.select(key, F.lit(True).alias("_sound"))
        else:
            flagged = (link.table.select(key, F.col(link.parent_key).alias("_fk"))
                       .join(sound_keys.select(F.col("_key").alias("_pk")), F.col("_fk") == F.col("_pk"), "left")
                       .select("_key", (F.col("_fk").isNull() | F.col("_pk").isNotNull()).alias("_sound")))
        if i + 1 < len(chain):
            flagged = written(flagged, "sound-rows")
            sound_keys = written(flagged.where(F.col("_sound") & F.col("_key").isNotNull()).select("_key").distinct(), "sound-keys")
        results.append(flagged.agg(F.lit(link.name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                                   F.count_if(~F.col("_sound")).alias("n_broken")))
    return reduce(DataFrame.unionByName, results)
