"""Registering checks that people asked for by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.names import norm
from tessera.operators import requests as ops
from tessera.session import written
from tessera.sinks import registry
from tessera.sinks.store import Warehouse

#: Requests whose column isn't clear, kept for people to correct.
UNRESOLVED = "unresolved_requests"


def import_check_requests(wh: Warehouse, requests: DataFrame, catalog: DataFrame, version_id: int, created_on, source_id: int = 1) -> DataFrame:
    """Append a case for each new check asked for, and return the resolved requests.

    Unclear and unknown ones go to the table ``unresolved_requests``.  Importing
    the same requests again appends nothing to either table.
    """
    # Written before it is joined, so that a target asked for very often can be split.
    nearest = written(ops.nearest_names(requests.select(norm("target").alias("name")), ops.catalog_names(catalog)), "nearest-names")
    found = written(ops.resolve_requests(requests, catalog, nearest, wh.read("metrics"), source_id, version_id), "resolved-requests")
    registry.insert_new_cases(wh, ops.requested_cases(found, source_id, version_id, created_on))
    unresolved = found.where(F.col("matched").isNull()).select("request_id", "requested_at", "target", "state", "metric_id", "high")
    if (stored := wh.find(UNRESOLVED)) is not None:
        unresolved = unresolved.join(stored.select("request_id"), "request_id", "left_anti")
    wh.append(UNRESOLVED, unresolved)
    return found
