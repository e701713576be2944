"""Stored statuses, their preference order and the verdict on a measure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK, KO, NOT_EVALUATED, ERROR = "OK", "KO", "NOT_EVALUATED", "ERROR"
STATUSES = (OK, KO, NOT_EVALUATED, ERROR)

# Scanner outcome (upper-cased) to stored status; stored statuses map to
# themselves.  Anything else is ERROR.
OUTCOME_TO_STATUS = {
    "PASS": OK,
    "FAIL": KO,
    "WARN": KO,
    "SKIPPED": NOT_EVALUATED,
    "OK": OK,
    "KO": KO,
    "NOT_EVALUATED": NOT_EVALUATED,
    "ERROR": ERROR,
}


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_status(outcome) -> Column:
    """Stored status of a raw outcome: upper-cased (not trimmed), then mapped."""
    mapping = F.create_map(*[F.lit(x) for pair in OUTCOME_TO_STATUS.items() for x in pair])
    return F.coalesce(F.try_element_at(mapping, F.upper(_c(outcome))), F.lit(ERROR))


def status_rank(status) -> Column:
    """Preference of a status: 0 for OK (best), then KO, NOT_EVALUATED, ERROR."""
    s = _c(status)
    return (F.when(s == OK, 0).when(s == KO, 1).when(s == NOT_EVALUATED, 2)
            .when(s == ERROR, 3).otherwise(4))


def is_failure(status) -> Column:
    return _c(status) == KO


def verdict(value, low, high) -> Column:
    """OK when ``low <= value <= high`` (inclusive), KO otherwise, ERROR for NULL.

    NaN is greater than every number, so a NaN measure fails any finite
    upper bound.
    """
    v, lo, hi = _c(value), _c(low), _c(high)
    return (F.when(v.isNull(), F.lit(ERROR))
            .when((v >= lo) & (v <= hi), F.lit(OK))
            .otherwise(F.lit(KO)))
