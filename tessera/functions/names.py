"""Name normalisation shared by every operator.

Registry and model names arrive with stray white space and mixed case, so
they are compared after trimming all white space (not only spaces) and
upper-casing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_SCHEMA = "CUSTOMER_SCHEMA"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space of any kind at both ends (``str.strip`` semantics)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def norm(c) -> Column:
    """Trim all surrounding white space and upper-case; NULL stays NULL."""
    return F.upper(strip_ws(c))


def norm_or_empty(c) -> Column:
    """Like :func:`norm`, with NULL read as the empty string."""
    return F.coalesce(norm(c), F.lit(""))


def qualified(schema, table) -> Column:
    """``SCHEMA.TABLE`` from two normalised parts."""
    return F.concat_ws(".", _col(schema), _col(table))


def norm_list(c) -> Column:
    """Normalise every element of an array of names."""
    return F.transform(_col(c), lambda x: norm(x))
