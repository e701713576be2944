"""Time expressions that do not depend on the session time zone.

Stored times are UTC wall times (``timestamp_ntz``).  Converting through
``timestamp`` (which Spark interprets in the session time zone) would shift
them whenever the session is not in UTC, so conversions here work on wall
times directly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"
# An ISO 8601 date, perhaps with a time of day, which may have a UTC offset:
# 'Z', '+hh:mm', '+hhmm' or '+hh'.
TIME_OF_DAY = r"[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?"
ISO_TIME = rf"^(\d{{4}}-\d{{2}}-\d{{2}})(?:({TIME_OF_DAY})(Z|[+-]\d{{2}}(?::?\d{{2}})?)?)?$"


def ntz_lit(value) -> Column:
    """A ``timestamp_ntz`` literal for a Python date or naive datetime."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(text).cast("timestamp_ntz")


def from_epoch_micros(micros: Column) -> Column:
    """UTC wall time of a count of microseconds since the epoch."""
    return F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH).cast("timestamp_ntz"))


def from_iso8601(text: Column) -> Column:
    """UTC wall time of an ISO 8601 string; an offset is applied, none means UTC.

    NULL when the text does not parse.
    """
    offset = F.regexp_extract(text, ISO_TIME, 3)
    local = F.concat(F.regexp_extract(text, ISO_TIME, 1), F.translate(F.regexp_extract(text, ISO_TIME, 2), ",", ".")).try_cast("timestamp_ntz")
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(offset, "[^0-9]", "")
    hours = F.when(F.length(digits) >= 2, F.substring(digits, 1, 2).cast("int")).otherwise(F.lit(0))
    minutes = F.when(F.length(digits) == 4, F.substring(digits, 3, 2).cast("int")).otherwise(F.lit(0))
    shift = sign * (hours * 60 + minutes)
    return F.timestamp_add("MINUTE", -shift, local)


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (both wall times)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)
