"""High-water marks: stored as text, compared in the delta column's own type.

A timestamp mark is written as ``YYYY-MM-DD HH:MM:SS``, plus ``.`` and six
digits when the microseconds are not zero, and read back with a plain cast, so
sub-second marks survive the round trip. A text mark is kept as it is. Whole
numbers are written as plain digits and dates as ``YYYY-MM-DD``; both compare by
value, so 100000 comes after 99999.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floors used when a table has no stored mark: everything above them is new.
# Numbers and dates have no floor, so any value is new.
FLOORS = {"timestamp": "1900-01-01 00:00:00", "text": "", "number": None, "date": None}

# Spark type each delta kind is compared in.
SPARK_TYPES = {"timestamp": "timestamp_ntz", "text": "string", "number": "bigint", "date": "date"}


def mark_floor(kind: str) -> str | None:
    return FLOORS[kind]


def typed_mark(c: Column | str, kind: str) -> Column:
    """A stored text mark as a value of the delta column's type."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(SPARK_TYPES[kind])


def mark_text(c: Column | str, kind: str = "timestamp") -> Column:
    """A delta value as the text stored in the load state table."""
    c = F.col(c) if isinstance(c, str) else c
    if kind != "timestamp":
        return c.cast("string")
    # The cast reads a timestamp without zone as it is; formatting functions would first move it to the session's zone.
    text = c.cast("timestamp_ntz").cast("string")
    fraction = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    return F.when(text.contains("."), F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)).otherwise(text)


def mark_text_value(value) -> str | None:
    """The same text for a single value already on the driver, such as an observed maximum."""
    if value is None:
        return None
    # str() of a datetime already drops a zero fraction and prints six digits otherwise.
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    return str(value)
