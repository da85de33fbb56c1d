"""Timestamp literals without a time zone.

Every stamp in the layers is a wall-clock ``timestamp_ntz``. Literals are made
from text so the result never depends on the session or machine time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime or 'YYYY-MM-DD hh:mm:ss[.ffffff]'."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")
