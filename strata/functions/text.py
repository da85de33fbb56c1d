"""Text keys used to match listings of one business."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(c: Column) -> Column:
    """Lower case, runs of white space collapsed to one space, ends trimmed."""
    collapsed = F.regexp_replace(F.lower(c), "(?U)\\s+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def website_host(c: Column) -> Column:
    """Host of a URL: lower-cased, text after the first '://' up to the next '/',
    without a leading 'www.'. Null when there is no '://'."""
    lower = F.lower(c)
    at = F.instr(lower, "://")
    after = F.when(at > 0, F.substring(lower, at + 3, F.length(lower)))
    host = F.substring_index(after, "/", 1)
    return F.regexp_replace(host, "^www\\.", "")


def digit_count(c: Column) -> Column:
    """Number of ASCII digits in the value."""
    return F.length(F.regexp_replace(c, "[^0-9]", ""))
