"""Silver cleansing rules.

- Nine text columns lose leading and trailing U+0020 only; tabs, newlines and
  no-break spaces stay.
- A phone becomes '+' followed by its ASCII digits; null stays null.
- Coordinates become doubles when the text, trimmed of ASCII white space, is a
  plain decimal number (optional sign, fraction, exponent, trailing d or f) or
  NaN / Infinity in any case with an optional sign; anything else is null.
  There is no range check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import spec

_ASCII_SPACE = "[\\t\\n\\x0B\\f\\r ]"
_DECIMAL = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$"
_NAN = "^[+-]?nan$"
_INFINITY = "^([+-]?)infinity$"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.btrim(c, F.lit(" "))


def normalize_phone(c: Column) -> Column:
    """'+' followed by the ASCII digits of the value, in order; null stays null."""
    return F.concat(F.lit("+"), F.regexp_replace(c, "[^0-9]", ""))


def to_coordinate(c: Column) -> Column:
    """Parse coordinate text to a double, null when it is not a plain number."""
    text = F.regexp_replace(c.cast("string"), f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", "")
    lower = F.lower(text)
    number = F.regexp_replace(text, "[dDfF]$", "").try_cast("double")
    return (
        F.when(text.rlike(_DECIMAL), number)
        .when(lower.rlike(_NAN), F.lit(float("nan")))
        .when(lower.rlike(_INFINITY),
              F.when(F.substring(lower, 1, 1) == "-", F.lit(float("-inf")))
              .otherwise(F.lit(float("inf"))))
        .otherwise(F.lit(None).cast("double"))
    )


def cleanse(df: DataFrame) -> DataFrame:
    """Apply every silver rule in one projection; other columns pass through."""
    rules = {c: trim_spaces(F.col(c)) for c in spec.TRIMMED}
    rules["phone"] = normalize_phone(F.col("phone"))
    for c in spec.COORDINATES:
        rules[c] = to_coordinate(F.col(c))
    return df.withColumns(rules)
