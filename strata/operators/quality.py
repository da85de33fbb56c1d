"""Data-quality gates.

Each check returns a one-row verdict DataFrame (so it can be stored, shown or
compared) and ``require`` turns a failed verdict into an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import spec


def missing_any(required: Sequence[str] = spec.REQUIRED) -> Column:
    """True when any required field is null ('' and blanks pass)."""
    out = F.col(required[0]).isNull()
    for c in required[1:]:
        out = out | F.col(c).isNull()
    return out


def missing_required(df: DataFrame, required: Sequence[str] = spec.REQUIRED) -> DataFrame:
    """Rows with a null in any required field, as stored, repeats kept."""
    return df.where(missing_any(required))


def check_required(df: DataFrame, required: Sequence[str] = spec.REQUIRED) -> DataFrame:
    """One row: invalid_rows (rows with a null required field, each counted
    once) and passed (no such row). An empty table passes."""
    return df.agg(F.count_if(missing_any(required)).cast("long").alias("invalid_rows")).select(
        "invalid_rows", (F.col("invalid_rows") == 0).alias("passed"))


def check_non_empty(df: DataFrame) -> DataFrame:
    """One row: rows and passed (at least one row)."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        "rows", (F.col("rows") > 0).alias("passed"))


def require(verdict: DataFrame, what: str) -> dict:
    """Raise ``ValueError`` when the verdict did not pass; return it otherwise."""
    row = verdict.first().asDict()
    if not row["passed"]:
        detail = ", ".join(f"{k}={v}" for k, v in row.items() if k != "passed")
        raise ValueError(f"{what} failed: {detail}")
    return row


def split_valid(df: DataFrame, required: Sequence[str] = spec.REQUIRED) -> tuple[DataFrame, DataFrame]:
    """Passing rows and failing rows with ``reason``: the null required fields,
    joined by ',' in the order given. Every row lands in exactly one side."""
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    bad = missing_any(required)
    return df.where(~bad), df.where(bad).withColumn("reason", reason)
