"""Location counts and their drill-down.

All counts are row counts (repeated rows each count). Values group exactly:
case, spaces and Unicode form matter, and null is a group of its own, apart
from ''. Aggregations are partial on the map side, so the shuffle carries one
row per group and task rather than one per input row, and a value holding a
large share of the rows does not overload a reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import spec


def count_by(df: DataFrame, dims: Sequence[str] = spec.LOCATION, name: str = "count") -> DataFrame:
    """Row count per distinct combination of ``dims``."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(name))


def drill(df: DataFrame, hierarchy: Sequence[str] = spec.LOCATION, name: str = "count") -> DataFrame:
    """Counts at every level of a hierarchy: level 0 is the grand total, level
    k groups by the first k columns; columns below the level are null and
    ``level`` tells such a null from a null value."""
    n = len(hierarchy)
    out = df.rollup(*hierarchy).agg(
        F.count(F.lit(1)).alias(name), F.grouping_id().alias("_gid"))
    return out.select(
        *hierarchy,
        (F.lit(n) - F.bit_count(F.col("_gid"))).cast("int").alias("level"),
        F.col(name).cast("long").alias(name),
    )


def top_per_group(
    df: DataFrame, group: str, item: str, k: int, name: str = "breweries"
) -> DataFrame:
    """The ``k`` items with most rows per group, ties kept: rank is one plus the
    number of items of the group with more rows. Rows with a null group or
    item are skipped."""
    counts = count_by(df.where(F.col(group).isNotNull() & F.col(item).isNotNull()), [group, item], name)
    ranked = counts.withColumn("rank", F.rank().over(Window.partitionBy(group).orderBy(F.col(name).desc())))
    return ranked.where(F.col("rank") <= k).select(group, item, name, F.col("rank").cast("int"))


def share_within(df: DataFrame, group: str, item: str, name: str = "breweries") -> DataFrame:
    """Rows per (group, item) and their share of the group's rows."""
    counts = count_by(df, [group, item], name)
    total = F.sum(name).over(Window.partitionBy(group))
    return counts.select(group, item, name, (F.col(name) / total).cast("double").alias("share"))
