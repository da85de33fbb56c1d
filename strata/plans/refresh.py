"""The whole daily job over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import spec
from strata.plans.jobs import refresh
from strata.sources.layers import new_scratch_path
from strata.sources.tables import read_table


def medallion_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing run through bronze, silver, the required-fields check and
    gold, writing each layer per run to a fresh folder: one record per run."""
    return refresh(
        spark,
        read_table(spark, tables_dir, "feed_records"),
        read_table(spark, tables_dir, "brewery_history").select(*spec.BRONZE_SCHEMA.fieldNames()),
        read_table(spark, tables_dir, "brewery_current").select(*spec.SILVER_COLUMNS),
        new_scratch_path(spark, "refresh"),
    )
