"""From the web feed to gold in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import spec
from strata.plans.jobs import current_gold, refresh
from strata.sources.landing import land_runs, read_landings
from strata.sources.layers import new_scratch_path
from strata.sources.tables import read_table
from strata.sources.web_feed import completed_runs, page_records


def ingest(spark: SparkSession, replies: DataFrame, root: str, stored_bronze: DataFrame | None = None,
           stored_silver: DataFrame | None = None) -> DataFrame:
    """Lands every completed run among the feed's answers untouched as JSON
    under ``root``, each in its own folder, and refreshes the layers from all
    landings. Returns one record per applied run.

    A run that the feed broke off lands nothing and changes no layer. Landing a
    run again replaces it, and changes nothing once it was applied."""
    land_runs(page_records(replies).drop("page"), f"{root}/landing")
    completed_runs(replies).write.mode("append").parquet(f"{root}/landed")
    return refresh(spark, landed_feed(spark, root), stored_bronze, stored_silver, root)


def landed_feed(spark: SparkSession, root: str) -> DataFrame:
    """The records of all landings under ``root`` with the stamp of their run.
    The stamps are broadcast: joined by a shuffle, all records of a run would be
    sorted in one task."""
    stamps = spark.read.parquet(f"{root}/landed").groupBy("run_id").agg(F.max("loaded_at").alias("loaded_at"))
    return read_landings(spark, f"{root}/landing", spec.FEED_SCHEMA).join(F.broadcast(stamps), "run_id")


def cold_start_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job on a new installation, for every run that the feed
    answered: gold after the last one, and the run that wrote it."""
    root = new_scratch_path(spark, "cold-start")
    ingest(spark, read_table(spark, tables_dir, "feed_replies"), root)
    columns = [*spec.GOLD_SCHEMA.fieldNames(), "run_id"]
    gold = current_gold(spark, root)
    return spark.createDataFrame([], "country string, state string, city string, brewery_type string, count long, run_id long") if gold is None else gold.select(*columns)
