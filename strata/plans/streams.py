"""Streaming queries over the source tables: each table is read as a file
stream, drained with an available-now trigger, and the maintained result is
returned. Checkpoints and state go to a fresh folder under the session's
checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import spec
from strata.operators.aggregate import count_by
from strata.plans.jobs import read_bronze, read_silver
from strata.sources.layers import is_dir, new_scratch_path
from strata.sources.tables import read_table
from strata.streaming.layers import bronze_stream, layers_stream
from strata.streaming.runlog import failure_counts_stream, latest_status_stream, read_latest_status


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table as a file stream. A micro-batch takes all files that have
    arrived: the layer jobs merge any number of runs in one pass, and a run that
    goes on in the next file is then applied once. A table stored as a single
    file is streamed from its folder with a file-name filter."""
    schema = read_table(spark, tables_dir, name).schema
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _history(spark, d):
    return read_table(spark, d, "brewery_history").select(*spec.BRONZE_SCHEMA.fieldNames())


def streaming_bronze_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze history kept current while feed runs stream in."""
    root = new_scratch_path(spark, "stream-bronze")
    q = bronze_stream(spark, _stream(spark, tables_dir, "feed_records"), _history(spark, tables_dir),
                      f"{root}/layers", f"{root}/checkpoint")
    q.awaitTermination()
    return read_bronze(spark, f"{root}/layers")


def streaming_gold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location counts of silver kept current through bronze and silver while
    feed runs stream in."""
    root = new_scratch_path(spark, "stream-layers")
    q = layers_stream(
        spark, _stream(spark, tables_dir, "feed_records"), _history(spark, tables_dir),
        read_table(spark, tables_dir, "brewery_current").select(*spec.SILVER_COLUMNS),
        f"{root}/layers", f"{root}/checkpoint")
    q.awaitTermination()
    return count_by(read_silver(spark, f"{root}/layers"), spec.LOCATION)


def streaming_latest_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest execution and state per pipeline, maintained over the run-log stream."""
    root = new_scratch_path(spark, "stream-status")
    q = latest_status_stream(spark, _stream(spark, tables_dir, "dag_runs"), f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return read_latest_status(spark, f"{root}/out")


def streaming_failure_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed runs per pipeline and hour, maintained over the run-log stream."""
    root = new_scratch_path(spark, "stream-failures")
    q = failure_counts_stream(spark, _stream(spark, tables_dir, "dag_runs"), f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out")
