"""Streams give the same final tables as the batch jobs, across restarts."""

import os
import tempfile


import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata import spec
from strata.plans import bronze, runlog
from strata.plans.jobs import read_bronze, read_silver
from strata.sources.layers import new_scratch_path
from strata.sources.tables import read_table
from strata.streaming import bronze_stream, failure_counts_stream, latest_status_stream
from strata.streaming.runlog import read_latest_status


def _split_runs(tables_dir, folder, first=0, last=None):
    """One Parquet file per landing run, written in run order."""
    table = pq.read_table(os.path.join(tables_dir, "feed_records.parquet"))
    rows = table.to_pylist()
    stamps = {}
    for r in rows:
        stamps[r["run_id"]] = min(stamps.get(r["run_id"], r["loaded_at"]), r["loaded_at"])
    order = sorted(stamps, key=lambda k: (stamps[k], k))
    for i, run in enumerate(order[first:last], start=first):
        part = table.filter(pc.equal(table["run_id"], run))
        path = os.path.join(folder, f"run-{i:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return len(order)


def _chunks(tables_dir, name, folder, n):
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    size = (table.num_rows + n - 1) // n
    for i in range(n):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _stream(spark, folder, schema, per_trigger=2):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_trigger).parquet(folder)


def _bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_bronze_stream_equals_batch_load_across_a_restart(spark, tiny):
    feed_schema = read_table(spark, tiny, "feed_records").schema
    history = read_table(spark, tiny, "brewery_history").select(*spec.BRONZE_SCHEMA.fieldNames())
    folder = tempfile.mkdtemp(prefix="runs-")
    root = new_scratch_path(spark, "stream-test")
    _split_runs(tiny, folder, 0, 10)
    bronze_stream(spark, _stream(spark, folder, feed_schema), history, f"{root}/b", f"{root}/cp").awaitTermination()
    _split_runs(tiny, folder, 10)
    bronze_stream(spark, _stream(spark, folder, feed_schema), history, f"{root}/b", f"{root}/cp").awaitTermination()
    got = read_bronze(spark, f"{root}/b")
    assert _bag(got) == _bag(bronze.bronze_history_load(spark, tiny))


def test_latest_status_stream_equals_batch(spark, small):
    schema = read_table(spark, small, "dag_runs").schema
    folder = tempfile.mkdtemp(prefix="log-")
    _chunks(small, "dag_runs", folder, 7)
    root = new_scratch_path(spark, "stream-test")
    latest_status_stream(spark, _stream(spark, folder, schema), f"{root}/o", f"{root}/cp").awaitTermination()
    assert _bag(read_latest_status(spark, f"{root}/o")) == _bag(runlog.latest_run_status(spark, small))


def test_failure_counts_stream_equals_batch(spark, small):
    schema = read_table(spark, small, "dag_runs").schema
    folder = tempfile.mkdtemp(prefix="log-")
    _chunks(small, "dag_runs", folder, 5)
    root = new_scratch_path(spark, "stream-test")
    failure_counts_stream(spark, _stream(spark, folder, schema), f"{root}/o", f"{root}/cp").awaitTermination()
    runs = read_table(spark, small, "dag_runs")
    want = runs.where((F.col("state") == "failed") & F.col("execution_date").isNotNull()).groupBy(
        "dag_id", F.date_trunc("hour", "execution_date").cast("timestamp_ntz").alias("window_start")).count()
    assert _bag(spark.read.parquet(f"{root}/o")) == _bag(want)

