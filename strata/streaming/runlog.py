"""Run-log views maintained over a stream of run records.

Records arrive in queue order, so an older execution can arrive after a
newer one. The latest-status view keeps, per pipeline, only the newest
execution time and how many runs of each state share it: a late older run
never replaces a newer one, and the state stays bounded by the number of
pipelines. Hourly failure counts are a streaming aggregation without a
watermark, so late rows always count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strata.sources.paged import ship_by_value

_OUT = "dag_id string, execution_date timestamp_ntz, state string"
_STATE = "latest_us long, states array<string>, counts array<long>"
_EPOCH = pd.Timestamp("1970-01-01")


def _track_latest(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    latest, tally = None, {}
    if state.exists:
        latest_us, states, counts = state.get
        latest = int(latest_us)
        tally = dict(zip(states, counts))
    changed = False
    for pdf in batches:
        us = ((pdf["execution_date"] - _EPOCH) // pd.Timedelta(microseconds=1)).astype("int64")
        top = int(us.max())
        if latest is None or top > latest:
            latest, tally, changed = top, {}, True
        if top == latest:
            at = pdf["state"][us == latest]
            for s in at.tolist():
                s = None if s is None or (isinstance(s, float) and pd.isna(s)) else s
                tally[s] = tally.get(s, 0) + 1
            changed = True
    if not changed:
        return
    state.update((latest, list(tally.keys()), [int(c) for c in tally.values()]))
    when = _EPOCH + pd.Timedelta(microseconds=latest)
    rows = [(key[0], when, s) for s, c in tally.items() for _ in range(c)]
    yield pd.DataFrame(rows, columns=["dag_id", "execution_date", "state"])


def latest_status_stream(spark: SparkSession, runs_stream: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start a stream keeping every pipeline's latest execution and the
    states of its runs at that time. Each batch writes the pipelines it
    changed under ``out/batch=<id>``; ``read_latest_status`` resolves them."""
    ship_by_value(_track_latest)
    valid = runs_stream.where(F.col("dag_id").isNotNull() & F.col("execution_date").isNotNull())
    updates = valid.select("dag_id", "execution_date", "state").groupBy("dag_id").applyInPandasWithState(
        _track_latest, _OUT, _STATE, "update", GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={epoch}")

    writer = updates.writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest_status(spark: SparkSession, out: str) -> DataFrame:
    """The current view: for each pipeline, the rows of the last batch that changed it."""
    written = spark.read.parquet(out)
    last = written.groupBy("dag_id").agg(F.max("batch").alias("batch"))
    return written.join(last, ["dag_id", "batch"], "left_semi").select("dag_id", "execution_date", "state")


def failure_counts_stream(spark: SparkSession, runs_stream: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start a stream counting failed runs per pipeline and hour of execution
    time. No watermark: a late run still updates its hour. Each batch
    replaces ``out`` with the full current counts."""
    failed = runs_stream.where((F.col("state") == "failed") & F.col("execution_date").isNotNull())
    counts = failed.groupBy("dag_id", F.window("execution_date", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("failed_runs"))

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = counts.writeStream.outputMode("complete").foreachBatch(sink).option(
        "checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
