"""Work that must not grow with the number of files or runs: what is staged,
how often the feed is shuffled, and how many micro-batches a backlog takes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import spec
from strata.operators.feed import spurious_changes
from strata.operators.runs import CONFLICT, changing_records
from strata.plans import ingest, jobs, streams
from strata.sources.layers import list_dirs

FEED = "run_id long, loaded_at timestamp_ntz, page int, " + ", ".join(f"{c} string" for c in spec.FEED_COLUMNS)


def _feed(spark, rows):
    """Feed rows made up for the test from (run_id, id, name, city)."""
    def record(run, key, name, city):
        values = {"id": key, "name": name, "city": city}
        return (run, dt.datetime(2026, 1, run), 1, *[values.get(c) for c in spec.FEED_COLUMNS])

    return spark.createDataFrame([record(*r) for r in rows], FEED)


def _runs(feed):
    return feed.groupBy("run_id").agg(F.min("loaded_at").alias("stamp")).withColumn("run_seq", F.col("run_id").cast("int"))


@pytest.fixture
def unmeasured(spark):
    """No join is small enough to be broadcast by its size alone."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["feed_records", "dag_runs"])
def test_a_backlog_is_one_micro_batch(spark, tmp_path, name):
    _feed(spark, [(k, str(i), "n", "c") for k in (1, 2, 3) for i in range(9)]).repartition(4).write.parquet(f"{tmp_path}/{name}.parquet")
    sizes = []
    streams._stream(spark, str(tmp_path), name).writeStream.foreachBatch(lambda batch, epoch: sizes.append(batch.count())).option(
        "checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert sizes == [27]


def test_only_changes_are_staged(spark):
    feed = _feed(spark, [
        (1, "a", "A", None), (2, "a", "A", ""), (2, "a", "A", ""), (3, "a", "B", None), (4, "a", "B", None), (4, "b", "B", None),
        (1, None, "X", None), (1, None, "X", None), (2, None, "X", None), (2, None, "Y", None)])
    got = sorted((r["run_id"], r["id"] or "", r["name"]) for r in changing_records(feed, _runs(feed)).where(~F.col(CONFLICT)).collect())
    assert got == [(1, "", "X"), (1, "a", "A"), (2, "", "X"), (2, "", "Y"), (3, "a", "B"), (4, "b", "B")]


def test_conflicts_are_staged_though_they_compare_as_unchanged(spark):
    feed = _feed(spark, [(1, "a", "A", None), (2, "a", "A", None), (2, "a", "A", ""), (2, "b", "B", None), (2, "b", "B", None)])
    assert {(r["run_id"], r["id"]) for r in changing_records(feed, _runs(feed)).where(CONFLICT).collect()} == {(2, "a")}


def test_formatting_churn_shuffles_the_feed_once(spark, unmeasured):
    feed = _feed(spark, [(1, "a", "A", None), (2, "a", "A ", None), (1, "b", "B", None), (2, "b", "B", None), (2, "b", "C", None),
                         (3, "a", "A ", None), (3, "b", "D", None), (3, "c", "C", None), (5, "a", "Z", None), (5, "c", "C", "")])
    p = _plan(spurious_changes(feed))
    assert p.count("Exchange hashpartitioning(id") == 1 and "Exchange hashpartitioning(run_id, id" not in p
    assert sorted(tuple(r) for r in spurious_changes(feed).collect()) == [(2, 1, 0, 1), (3, 0, 0, 0), (5, 1, 2, 0)]


def test_bronze_merges_a_backlog_once(spark, tmp_path):
    rows = [(k, str(i), f"n{k}", "c") for k in (1, 2, 3) for i in range(9)]
    _feed(spark, rows).repartition(4).write.parquet(f"{tmp_path}/feed_records.parquet")
    spark.createDataFrame([], spec.BRONZE_SCHEMA).write.parquet(f"{tmp_path}/brewery_history.parquet")
    history = streams.streaming_bronze_history(spark, str(tmp_path))
    assert history.count() == 27 and history.where("end_timestamp IS NULL").count() == 9
    assert list_dirs(spark, history.inputFiles()[0].split("/bronze/")[0] + "/landed") == ["batch=0"]


def test_silver_rows_are_written_once_for_all_runs_they_last(spark, tmp_path):
    feed = _feed(spark, [(k, str(i), "new" if k == 3 and i == 0 else "n", "c") for k in (1, 2, 3) for i in range(9)])
    root, none = f"{tmp_path}/layers", spark.createDataFrame([], spec.SILVER_SCHEMA)
    jobs.refresh(spark, feed, spark.createDataFrame([], spec.BRONZE_SCHEMA), none, root)
    assert spark.read.parquet(f"{root}/silver/1").count() == 10
    for run in jobs.RunLog(spark, root).records.values():
        names = sorted((r["id"], r["name"]) for r in jobs.read_silver(spark, root, run).collect())
        assert names == [(str(i), "new" if run["run_id"] == 3 and i == 0 else "n") for i in range(9)]


def test_silver_with_a_copy_for_each_run_is_read(spark, tmp_path):
    row = spark.createDataFrame([("a", "c", 1), ("b", "c", 2), ("a", "c", 2)], "id string, country string, run_id long")
    row.write.partitionBy("country").parquet(f"{tmp_path}/silver/1")
    got = [sorted(r["id"] for r in jobs.read_silver(spark, str(tmp_path), {"run_id": k, "step": 1}).collect()) for k in (1, 2)]
    assert got == [["a"], ["a", "b"]]


def test_latest_status_of_a_backlog_is_written_once(spark, tmp_path):
    runs = [(f"job{i % 3}", dt.datetime(2026, 1, 1 + i), "failed" if i % 2 else "success") for i in range(12)]
    spark.createDataFrame(runs, "dag_id string, execution_date timestamp_ntz, state string").repartition(4).write.parquet(f"{tmp_path}/dag_runs.parquet")
    latest = streams.streaming_latest_run_status(spark, str(tmp_path))
    assert {tuple(r) for r in latest.collect()} == set(runs[-3:])
    assert all("/batch=0/" in f for f in latest.inputFiles())
