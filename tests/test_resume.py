"""A stopped job resumes at the first run not yet applied; replays change nothing."""

from pyspark.sql import functions as F

from strata import spec
from strata.operators.runs import landing_runs
from strata.plans.jobs import bronze_load, current_gold, read_bronze, refresh
from strata.sources.layers import new_scratch_path
from strata.sources.tables import read_table


def _inputs(spark, d):
    feed = read_table(spark, d, "feed_records")
    history = read_table(spark, d, "brewery_history").select(*spec.BRONZE_SCHEMA.fieldNames())
    silver = read_table(spark, d, "brewery_current").select(*spec.SILVER_COLUMNS)
    return feed, history, silver


def _first_runs(feed, k):
    keep = landing_runs(feed).where(F.col("run_seq") <= k).select("run_id")
    return feed.join(keep, "run_id", "left_semi")


def _bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_refresh_resumes_and_ignores_replays(spark, tiny):
    feed, history, silver = _inputs(spark, tiny)
    whole = new_scratch_path(spark, "refresh")
    once = _bag(refresh(spark, feed, history, silver, whole))
    stopped = new_scratch_path(spark, "refresh")
    refresh(spark, _first_runs(feed, 11), history, silver, stopped)
    resumed = _bag(refresh(spark, feed, history, silver, stopped))
    assert resumed == once
    assert _bag(refresh(spark, feed, history, silver, stopped)) == once
    assert _bag(current_gold(spark, stopped)) == _bag(current_gold(spark, whole))


def test_bronze_load_resumes_and_ignores_replays(spark, tiny):
    feed, history, _ = _inputs(spark, tiny)
    whole = new_scratch_path(spark, "bronze")
    want = _bag(bronze_load(spark, feed, history, whole))
    stopped = new_scratch_path(spark, "bronze")
    bronze_load(spark, _first_runs(feed, 7), history, stopped)
    bronze_load(spark, feed, history, stopped)
    bronze_load(spark, feed, history, stopped)
    assert _bag(read_bronze(spark, stopped)) == want


def test_jobs_with_no_landed_runs_change_nothing(spark, tiny):
    feed, history, silver = _inputs(spark, tiny)
    empty = feed.where(F.lit(False))
    assert _bag(bronze_load(spark, empty, history, new_scratch_path(spark, "bronze"))) == _bag(history)
    assert refresh(spark, empty, history, silver, new_scratch_path(spark, "refresh")).count() == 0
