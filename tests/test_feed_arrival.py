"""However feed runs arrive, the layers end up the same."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from strata import spec
from strata.functions import website_host
from strata.operators import components
from strata.operators.runs import landing_runs
from strata.plans import bronze, feed as feed_queries, streams
from strata.plans.jobs import bronze_load, read_bronze, read_silver, refresh
from strata.sources.layers import new_scratch_path
from strata.sources.tables import read_table
from strata.streaming import layers_stream


def _bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def _some_runs(feed, first, last, without=()):
    runs = landing_runs(feed).where(F.col("run_seq").between(first, last) & ~F.col("run_seq").isin(list(without) or [0]))
    return feed.join(runs.select("run_id"), "run_id", "left_semi")


def test_a_late_run_takes_its_place(spark, tiny):
    feed = _some_runs(read_table(spark, tiny, "feed_records"), 1, 5).checkpoint()
    history = read_table(spark, tiny, "brewery_history").select(*spec.BRONZE_SCHEMA.fieldNames())
    silver = read_table(spark, tiny, "brewery_current").select(*spec.SILVER_COLUMNS)
    want = _bag(bronze_load(spark, feed, history, new_scratch_path(spark, "whole")))
    late = new_scratch_path(spark, "late")
    bronze_load(spark, _some_runs(feed, 1, 1), history, late)
    bronze_load(spark, _some_runs(feed, 1, 4, without=[3]), history, late)
    bronze_load(spark, feed, history, late)
    assert _bag(read_bronze(spark, late)) == want
    records = _bag(refresh(spark, feed, history, silver, new_scratch_path(spark, "whole")))
    late = new_scratch_path(spark, "late")
    refresh(spark, _some_runs(feed, 1, 5, without=[2, 4]), history, silver, late)
    assert _bag(refresh(spark, feed, history, silver, late)) == records


def test_runs_spread_over_files_are_whole(spark, tiny, tmp_path):
    feed = _some_runs(read_table(spark, tiny, "feed_records"), 1, 4)
    feed.repartition(3).write.parquet(f"{tmp_path}/feed_records.parquet")
    for name in ("brewery_history", "brewery_current"):
        read_table(spark, tiny, name).write.parquet(f"{tmp_path}/{name}.parquet")
    assert _bag(streams.streaming_bronze_history(spark, str(tmp_path))) == _bag(bronze.bronze_history_load(spark, str(tmp_path)))


def _record(brewery, name, country="Chile"):
    return {**dict.fromkeys(spec.FEED_COLUMNS), "id": brewery, "name": name, "country": country, "state": "s", "city": "c", "brewery_type": "micro"}


def test_layers_start_from_nothing_and_tell_tied_runs_apart(spark):
    runs = [(1, [_record("a", "x"), _record(None, "n")]), (2, [_record("a", "y"), _record("b", "z"), _record(None, "m")])]
    rows = [(run, *[r[c] for c in spec.FEED_COLUMNS]) for run, records in runs for r in records]
    feed = spark.createDataFrame(rows, "run_id long, " + ", ".join(f"{c} string" for c in spec.FEED_COLUMNS)).withColumn(
        "loaded_at", F.lit("2026-06-01 00:00:00").cast("timestamp_ntz"))
    at_once = refresh(spark, feed, None, None, new_scratch_path(spark, "once"))
    assert {r.run_id: (r.bronze_rows, r.silver_rows) for r in at_once.collect()} == {1: (2, 2), 2: (5, 5)}
    root = new_scratch_path(spark, "each")
    refresh(spark, feed.where("run_id = 1"), None, None, root)
    assert {r.run_id: r.bronze_rows for r in refresh(spark, feed, None, None, root).collect()} == {1: 2, 2: 5}


def test_long_chains_are_one_group_after_few_steps(spark, monkeypatch):
    nodes = list(range(1000))
    random.Random(5).shuffle(nodes)
    steps = []
    mark = components._mark
    monkeypatch.setattr(components, "_mark", lambda edges: steps.append(1) or mark(edges))
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(2000, 2001), (None, 1), (5, 5)], "src long, dst long")
    labels = {r.node: r.label for r in components.connected_components(edges).collect()}
    assert labels == {**dict.fromkeys(range(1000), 0), 2000: 2000, 2001: 2000}
    assert len(steps) <= 12


def test_hosts_end_at_the_first_slash(spark):
    url = spark.createDataFrame([("https://a.com/out?u=https://b.com/x",)], "u string")
    assert url.select(website_host(F.col("u"))).first()[0] == "a.com"


def test_reasons_keep_their_order(spark, small):
    order = ["id", "country", "state", "city", "brewery_type"]
    for (reason,) in feed_queries.feed_validation_quarantine(spark, small).select("reason").distinct().collect():
        fields = reason.split(",")
        assert fields == sorted(fields, key=order.index)


def test_a_run_that_lands_while_the_stream_is_open_is_applied(spark, tmp_path):
    """Two runs made up for the test; the second one lands in two files."""
    columns = "run_id long, loaded_at timestamp_ntz, page int, " + ", ".join(f"{c} string" for c in spec.FEED_COLUMNS)

    def land(run, *records):
        stamp = datetime(2026, 6, run)
        rows = [(run, stamp, 1, *[r[c] for c in spec.FEED_COLUMNS]) for r in records]
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")

    land(1, _record("a", "x"), _record("b", "y"))
    empty = spark.createDataFrame([], spec.BRONZE_SCHEMA), spark.createDataFrame([], spec.SILVER_SCHEMA)
    stream = spark.readStream.schema(columns).parquet(f"{tmp_path}/feed")
    query = layers_stream(spark, stream, *empty, f"{tmp_path}/layers", f"{tmp_path}/checkpoint", available_now=False)
    try:
        query.processAllAvailable()
        land(2, _record("a", "new"))
        query.processAllAvailable()
        land(2, _record("c", "z"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted((r.id, r.name, r.end_timestamp is None) for r in read_bronze(spark, f"{tmp_path}/layers").collect()) == [
        ("a", "new", True), ("a", "x", False), ("b", "y", True), ("c", "z", True)]
    assert sorted((r.id, r.name) for r in read_silver(spark, f"{tmp_path}/layers").collect()) == [("a", "new"), ("b", "y"), ("c", "z")]
