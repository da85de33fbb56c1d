"""The change feed of silver and the directory sync against models that apply
one run at a time."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from sequential_model import FEED, SILVER_ATTRS, differs, multiset, run_records
from strata import spec
from strata.plans import bronze, jobs
from strata.sources.layers import new_scratch_path
from strata.sources.tables import read_table

BRONZE_COLS = [*FEED, "start_timestamp", "end_timestamp"]
SILVER_COLS = ["id", *SILVER_ATTRS, "update_timestamp"]


def rows_of(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def runs_of(feed):
    runs = {}
    for r in feed:
        runs.setdefault(r["run_id"], []).append(r)
    return sorted(runs.items(), key=lambda kv: (kv[1][0]["loaded_at"], kv[0]))


def follow(rows, changes, run_ids):
    """``rows`` of silver after the changes of these runs."""
    state = multiset(rows, SILVER_COLS)
    for run in run_ids:
        own = [c for c in changes if c["run_id"] == run]
        for c in own:
            if c["change"] == "update":
                old = next(k for k, n in state.items() if n and k[0] == c["id"] and k[-1] == c["previous_timestamp"])
                state[old] -= 1
            else:
                assert c["change"] == "insert" and c["previous_timestamp"] is None
        for key, n in multiset(own, SILVER_COLS).items():
            state[key] = state.get(key, 0) + n
    return {k: n for k, n in state.items() if n}


def sync_step(history, records, stamp):
    by_id = {r["id"]: r for r in records if r["id"] is not None}
    for h in history:
        if h["end_timestamp"] is None and (h["id"] not in by_id or differs(h, by_id[h["id"]])):
            h["end_timestamp"] = stamp
    still_open = {h["id"] for h in history if h["end_timestamp"] is None}
    history += [{**r, "start_timestamp": stamp, "end_timestamp": None} for r in records if r["id"] is None or r["id"] not in still_open]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_directory_sync_equals_one_run_after_the_other(spark, data_root, size):
    folder = os.path.join(data_root, size)
    history = rows_of(folder, "brewery_history")
    for _, rows in runs_of(rows_of(folder, "feed_records")):
        records = run_records(rows)
        sync_step(history, records, rows[0]["loaded_at"])
        assert {h["id"] for h in history if h["end_timestamp"] is None} == {r["id"] for r in records}
    got = [r.asDict() for r in bronze.bronze_deletion_sync(spark, folder).collect()]
    assert multiset(got, BRONZE_COLS) == multiset(history, BRONZE_COLS)


def test_breweries_that_leave_and_return(spark):
    """Made-up directory: one id leaves and returns, one changes, one stays."""
    def record(key, name="n"):
        return {**dict.fromkeys(FEED), "id": key, "name": name, "country": "c", "state": "s", "city": "t", "brewery_type": "b"}

    day = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    runs = [["a", "b", "c"], ["b", "c"], ["a", "b", "c"], ["b"]]
    feed = [{**record(k, "m" if k == "b" and i > 1 else "n"), "run_id": i, "loaded_at": day[i + 1]} for i, ids in enumerate(runs) for k in ids]
    stored = [{**record(k), "start_timestamp": day[0], "end_timestamp": None} for k in ("a", "a", "d", None)]
    frame = spark.createDataFrame([tuple(r[c] for c in [*FEED, "run_id", "loaded_at"]) for r in feed], ", ".join(f"{c} string" for c in FEED) + ", run_id long, loaded_at timestamp_ntz")
    history = spark.createDataFrame([tuple(r[c] for c in BRONZE_COLS) for r in stored], spec.BRONZE_SCHEMA)
    expected = [dict(r) for r in stored]
    for i in range(len(runs)):
        sync_step(expected, run_records([r for r in feed if r["run_id"] == i]), day[i + 1])
    root = new_scratch_path(spark, "directory")
    for runs_landed in (2, 4, 4):
        got = jobs.directory_sync(spark, frame.where(frame.run_id < runs_landed), history, root)
    assert multiset([r.asDict() for r in got.collect()], BRONZE_COLS) == multiset(expected, BRONZE_COLS)
    assert [r.id for r in jobs.read_silver(spark, root).collect()] == ["b"]
    assert [r["count"] for r in jobs.current_gold(spark, root).collect()] == [1]
