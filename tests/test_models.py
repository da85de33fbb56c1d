"""Queries without a DuckDB statement, against plain-Python models."""

import math
import os

import pyarrow.parquet as pq

from sequential_model import (
    ATTRS, FEED, SILVER_ATTRS, bronze_step, cleanse, differs, multiset, run_records,
)
from strata.plans import bronze, feed, runlog

BRONZE_COLS = [*FEED, "start_timestamp", "end_timestamp"]


def _rows(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


def _runs(feed_rows):
    stamps = {}
    for r in feed_rows:
        stamps[r["run_id"]] = min(stamps.get(r["run_id"], r["loaded_at"]), r["loaded_at"])
    return sorted(stamps.items(), key=lambda kv: (kv[1], kv[0]))


def test_first_run_merge_halves(spark, small):
    feed_rows = _rows(small, "feed_records")
    history = [dict(r) for r in _rows(small, "brewery_history")]
    run_id, stamp = _runs(feed_rows)[0]
    recs = run_records([r for r in feed_rows if r["run_id"] == run_id])
    by_id = {r["id"]: r for r in recs if r["id"] is not None}
    flags = sorted((h["id"], h["start_timestamp"], differs(h, by_id[h["id"]])) for h in history
                   if h["end_timestamp"] is None and h["id"] in by_id)
    got = sorted(tuple(r) for r in bronze.change_detection(spark, small).collect())
    assert got == flags
    before = len(history)
    after = bronze_step([dict(h) for h in history], recs, stamp)
    closed, appended = after[:before], after[before:]
    got_closed = [r.asDict() for r in bronze.scd2_close_changed(spark, small).collect()]
    got_added = [r.asDict() for r in bronze.scd2_insert_versions(spark, small).collect()]
    assert multiset(got_closed, BRONZE_COLS) == multiset(closed, BRONZE_COLS)
    assert multiset(got_added, BRONZE_COLS) == multiset(appended, BRONZE_COLS)


def test_daily_increment_applies_only_the_last_run(spark, small):
    feed_rows = _rows(small, "feed_records")
    run_id, stamp = _runs(feed_rows)[-1]
    want = bronze_step([dict(h) for h in _rows(small, "brewery_history")],
                       run_records([r for r in feed_rows if r["run_id"] == run_id]), stamp)
    got = [r.asDict() for r in bronze.bronze_daily_increment(spark, small).collect()]
    assert multiset(got, BRONZE_COLS) == multiset(want, BRONZE_COLS)


def test_raw_landing_reads_back_the_last_run(spark, tiny):
    feed_rows = _rows(tiny, "feed_records")
    run_id, _ = _runs(feed_rows)[-1]
    want = [r for r in feed_rows if r["run_id"] == run_id]
    got = [r.asDict() for r in feed.raw_snapshot_landing(spark, tiny).collect()]
    assert multiset(got, FEED) == multiset(want, FEED)


def test_fetch_replay(spark, small):
    attempts = _rows(small, "feed_attempts")
    per_run = {}
    for a in attempts:
        if 1 <= a["attempt"] <= 3:
            per_run.setdefault(a["run_id"], {}).setdefault(a["page"], []).append(a)
    want = set()
    for run, pages in per_run.items():
        outcome, data_pages, records, requests, failed = "failed", 0, 0, 0, 0
        for page in sorted(pages):
            tries = sorted(pages[page], key=lambda a: a["attempt"])
            good = [a for a in tries if a["http_status"] == 200 and a["rows_returned"] is not None]
            requests += len(tries)
            failed += len(tries) - len(good)
            if not good:
                outcome = "failed"
                break
            if good[0]["rows_returned"] == 0:
                outcome = "complete"
                break
            data_pages += 1
            records += good[0]["rows_returned"]
        want.add((run, outcome, data_pages, records, requests, failed))
    got = {tuple(r) for r in feed.feed_fetch_run(spark, small).collect()}
    assert got == want


def test_spurious_changes(spark, small):
    feed_rows = _rows(small, "feed_records")
    runs = _runs(feed_rows)
    singles = []
    for run_id, _ in runs:
        recs = {}
        seen = set()
        for r in feed_rows:
            if r["run_id"] == run_id and r["id"] is not None:
                key = tuple(r[c] for c in FEED)
                if key not in seen:
                    seen.add(key)
                    recs.setdefault(r["id"], []).append(r)
        singles.append({k: v[0] for k, v in recs.items() if len(v) == 1})

    def clean_key(r):
        c = cleanse({**r, "start_timestamp": None})
        return tuple("NaN" if isinstance(c[a], float) and math.isnan(c[a]) else c[a] for a in SILVER_ATTRS)

    want = set()
    for i in range(1, len(runs)):
        raw = clean = spurious = 0
        for k, cur in singles[i].items():
            prev = singles[i - 1].get(k)
            if prev is None:
                continue
            r = differs(prev, cur)
            c = clean_key(prev) != clean_key(cur)
            raw += r
            clean += c
            spurious += r and not c
        want.add((runs[i][0], raw, clean, spurious))
    assert {tuple(r) for r in feed.spurious_version_changes(spark, small).collect()} == want
    assert len(ATTRS) == 15


def test_duration_quantiles_within_one_percent_rank(spark, small):
    runs = _rows(small, "dag_runs")
    per = {}
    for r in runs:
        if r["start_date"] is not None and r["end_date"] is not None:
            per.setdefault(r["dag_id"], []).append((r["end_date"] - r["start_date"]).total_seconds())

    def exact(values, q):
        values = sorted(values)
        q = min(1.0, max(0.0, q))
        for v in values:
            if sum(1 for x in values if x <= v) >= q * len(values):
                return v
        return values[-1]

    got = {r["dag_id"]: r for r in runlog.approx_run_duration_quantiles(spark, small).collect()}
    assert set(got) == set(per)
    for dag, values in per.items():
        row = got[dag]
        assert row["runs"] == len(values)
        for q, v in ((0.5, row["p50"]), (0.95, row["p95"])):
            assert exact(values, q - 0.01) - 1e-6 <= v <= exact(values, q + 0.01) + 1e-6


def test_full_merge_equals_its_halves(spark, small):
    closed = bronze.scd2_close_changed(spark, small)
    added = bronze.scd2_insert_versions(spark, small)
    merged = bronze.scd2_merge(spark, small)
    assert sorted(map(repr, map(tuple, merged.collect()))) == sorted(
        map(repr, map(tuple, closed.unionByName(added).collect())))


def test_layer_scan_round_trips_history(spark, small):
    stored = [r.asDict() for r in bronze._history(spark, small).collect()]
    got = [r.asDict() for r in bronze.layer_scan(spark, small).collect()]
    assert multiset(got, BRONZE_COLS) == multiset(stored, BRONZE_COLS)


def _runlog(spark, rows):
    schema = ("id long, dag_id string, run_id string, run_type string, execution_date timestamp_ntz, "
              "state string, external_trigger boolean, queued_at timestamp_ntz, start_date timestamp_ntz, "
              "end_date timestamp_ntz, conf string")
    return spark.createDataFrame(
        [(i, d, f"r{i}", "scheduled", t, st, False, None, s, e, None) for i, d, t, st, s, e in rows], schema)


def test_streaks_and_concurrency_across_days(spark):
    import datetime as dt
    from strata.operators.monitoring import concurrency_peak, failure_streaks

    def at(day, hour):
        return dt.datetime(2026, 6, day, hour)

    states = [(1, 1, "success"), (1, 5, "failed"), (1, 9, "failed"), (2, 3, "failed"), (2, 4, "failed"),
              (3, 1, "failed"), (3, 2, None), (3, 7, "failed"), (4, 2, "failed"), (4, 3, "failed"),
              (4, 4, "failed"), (5, 1, "running"), (5, 2, "failed"), (5, 3, "failed"), (5, 4, "failed"),
              (5, 5, "failed"), (5, 6, "failed")]
    rows = [(i, "d", at(day, h), st, at(day, h), at(day, h) + dt.timedelta(hours=30))
            for i, (day, h, st) in enumerate(states)]
    rows += [(100, "e", at(9, 0), "failed", None, None), (101, "e", at(9, 0), "failed", None, None)]
    got = {r["dag_id"]: (r["longest_streak"], r["streak_start"], r["streak_end"])
           for r in failure_streaks(_runlog(spark, rows)).collect()}
    # days 1-3 give 5 in a row from day 1 05:00; day 3 07:00 to day 4 gives 4; day 5 gives 5 (a tie, later)
    assert got["d"] == (5, at(1, 5), at(3, 1))
    assert got["e"] == (2, at(9, 0), at(9, 0))
    peak = {r["dag_id"]: (r["peak"], r["peak_at"]) for r in concurrency_peak(_runlog(spark, rows)).collect()}
    # every run lasts 30 hours, so runs of consecutive days overlap
    occupied = []
    for _, d, _, _, s, e in rows:
        if d == "d":
            occupied.append((s, e))
    best = max(((sum(1 for a, b in occupied if a <= s < b), -s.timestamp(), s) for s, _ in occupied))
    assert peak["d"] == (best[0], best[2])
