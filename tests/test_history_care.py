"""Taking runs back, repairing and auditing history, against plain Python."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

from sequential_model import SILVER_ATTRS
from strata import spec
from strata.functions.cleanse import cleanse
from strata.functions.stamps import ts_lit
from strata.operators import history as hist
from strata.operators.runs import landing_runs
from strata.operators.scd2 import scd2_merge, take_back
from strata.plans import bronze
from strata.plans.jobs import RunLog, bronze_load, country_updates
from strata.sources.layers import new_scratch_path
from strata.sources.tables import read_table

START, END = "start_timestamp", "end_timestamp"


def _bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def _history(spark, d):
    return read_table(spark, d, "brewery_history").select(*spec.BRONZE_SCHEMA.fieldNames())


def test_taking_runs_back(spark, small):
    stored = _history(spark, small)
    moment = datetime(2026, 5, 1)
    want = []
    for r in map(lambda r: r.asDict(), stored.collect()):
        if r[START] <= moment:
            want.append(repr(tuple({**r, END: None if r[END] and r[END] > moment else r[END]}.values())))
    undone = take_back(stored, moment)
    assert _bag(bronze.undo_feed_runs(spark, small)) == sorted(want) == _bag(take_back(undone, moment))
    assert _bag(take_back(stored, datetime(2030, 1, 1))) == _bag(stored)
    feed = read_table(spark, small, "feed_records").where("run_id = 1").select(*spec.FEED_COLUMNS).distinct()
    merged = scd2_merge(undone, feed, ts_lit(datetime(2026, 6, 1)))
    assert _bag(take_back(merged, moment)) == sorted(want)


def _ordered(rows):
    """Distinct rows by id in order of start, without ids that have no order."""
    by_id = defaultdict(set)
    for r in rows:
        if r["id"] is not None:
            by_id[r["id"]].add(tuple(r))
    names = spec.BRONZE_SCHEMA.fieldNames()
    out = {}
    for i, found in by_id.items():
        found = sorted((dict(zip(names, r)) for r in found), key=lambda r: r[START])
        if len({r[START] for r in found}) == len(found):
            out[i] = found
    return out


def _odd_history(spark, d):
    """Stored history with rows made up for the test: ties, overlaps and repeats."""
    t = datetime(2026, 1, 1)
    day = timedelta(days=1)
    rows = [("x", "A", t, t + 9 * day), ("x", "B", t + 2 * day, None), ("x", "C", t + 3 * day, t + 3 * day), ("x", "C", t + 3 * day, t + 3 * day),
            ("y", "A", t, None), ("y", "B", t, None), ("y", "B", t, None), (None, "N", t, t), (None, "N", t, t)]
    made = spark.createDataFrame(rows, "id string, name string, start_timestamp timestamp_ntz, end_timestamp timestamp_ntz")
    return _history(spark, d).unionByName(made, allowMissingColumns=True)


def test_repaired_history(spark, small):
    stored = _odd_history(spark, small)
    rows = stored.collect()
    ordered = _ordered(rows)
    want = [repr(tuple(r)) for r in rows if r["id"] not in ordered]
    for found in ordered.values():
        for r, after in zip(found, [*found[1:], None]):
            end = r[END] if after and r[END] and r[START] < r[END] <= after[START] else after and after[START]
            want.append(repr(tuple({**r, END: end}.values())))
    fixed = hist.repaired(stored)
    assert _bag(fixed) == sorted(want) == _bag(hist.repaired(fixed))
    assert {r.id for r in hist.integrity_issues(fixed).collect()} <= {r["id"] for r in rows} - set(ordered)


def test_clean_spans(spark, small):
    stored = _odd_history(spark, small)
    ordered = _ordered(stored.collect())
    rows, _ = hist.split_by_order(stored)
    clean = {(r.id, r.start_timestamp): tuple(repr(r[a]) for a in SILVER_ATTRS) for r in cleanse(rows).collect()}
    want = []
    for i, found in ordered.items():
        spans = []
        for r in found:
            values = clean[i, r[START]]
            if spans and spans[-1][-1] == values:
                spans[-1][1:3] = r[END], spans[-1][2] + 1
            else:
                spans.append([r[START], r[END], 1, values])
        want += [(i, k, *s) for k, s in enumerate(spans, 1)]
    got = [(r.id, r.version, r.valid_from, r.valid_to, r.bronze_versions, tuple(repr(r[a]) for a in SILVER_ATTRS)) for r in hist.clean_spans(rows).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def _files(root, step):
    found = {}
    for folder, _, names in os.walk(f"{root}/bronze/{step}".removeprefix("file:")):
        found[folder.rpartition("country=")[2]] = {n for n in names if n.endswith(".parquet")}
    return found


def test_a_daily_run_rewrites_only_the_countries_it_changes(spark, small):
    feed, stored = read_table(spark, small, "feed_records"), _history(spark, small)
    runs = [r.run_id for r in landing_runs(feed).orderBy("run_seq").limit(3).collect()]
    root = new_scratch_path(spark, "countries")
    country_updates(spark, feed.where(feed.run_id == runs[0]), stored, root)
    sizes = {r.country or None: r["count"] for r in bronze_load(spark, feed.where(feed.run_id == runs[0]), stored, root).groupBy("country").count().collect()}
    for k in (2, 3):
        before = _files(root, RunLog(spark, root).bronze_step)
        report = {r.country: r for r in country_updates(spark, feed.where(feed.run_id.isin(runs[:k])), stored, root).collect()}
        after = _files(root, RunLog(spark, root).bronze_step)
        touched = {c or "__HIVE_DEFAULT_PARTITION__" for c in report}
        assert {c for c in after if after[c] != before.get(c)} == touched and 0 < len(touched) < len(after)
        for c, r in report.items():
            sizes[c] = sizes.get(c, 0) + r.appended_rows
            assert r.rows_after == sizes[c] and r.run_id == runs[k - 1]
    assert country_updates(spark, feed.where(feed.run_id.isin(runs)), stored, root).count() == 0
