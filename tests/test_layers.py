"""The one-pass bronze and silver jobs against a run-by-run model."""

import os

import pyarrow.parquet as pq
import pytest

from sequential_model import (
    ATTRS, FEED, SILVER_ATTRS, bronze_step, differs, multiset, run_records, silver_step,
)
from strata.plans import bronze, refresh

BRONZE_COLS = [*FEED, "start_timestamp", "end_timestamp"]
SILVER_COLS = ["id", *SILVER_ATTRS, "update_timestamp"]
REQUIRED = ["country", "id", "state", "city", "brewery_type"]


def _rows(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def _runs(feed):
    stamps = {}
    for r in feed:
        stamps[r["run_id"]] = min(stamps.get(r["run_id"], r["loaded_at"]), r["loaded_at"])
    return sorted(stamps.items(), key=lambda kv: (kv[1], kv[0]))


def _model(tables_dir):
    feed = _rows(tables_dir, "feed_records")
    history = [dict(r) for r in _rows(tables_dir, "brewery_history")]
    stored_silver = [dict(r) for r in _rows(tables_dir, "brewery_current")]
    silver_rows = [dict(r) for r in stored_silver]
    per_run = []
    for run_id, stamp in _runs(feed):
        recs = run_records([r for r in feed if r["run_id"] == run_id])
        history = bronze_step(history, recs, stamp)
        silver_rows = silver_step(silver_rows, history, stamp)
        invalid = sum(1 for r in silver_rows if any(r[c] is None for c in REQUIRED))
        groups = len({tuple(r[c] for c in ["country", "state", "city", "brewery_type"]) for r in silver_rows})
        per_run.append((run_id, stamp, len(history), len(silver_rows), invalid,
                        invalid == 0 and len(silver_rows) > 0, groups if invalid == 0 else None))
    return history, silver_rows, per_run


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def model(tables):
    return _model(tables)


def test_bronze_history_load_matches_run_by_run(spark, tables, model):
    got = [r.asDict() for r in bronze.bronze_history_load(spark, tables).collect()]
    assert multiset(got, BRONZE_COLS) == multiset(model[0], BRONZE_COLS)


def test_daily_refresh_records_every_run(spark, tables, model):
    got = sorted(tuple(r) for r in refresh.medallion_daily_refresh(spark, tables).collect())
    assert got == sorted(model[2])


def test_daily_change_summary_matches_model(spark, tables):
    feed = _rows(tables, "feed_records")
    history = [dict(r) for r in _rows(tables, "brewery_history")]
    expected = []
    for run_id, stamp in _runs(feed):
        recs = run_records([r for r in feed if r["run_id"] == run_id])
        ids_any = {h["id"] for h in history if h["id"] is not None}
        open_rows = {}
        for h in history:
            if h["id"] is not None and h["end_timestamp"] is None:
                open_rows.setdefault(h["id"], []).append(h)
        counts = dict(new=0, changed=0, reopened=0, unchanged=0)
        run_ids = set()
        for r in recs:
            if r["id"] is None:
                continue
            run_ids.add(r["id"])
            if r["id"] not in ids_any:
                counts["new"] += 1
            elif r["id"] not in open_rows:
                counts["reopened"] += 1
            elif any(differs(h, r) for h in open_rows[r["id"]]):
                counts["changed"] += 1
            else:
                counts["unchanged"] += 1
        absent = len(set(open_rows) - run_ids)
        nulls = sum(1 for r in recs if r["id"] is None)
        expected.append((run_id, stamp, counts["new"], counts["changed"], counts["reopened"],
                         counts["unchanged"], absent, nulls))
        history = bronze_step(history, recs, stamp)
    got = sorted(tuple(r) for r in bronze.daily_change_summary(spark, tables).collect())
    assert got == sorted(expected)


def test_conflicting_records_fail_the_load(spark, data_root):
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    with pytest.raises(ValueError):
        bronze.bronze_history_load(spark, odd).collect()


def test_attribute_list_is_the_feed_minus_key():
    assert ATTRS == FEED[1:] and len(ATTRS) == 15


def test_daily_refresh_writes_gold_when_silver_passes(spark, tiny, tmp_path):
    """Input built for the test from the small tables: rows missing a required
    field are left out everywhere, so every silver version passes its check."""
    import pyarrow as pa

    def keep(r):
        return all(r[c] is not None for c in REQUIRED)

    folder = tmp_path / "clean"
    folder.mkdir()
    for name in ("feed_records", "brewery_history", "brewery_current"):
        table = pq.read_table(os.path.join(tiny, f"{name}.parquet"))
        rows = [r for r in table.to_pylist() if keep(r)]
        pq.write_table(pa.Table.from_pylist(rows, schema=table.schema), str(folder / f"{name}.parquet"))
    history, silver_rows, per_run = _model(str(folder))
    assert all(written for *_, written, _ in per_run)
    got = sorted(tuple(r) for r in refresh.medallion_daily_refresh(spark, str(folder)).collect())
    assert got == sorted(per_run)
    from strata.plans.jobs import current_gold, refresh as refresh_job
    from strata.sources.layers import new_scratch_path
    from strata.sources.tables import read_table
    from strata import spec
    root = new_scratch_path(spark, "refresh")
    refresh_job(spark, read_table(spark, str(folder), "feed_records"),
                read_table(spark, str(folder), "brewery_history").select(*spec.BRONZE_SCHEMA.fieldNames()),
                read_table(spark, str(folder), "brewery_current").select(*spec.SILVER_COLUMNS), root)
    want = {}
    for r in silver_rows:
        k = tuple(r[c] for c in ["country", "state", "city", "brewery_type"])
        want[k] = want.get(k, 0) + 1
    gold = {tuple(r[:4]): r[4] for r in current_gold(spark, root).collect()}
    assert gold == want
