"""The web feed: what its answers amount to, and asking for pages without a server."""

import json
from datetime import datetime, timedelta

from strata import spec
from strata.plans.feed import paged_feed_scan_http
from strata.plans.ingest import cold_start_refresh, ingest
from strata.plans.jobs import current_gold, read_bronze, read_silver
from strata.sources.layers import new_scratch_path
from strata.sources.web_feed import REPLY_SCHEMA, completed_runs, page_records, read_web_feed


def record(brewery, name="n", **fields):
    return {"id": brewery, "name": name, "country": "Chile", "state": "s", "city": "c", "brewery_type": "micro", **fields}


def answers(spark, *runs):
    """Rows as the feed answered them, made up for the test: (page, attempt, status, body) for each run."""
    rows = []
    for run_id, run in enumerate(runs, 1):
        for k, (page, attempt, status, body) in enumerate(run):
            text = body if body is None or isinstance(body, str) else json.dumps(body)
            rows.append((100 * run_id + k, run_id, datetime(2026, 7, run_id) + timedelta(seconds=k), page, 50, attempt, status, text))
    return spark.createDataFrame(rows, REPLY_SCHEMA)


def test_only_whole_arrays_of_objects_are_good(spark):
    a = [record("a", phone=None, latitude=12.5)]
    replies = answers(
        spark,
        [(1, 1, 500, a), (1, 2, 200, json.dumps(a)[:-4]), (1, 3, 200, a), (2, 1, 200, [record("b", name="")]), (3, 1, 200, []), (4, 1, None, None), (5, 1, 200, a)],
        [(1, 1, 200, a), (2, 1, 200, [1, 2]), (2, 2, 200, {"error": "x"}), (2, 3, None, None), (3, 1, 200, [])],
        [(1, 1, 200, a), (3, 1, 200, [])],
        [(1, 1, 200, []), (2, 1, 200, a)],
        [(1, 1, 200, a), (1, 2, 200, [record("z")]), (2, 1, 200, "[ ]\n")],
        [(1, 1, 200, "<html>busy</html>"), (1, 2, 200, "[null]"), (1, 3, 200, "[{}] later"), (2, 1, 200, [])],
    )
    assert {r.run_id: r.last_page for r in completed_runs(replies).collect()} == {1: 3, 4: 1, 5: 2}
    got = {(r.run_id, r.page, r.id, r.name, r.phone, r.latitude) for r in page_records(replies).collect()}
    assert got == {(1, 1, "a", "n", None, "12.5"), (1, 2, "b", "", None, None), (5, 1, "a", "n", None, "12.5")}


def test_query_equals_reading_page_by_page(spark, small):
    asked = {}
    for r in sorted(spark.read.parquet(f"{small}/feed_replies.parquet").collect(), key=lambda r: (r.attempt, r.reply_id)):
        try:
            body = json.loads(r.body) if r.http_status == 200 else None
        except ValueError:
            continue
        if isinstance(body, list) and all(isinstance(x, dict) for x in body):
            asked.setdefault(r.run_id, {}).setdefault(r.page, body)
    want = []
    for run_id, pages in asked.items():
        page, rows = 1, []
        while pages.get(page):
            rows += [(run_id, page, *[x.get(c) for c in spec.FEED_COLUMNS]) for x in pages[page]]
            page += 1
        want += rows if page in pages else []
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in paged_feed_scan_http(spark, small).collect())


def test_lanes_ask_until_the_feed_ends(spark, tmp_path):
    """Files whose names end like the requests stand for the server."""
    for page in range(1, 12):
        body = [record(f"b{page}")] if page < 7 else []
        if page != 9:
            (tmp_path / f"feed?by=name&page={page}&per_page=2").write_text(json.dumps(body))
    replies = read_web_feed(spark, f"file://{tmp_path}/feed", 5, {"by": "name"}, per_page=2, lanes=3)
    rows = replies.collect()
    assert {r.page for r in rows} == {1, 2, 3, 4, 5, 6, 7, 8, 9} and sum(r.page == 9 for r in rows) == 3
    assert [(r.id, r.page) for r in page_records(replies).orderBy("page").collect()] == [(f"b{k}", k) for k in range(1, 7)]


def test_a_failed_run_changes_no_layer(spark):
    first = [(1, 1, 200, [record("a"), record("a"), record("b", name="y")]), (2, 1, 200, [])]
    failed = [(1, k, 503, []) for k in (1, 2, 3)]
    third = [(1, 1, 200, [record("a", name="new"), record("c")]), (2, 1, 200, [])]
    fourth = [(1, 1, 200, [record("a", name="new"), record("d", city=None)]), (2, 1, 200, [])]
    root = new_scratch_path(spark, "cold")
    assert ingest(spark, answers(spark, failed), root).count() == 0 and current_gold(spark, root) is None
    records = ingest(spark, answers(spark, failed, first), root).collect()
    assert [(r.run_id, r.bronze_rows, r.silver_rows, r.gold_written) for r in records] == [(2, 3, 3, True)]
    records = {r.run_id: r for r in ingest(spark, answers(spark, failed, [], third, failed, fourth), root).collect()}
    assert {k: (r.bronze_rows, r.silver_rows, r.invalid_rows, r.gold_written) for k, r in records.items()} == {
        2: (3, 3, 0, True), 3: (5, 4, 0, True), 5: (6, 5, 1, False)}
    assert {(r["count"], r.run_id) for r in current_gold(spark, root).collect()} == {(4, 3)}
    assert sorted(r.name for r in read_silver(spark, root).collect()) == ["n", "n", "new", "new", "y"]
    assert read_bronze(spark, root).where("end_timestamp is null").count() == 4


def test_cold_start_writes_gold_of_the_last_valid_run(spark, tiny):
    gold = cold_start_refresh(spark, tiny).collect()
    assert len({r.run_id for r in gold}) <= 1 and len({tuple(r)[:4] for r in gold}) == len(gold)
