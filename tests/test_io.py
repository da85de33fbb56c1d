"""Layer writes, JSON landings and the paged reader."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata import spec
from strata.sources.layers import check_layer, new_scratch_path, read_layer, write_layer
from strata.sources.paged import read_pages

# made up for the test: listings with odd text
LONG = "x" * 5000


def _silver_rows(spark):
    base = {c: None for c in spec.SILVER_COLUMNS}
    rows = [
        {**base, "id": "a", "country": "", "name": "blank country"},
        {**base, "id": "b", "country": "Côte d'Ivoire ", "name": "accents"},
        {**base, "id": "c", "country": "korea", "name": "한국 양조장"},
        {**base, "id": "d", "country": "01", "name": LONG, "latitude": 1.5},
        {**base, "id": None, "country": None, "name": "null country"},
    ]
    return spark.createDataFrame([tuple(r[c] for c in spec.SILVER_COLUMNS) for r in rows], spec.SILVER_SCHEMA)


def test_partitioned_round_trip(spark):
    path = new_scratch_path(spark, "io")
    df = _silver_rows(spark)
    write_layer(df, path, "country")
    back = {r["name"]: r for r in read_layer(spark, path, spec.SILVER_SCHEMA).collect()}
    assert back["blank country"]["country"] is None
    assert back["accents"]["country"] == "Côte d'Ivoire "
    assert back["한국 양조장"]["country"] == "korea"
    assert back[LONG]["country"] == "01" and back[LONG]["latitude"] == 1.5
    assert back["null country"]["country"] is None


def test_overwrite_replaces_every_partition(spark):
    path = new_scratch_path(spark, "io")
    write_layer(_silver_rows(spark), path, "country")
    write_layer(_silver_rows(spark).where(F.col("id") == "c"), path, "country")
    assert [r["id"] for r in read_layer(spark, path, spec.SILVER_SCHEMA).collect()] == ["c"]


def test_refuses_to_overwrite_what_it_reads(spark):
    path = new_scratch_path(spark, "io")
    write_layer(_silver_rows(spark), path, "country")
    again = read_layer(spark, path, spec.SILVER_SCHEMA).withColumn("name", F.lit("z"))
    with pytest.raises(ValueError):
        write_layer(again, path, "country")
    assert read_layer(spark, path, spec.SILVER_SCHEMA).count() == 5


def test_upstream_gate(spark):
    path = new_scratch_path(spark, "io")
    assert not check_layer(spark, path)
    write_layer(_silver_rows(spark), path, "country")
    assert check_layer(spark, path)


class PageFiles:
    """Serves page files from a folder; ``fail`` maps a page to how many of its
    first attempts fail."""

    def __init__(self, root, fail=None):
        self.root, self.fail, self.calls = root, dict(fail or {}), {}

    def __call__(self, page, per_page, params):
        self.calls[page] = self.calls.get(page, 0) + 1
        if self.calls[page] <= self.fail.get(page, 0):
            raise OSError("HTTP 500")
        path = os.path.join(self.root, f"{page}.json")
        if not os.path.exists(path):
            raise OSError("HTTP 404")
        with open(path, encoding="utf-8") as f:
            return f.read()


def _pages(sizes, bodies=None):
    root = tempfile.mkdtemp(prefix="pages-")
    n = 0
    for page, size in enumerate(sizes, start=1):
        body = (bodies or {}).get(page)
        if body is None:
            recs = []
            for _ in range(size):
                n += 1
                recs.append({c: (f"r{n}" if c == "id" else None) for c in spec.FEED_COLUMNS})
            body = json.dumps(recs)
        with open(os.path.join(root, f"{page}.json"), "w", encoding="utf-8") as f:
            f.write(body)
    return root


def test_short_page_does_not_end_the_feed(spark):
    df = read_pages(spark, PageFiles(_pages([50, 7, 50, 0, 50])), spec.FEED_SCHEMA, first_wave=2)
    ids = [r["id"] for r in df.collect()]
    assert len(ids) == 107 and len(set(ids)) == 107


def test_retried_page_is_complete_without_duplicates(spark):
    df = read_pages(spark, PageFiles(_pages([5, 5, 0]), fail={2: 2}), spec.FEED_SCHEMA)
    assert sorted(r["id"] for r in df.collect()) == sorted(f"r{i}" for i in range(1, 11))


def test_exhausted_page_before_the_end_fails(spark):
    with pytest.raises(RuntimeError):
        read_pages(spark, PageFiles(_pages([5, 5, 0]), fail={2: 3}), spec.FEED_SCHEMA)


def test_failures_after_the_first_empty_page_are_ignored(spark):
    df = read_pages(spark, PageFiles(_pages([5, 0, 5]), fail={3: 3}), spec.FEED_SCHEMA)
    assert df.count() == 5


def test_body_that_is_not_an_array_is_retried_then_fails(spark):
    with pytest.raises(RuntimeError):
        read_pages(spark, PageFiles(_pages([5, 1, 0], bodies={2: '{"error": "x"}'})), spec.FEED_SCHEMA)
