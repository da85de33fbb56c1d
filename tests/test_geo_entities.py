"""Proximity pairs, duplicate listings and entity groups against brute force."""

import math
import os

import pyarrow.parquet as pq
import pytest

from strata import spec
from strata.operators.entities import entity_groups, same_name_and_postcode
from strata.operators.geo import grid_density, nearby_pairs

R = 6371008.8


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, max(0.0, h))))


def ok(lat, lon):
    return (lat is not None and lon is not None and math.isfinite(lat) and math.isfinite(lon)
            and -90 <= lat <= 90 and -180 <= lon <= 180)


def _rows(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "brewery_current.parquet")).to_pylist()


def _extra():
    # made up for the test: points near the 100 m boundary, the date line and a pole
    base = {c: None for c in spec.SILVER_COLUMNS}
    d = 100.0 / R * 180 / math.pi
    pts = [("p1", 10.0, 20.0), ("p2", 10.0 + 0.99 * d, 20.0), ("p3", 10.0 + 1.01 * d, 20.0),
           ("p4", 0.0, 179.9995), ("p5", 0.0, -179.9997), ("p6", 89.9999, 0.0), ("p7", 89.9999, 90.0),
           ("p8", 10.0, 20.0), ("p8", 10.0, 20.0), ("p9", float("nan"), 1.0), ("p10", 95.0, 1.0)]
    # a chain of points 80 m apart, and a dense cluster of distinct points
    pts += [(f"c{i:02d}", 40.0 + i * 0.8 * d, -3.0) for i in range(15)]
    pts += [(f"k{i:02d}", -33.0 + (i % 6) * 0.05 * d, 151.0 + (i // 6) * 0.07 * d) for i in range(30)]
    return [{**base, "id": i, "latitude": la, "longitude": lo} for i, la, lo in pts]


@pytest.fixture(scope="module")
def rows(small):
    return _rows(small) + _extra()


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in spec.SILVER_COLUMNS) for r in rows], spec.SILVER_SCHEMA)


def test_nearby_pairs_match_all_pairs(df, rows):
    pts = sorted({(r["id"], r["latitude"], r["longitude"]) for r in rows
                  if r["id"] is not None and ok(r["latitude"], r["longitude"])})
    want = set()
    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            x, y = (a, b) if a[0] < b[0] else (b, a)
            if x[0] != y[0] and hav(x[1:], y[1:]) <= 100.0:
                want.add((x[0], y[0], round(hav(x[1:], y[1:]), 6)))
    got = {(r["id_a"], r["id_b"], round(r["distance_m"], 6)) for r in nearby_pairs(df).collect()}
    assert got == want
    assert ("p1", "p2", round(hav((10.0, 20.0), (10.0 + 0.99 * 100.0 / R * 180 / math.pi, 20.0)), 6)) in got


def test_grid_density_counts(df, rows):
    want = {}
    for r in rows:
        if ok(r["latitude"], r["longitude"]):
            k = (math.floor(r["latitude"]), math.floor(r["longitude"]))
            want[k] = want.get(k, 0) + 1
    got = {(r["cell_lat"], r["cell_lon"]): r["breweries"] for r in grid_density(df).collect()}
    assert got == want


def test_duplicate_listings(df, rows):
    import re
    groups = {}
    for r in rows:
        if r["id"] is None or r["name"] is None or r["postal_code"] is None:
            continue
        key = (re.sub(r"\s+", " ", r["name"].lower()).strip(), r["postal_code"])
        groups.setdefault(key, set()).add(r["id"])
    want = {(k[0], k[1], tuple(sorted(v)), len(v)) for k, v in groups.items() if len(v) >= 2}
    got = {(r["name_key"], r["postal_code"], tuple(r["ids"]), r["id_count"])
           for r in same_name_and_postcode(df).collect()}
    assert got == want


def _host(url):
    if url is None or "://" not in url.lower():
        return None
    h = url.lower().split("://", 1)[1].split("/", 1)[0]
    return h[4:] if h.startswith("www.") else h


def test_entity_groups_match_union_find(df, rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    linked = set()
    keyed = {}
    for r in rows:
        if r["id"] is None:
            continue
        phone = r["phone"]
        if phone is not None and sum(ch.isascii() and ch.isdigit() for ch in phone) >= 8:
            keyed.setdefault(("phone", phone), set()).add(r["id"])
        host = _host(r["website_url"])
        if host:
            keyed.setdefault(("host", host), set()).add(r["id"])
    for ids in keyed.values():
        ids = sorted(ids)
        for other in ids[1:]:
            union(ids[0], other)
            linked.update((ids[0], other))
    pts = [(r["id"], r["latitude"], r["longitude"]) for r in rows
           if r["id"] is not None and ok(r["latitude"], r["longitude"])]
    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            if a[0] != b[0] and hav(a[1:], b[1:]) <= 100.0:
                union(a[0], b[0])
                linked.update((a[0], b[0]))
    want = {}
    for x in linked:
        want[x] = find(x)
    sizes = {}
    for g in want.values():
        sizes[g] = sizes.get(g, 0) + 1
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in entity_groups(df).collect()}
    assert got == {x: (g, sizes[g]) for x, g in want.items()}
