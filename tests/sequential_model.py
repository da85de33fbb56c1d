"""A plain-Python model of the layer merges, applied one run at a time.

It follows the rules literally, row by row, so it is slow but easy to check
by eye; tests compare the Spark jobs with it on small tables.
"""

from __future__ import annotations

import math
import re

FEED = ["id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
        "state_province", "postal_code", "country", "longitude", "latitude", "phone",
        "website_url", "state", "street"]
ATTRS = FEED[1:]
SILVER_ATTRS = ["address_1", "address_2", "address_3", "brewery_type", "city", "latitude",
                "longitude", "name", "phone", "postal_code", "state", "state_province",
                "website_url", "country"]
TRIMMED = {"country", "address_1", "address_2", "address_3", "city", "state", "state_province",
           "brewery_type", "name"}
_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?")


def canon(attr, value):
    if value is None:
        return "0" if attr in ("latitude", "longitude") else ""
    return value


def differs(a, b):
    return any(canon(k, a[k]) != canon(k, b[k]) for k in ATTRS)


def coordinate(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    low = t.lower()
    if _DECIMAL.fullmatch(t):
        return float(t.rstrip("dDfF"))
    if low in ("nan", "+nan", "-nan"):
        return math.nan
    if low in ("infinity", "+infinity"):
        return math.inf
    if low == "-infinity":
        return -math.inf
    return None


def cleanse(row):
    out = {"id": row["id"]}
    for a in SILVER_ATTRS:
        v = row[a]
        if a in TRIMMED and v is not None:
            v = v.strip(" ")
        elif a == "phone" and v is not None:
            v = "+" + "".join(ch for ch in v if "0" <= ch <= "9")
        elif a in ("latitude", "longitude"):
            v = coordinate(v)
        out[a] = v
    out["start_timestamp"] = row["start_timestamp"]
    return out


def run_records(rows):
    seen, out = set(), []
    for r in rows:
        key = tuple(r[c] for c in FEED)
        if key not in seen:
            seen.add(key)
            out.append({c: r[c] for c in FEED})
    ids = {}
    for r in out:
        if r["id"] is not None:
            ids[r["id"]] = ids.get(r["id"], 0) + 1
    if any(n > 1 for n in ids.values()):
        raise ValueError("conflicting records")
    return out


def bronze_step(history, records, stamp):
    by_id = {}
    for r in records:
        if r["id"] is not None:
            by_id[r["id"]] = r
    for h in history:
        if h["end_timestamp"] is None and h["id"] in by_id and differs(h, by_id[h["id"]]):
            h["end_timestamp"] = stamp
    still_open = {h["id"] for h in history
                  if h["end_timestamp"] is None and h["id"] is not None and h["id"] in by_id}
    for r in records:
        if r["id"] is None or r["id"] not in still_open:
            history.append({**r, "start_timestamp": stamp, "end_timestamp": None})
    return history


def silver_step(silver, history, stamp):
    source, seen = [], set()
    for h in history:
        if h["end_timestamp"] is None:
            c = cleanse(h)
            key = tuple(_hashable(c[k]) for k in ["id", *SILVER_ATTRS, "start_timestamp"])
            if key not in seen:
                seen.add(key)
                source.append(c)
    per_id = {}
    for s in source:
        if s["id"] is not None:
            if s["id"] in per_id:
                raise ValueError("two current versions")
            per_id[s["id"]] = s
    stored_ids = {r["id"] for r in silver if r["id"] is not None}
    for r in silver:
        s = per_id.get(r["id"]) if r["id"] is not None else None
        if s is not None and r["update_timestamp"] is not None and r["update_timestamp"] < s["start_timestamp"]:
            for a in SILVER_ATTRS:
                r[a] = s[a]
            r["update_timestamp"] = stamp
    for s in source:
        if s["id"] is None or s["id"] not in stored_ids:
            silver.append({"id": s["id"], **{a: s[a] for a in SILVER_ATTRS}, "update_timestamp": stamp})
    return silver


def _hashable(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def multiset(rows, columns):
    out = {}
    for r in rows:
        key = tuple(_hashable(r[c]) for c in columns)
        out[key] = out.get(key, 0) + 1
    return out
