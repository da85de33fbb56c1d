"""Hand-written merge cases for bronze (type 2) and silver (type 1)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import spec
from strata.functions.stamps import ts_lit
from strata.operators.runs import require_unique_keys
from strata.operators.scd2 import scd2_close, scd2_merge, scd2_open, scd2_replay, take_back

T0, T1, T2, T3 = (dt.datetime(2025, 3, d) for d in (1, 2, 3, 4))


def rec(id_, city="A", phone=None, latitude=None, **kw):
    r = {c: None for c in spec.FEED_COLUMNS}
    r.update(id=id_, city=city, phone=phone, latitude=latitude, **kw)
    return r


def history(spark, rows):
    data = [tuple(r.get(c) for c in spec.BRONZE_SCHEMA.fieldNames()) for r in rows]
    return spark.createDataFrame(data, spec.BRONZE_SCHEMA)


def records(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in spec.FEED_COLUMNS) for r in rows], spec.FEED_SCHEMA)


def stored(r, start=T0, end=None):
    return {**r, "start_timestamp": start, "end_timestamp": end}


def as_set(df):
    return sorted((tuple((c, r[c]) for c in ("id", "city", "phone", "latitude", "start_timestamp", "end_timestamp"))
                   for r in df.collect()), key=str)


CASES = [
    # stored open rows, incoming record, expected (closed?, appended?)
    ([rec("a", "A")], rec("a", "A"), False, False),
    ([rec("a", "A")], rec("a", "B"), True, True),
    ([rec("a", "A")], rec("a", "a"), True, True),
    ([rec("a", "A")], rec("a", "A "), True, True),
    ([rec("a", phone=None)], rec("a", phone=""), False, False),
    ([rec("a", latitude=None)], rec("a", latitude="0"), False, False),
    ([rec("a", latitude=None)], rec("a", latitude="0.0"), True, True),
    ([rec("a", latitude="1.5")], rec("a", latitude="1.50"), True, True),
]


@pytest.mark.parametrize("stored_rows, incoming, closes, appends", CASES)
def test_single_key_merge(spark, stored_rows, incoming, closes, appends):
    h = history(spark, [stored(r) for r in stored_rows])
    merged = scd2_merge(h, records(spark, [incoming]), ts_lit(T1))
    ends = [r["end_timestamp"] for r in merged.where(F.col("start_timestamp") == ts_lit(T0)).collect()]
    assert ends == [T1 if closes else None]
    assert merged.where(F.col("start_timestamp") == ts_lit(T1)).count() == (1 if appends else 0)


def test_absent_keys_stay_open_and_closed_keys_reopen(spark):
    h = history(spark, [stored(rec("gone")), stored(rec("old"), T0, T1)])
    merged = scd2_merge(h, records(spark, [rec("old"), rec("new")]), ts_lit(T2))
    got = {(r["id"], r["start_timestamp"], r["end_timestamp"]) for r in merged.collect()}
    assert got == {("gone", T0, None), ("old", T0, T1), ("old", T2, None), ("new", T2, None)}


def test_null_ids_never_match(spark):
    h = history(spark, [stored(rec(None))])
    merged = scd2_merge(h, records(spark, [rec(None)]), ts_lit(T1))
    assert merged.where(F.col("end_timestamp").isNull()).count() == 2


def test_conflicting_records_fail(spark):
    df = records(spark, [rec("a", "A"), rec("a", "B")]).withColumn("run_id", F.lit(1))
    with pytest.raises(ValueError):
        require_unique_keys(df)


def _fresh(spark, df):
    """Start a new plan from the rows of a small result, as a stored table would."""
    return spark.createDataFrame(df.collect(), df.schema)


def _staged(spark, runs):
    rows = []
    for seq, (stamp, recs) in enumerate(runs, start=1):
        for r in recs:
            rows.append((seq, stamp.isoformat(sep=" "), seq, *[r[c] for c in spec.FEED_COLUMNS]))
    schema = "run_id long, _s string, run_seq int, " + ", ".join(f"{c} string" for c in spec.FEED_COLUMNS)
    return spark.createDataFrame(rows, schema).withColumn("stamp", F.col("_s").cast("timestamp_ntz")).drop("_s")


def test_replay_equals_merging_run_by_run(spark):
    # odd rows: two identical open rows, a null id, a key with only closed rows,
    # a change that reverts, NULL versus '' that is not a change
    start = [stored(rec("a", "A")), stored(rec("a", "A")), stored(rec(None, "X")),
             stored(rec("c", "C"), T0, T0 + dt.timedelta(hours=1)), stored(rec("d", "D", phone=None))]
    runs = [
        (T1, [rec("a", "B"), rec(None, "X"), rec("c", "C"), rec("d", "D", phone="")]),
        (T2, [rec("a", "B"), rec("e", "E"), rec("d", "D2")]),
        (T3, [rec("a", "A"), rec("c", "C"), rec(None, "Y")]),
    ]
    seq = history(spark, start)
    for stamp, recs in runs:
        seq = _fresh(spark, scd2_merge(seq, records(spark, recs), ts_lit(stamp)))
    one_pass = scd2_replay(history(spark, start), _staged(spark, runs))
    assert as_set(one_pass) == as_set(seq)
    after_first = scd2_merge(history(spark, start), records(spark, runs[0][1]), ts_lit(T1))
    assert as_set(take_back(one_pass, T1)) == as_set(after_first)


def test_close_then_open_equals_merge(spark):
    h = history(spark, [stored(rec("a", "A")), stored(rec("b", "B"))])
    r = records(spark, [rec("a", "Z"), rec("b", "B"), rec("n", "N")])
    closed = scd2_close(h, r, ts_lit(T1))
    assert closed.count() == 2
    assert as_set(closed.unionByName(scd2_open(h, r, ts_lit(T1)))) == as_set(scd2_merge(h, r, ts_lit(T1)))


def silver_row(id_, city, updated, **kw):
    r = {c: None for c in spec.SILVER_COLUMNS}
    r.update(id=id_, city=city, update_timestamp=updated, **kw)
    return r


def silver_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in spec.SILVER_COLUMNS) for r in rows], spec.SILVER_SCHEMA)
