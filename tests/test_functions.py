"""Scalar rules: trimming, phones, coordinates, change detection, text keys, distance."""

import math

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    change_key, digit_count, haversine_m, name_key, normalize_phone, to_coordinate, trim_spaces,
    website_host,
)
from strata.functions.compare import differs


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw, want", [
    (" a ", "a"), ("   ", ""), ("\ta\t", "\ta\t"), ("a\n", "a\n"), (" a ", " a "),
    ("  two  words ", "two  words"), (None, None),
])
def test_trim_removes_only_spaces(spark, raw, want):
    assert _one(spark, trim_spaces, raw) == want


@pytest.mark.parametrize("raw, want", [
    ("(405) 555-0100", "+4055550100"), ("+353 1 555 0100", "+35315550100"),
    ("555-0100 x12", "+555010012"), ("", "+"), ("n/a", "+"), (None, None),
    ("١٢ 34", "+34"),
])
def test_phone_keeps_ascii_digits(spark, raw, want):
    assert _one(spark, normalize_phone, raw) == want


@pytest.mark.parametrize("raw, want", [
    (" 1.5 ", 1.5), ("1e2", 100.0), ("-12.5", -12.5), (".5", 0.5), ("1.5d", 1.5), ("2F", 2.0),
    ("+3.", 3.0), ("123.4", 123.4), ("\t7\n", 7.0),
    ("", None), ("abc", None), ("1,5", None), ("n/a", None), ("unknown", None), (" ", None),
    ("0x10", None), ("1.5.2", None), ("inf", None), (None, None),
])
def test_coordinate_text(spark, raw, want):
    assert _one(spark, to_coordinate, raw) == want


@pytest.mark.parametrize("raw, sign", [("NaN", 0), ("nan", 0), ("-NAN", 0), ("Infinity", 1),
                                       ("-infinity", -1), ("+INFINITY", 1)])
def test_coordinate_special_values(spark, raw, sign):
    got = _one(spark, to_coordinate, raw)
    if sign == 0:
        assert math.isnan(got)
    else:
        assert math.isinf(got) and (got > 0) == (sign > 0)


def test_cleansing_is_idempotent_on_text(spark):
    df = spark.createDataFrame([("  x  ",), (" ",), ("\ty ",)], "v string")
    once = df.select(trim_spaces(F.col("v")).alias("v"))
    twice = once.select(trim_spaces(F.col("v")).alias("v"))
    assert once.collect() == twice.collect()


ATTRS = ["city", "phone", "latitude"]


@pytest.mark.parametrize("old, new, changed", [
    (("A", None, None), ("A", None, None), False),
    (("A", None, None), ("B", None, None), True),
    (("A", None, None), ("a", None, None), True),
    (("A", None, None), ("A ", None, None), True),
    (("A", None, None), ("A", "", None), False),
    (("A", None, None), ("A", None, "0"), False),
    (("A", None, None), ("A", None, "0.0"), True),
    (("A", None, "1.5"), ("A", None, "1.50"), True),
])
def test_change_predicate(spark, old, new, changed):
    df = spark.createDataFrame([(*old, *new)], "city string, phone string, latitude string, "
                               "n_city string, n_phone string, n_latitude string")
    got = df.select(differs(lambda a: F.col(a), lambda a: F.col("n_" + a), ATTRS).alias("d")).first()["d"]
    keys = df.select((change_key(ATTRS) != change_key(ATTRS, prefix="n_")).alias("d")).first()["d"]
    assert got == changed and keys == changed


def test_text_keys(spark):
    df = spark.createDataFrame([("  The  Brew\tHouse ", "HTTPS://WWW.Example.com/a/b", "+1 (555) 010-99")],
                               "n string, u string, p string")
    row = df.select(name_key(F.col("n")).alias("k"), website_host(F.col("u")).alias("h"),
                    digit_count(F.col("p")).alias("d")).first()
    assert (row["k"], row["h"], row["d"]) == ("the brew house", "example.com", 9)


def test_haversine_matches_formula(spark):
    pts = [(52.52, 13.405, 48.8566, 2.3522), (0.0, 0.0, 0.0, 0.0009), (89.9, 10.0, 89.9, -170.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    for (la1, lo1, la2, lo2), g in zip(pts, got):
        p1, p2 = math.radians(la1), math.radians(la2)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
        assert g == pytest.approx(2 * 6371008.8 * math.asin(math.sqrt(h)), rel=1e-9, abs=1e-6)
