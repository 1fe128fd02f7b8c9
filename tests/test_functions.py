"""Column helpers, reshaping and county cleaning on rows built in the test."""

from __future__ import annotations

import pytest

from tidewater.functions import collapse_spaces, is_zone_key, safe_div, strict_sum, zero_pad
from tidewater.operators.reshape import to_long, to_wide
from tidewater.plans.counties import load_county_codes, load_county_controls
from tidewater.schemas import COUNTY_CODES, COUNTY_HISTORY


def test_zero_pad_and_collapse(spark):
    df = spark.createDataFrame([("7", "a  b\tc"), ("1234", "x \t y")], "code string, name string")
    rows = df.select(zero_pad("code", 3).alias("c"), collapse_spaces("name").alias("n")).collect()
    assert [(r.c, r.n) for r in rows] == [("007", "a b\tc"), ("1234", "x y")]


def test_safe_div_and_keys(spark):
    df = spark.createDataFrame([(1, 0, "123456789012"), (3, 2, "12345678901x"), (None, 2, None)],
                               "a int, b int, g string")
    rows = df.select(safe_div("a", "b").alias("q"), is_zone_key("g").alias("k")).collect()
    assert [(r.q, r.k) for r in rows] == [(None, True), (1.5, False), (None, False)]


def test_strict_sum(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 2), ("b", 3)], "k string, v int")
    got = {r.k: r.s for r in df.groupBy("k").agg(strict_sum("v").alias("s")).collect()}
    assert got == {"a": None, "b": 5}


def test_to_wide_raises_on_duplicate_cell(spark):
    df = spark.createDataFrame([("z", "x", 1), ("z", "x", 2)], "k string, n string, v int")
    with pytest.raises(Exception):
        to_wide(df, ["k"], "n", "v", ["x", "y"]).collect()
    ok = spark.createDataFrame([("z", "x", 1)], "k string, n string, v int")
    r = to_wide(ok, ["k"], "n", "v", ["x", "y"]).collect()[0]
    assert (r.x, r.y) == (1, None)
    back = to_long(to_wide(ok, ["k"], "n", "v", ["x", "y"]), ["k"], ["x", "y"], "n", "v").collect()
    assert sorted((r.n, r.v) for r in back) == [("x", 1), ("y", None)]


def test_county_cleaning(spark):
    # made-up county rows: short codes, spaced names, a repeat and a territory
    rows = [("AA", "1", "7", "Alpha  \t County ", "H1"), ("AA", "1", "7", "Alpha  \t County ", "H1"),
            ("AB", "01", "007", "Alpha County", None), ("TT", "60", "10", "Far Isle", None)]
    df = load_county_codes(spark.createDataFrame(rows, COUNTY_CODES)).collect()
    assert len(df) == 1
    r = df[0]
    assert (r.fips, r.state_fp, r.county_fp, r.county_name, r.state) == (
        "01007", "01", "007", "Alpha County", "AB")


def test_controls_conflicts_and_fill(spark):
    row = ("01001", *([1] * 8), *([2] * 8))
    other = ("01001", *([1] * 8), *([3] * 8))
    gap = ("01003", None, *([1] * 7), *([2] * 8))
    df = spark.createDataFrame([row, other, gap, gap], COUNTY_HISTORY)
    got = load_county_controls(df).collect()
    assert {r.fips for r in got} == {"01003"}
    assert len(got) == 8
    assert [r.housing for r in got if r.year == 1940] == [0]


def test_select_range_and_order_categories(spark):
    from tidewater.operators.reshape import order_categories, select_range
    df = spark.createDataFrame([("g", 1, 2, 3, 4)], "geoid string, a int, b int, c int, d int")
    assert select_range(df, ["geoid"], "b", "c", {"c": "cc"}).columns == ["geoid", "b", "cc"]
    cats = spark.createDataFrame([("Direct",), ("Inundated",), ("Other",)], "class string")
    got = {r["class"]: r.rank for r in
           order_categories(cats, "class", ["Indirect", "Direct", "Inundated"]).collect()}
    assert got == {"Direct": 2, "Inundated": 3, "Other": None}
