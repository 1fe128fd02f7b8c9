"""Readers and writers round-trip through fresh folders."""

from __future__ import annotations

import os
import tempfile


from tidewater.sources import read_county_codes, read_controls, write_estimates


def test_headerless_county_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "counties.csv")
    # made-up county lines as landed: short codes, extra spaces, no header
    with open(path, "w") as fh:
        fh.write("AA,1,7,Alpha  County,H1\nAA,01,007,Alpha  County,H1\nTT,60,1,Far Isle,\n")
    df = read_county_codes(spark, path, fmt="csv")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 5
    rows = df.collect()
    assert rows[0].state_fp == "1" and rows[0].county_fp == "7"


def test_estimates_written_with_na(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(folder, "wide")
    df = spark.createDataFrame([("010010001001", "01001", 1.5, None)],
                               "geoid string, fips string, p1940fin double, p1950fin double")
    write_estimates(df, out)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".csv"))
    assert text.splitlines()[0] == "geoid,fips,p1940fin,p1950fin"
    assert "010010001001,01001,1.5,NA" in text


def test_controls_csv_with_header(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "history.csv")
    cols = ["fips"] + [f"{k}{y}" for k in "hp" for y in range(1940, 2011, 10)]
    with open(path, "w") as fh:
        fh.write(",".join(cols) + "\n" + "01001," + ",".join(["1"] * 15) + ",\n")
    df = read_controls(spark, path, fmt="csv")
    r = df.collect()[0]
    assert r.fips == "01001" and r.h1940 == 1 and r.p2010 is None
    assert dict(df.dtypes)["h1940"] == "bigint"
