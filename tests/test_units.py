"""Small units: grain names and the number rules."""

import pytest
from pyspark.sql import functions as F

from shoplens.functions.text import parse_integer, parse_number
from shoplens.functions.timefmt import resolve_grain, strict_timestamp


@pytest.mark.parametrize("grain,name", [(1, "day"), (2, "week"), (3, "month"), ("iso_week", "iso_week"), ("day", "day")])
def test_grains(grain, name):
    assert resolve_grain(grain) == name


@pytest.mark.parametrize("grain", [0, 4, True, "year", None, 2.0])
def test_unknown_grains_are_errors(grain):
    with pytest.raises(ValueError):
        resolve_grain(grain)


def test_number_rules(spark):
    texts = ["12", "+12", "-0", "1.5", "1.", ".5", "1e3", "NaN", "Infinity", " 1", "1,0", "", None,
             "99999999999999999999", "0x10", "١٢"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.i, r.n) for r in df.select("t", parse_integer("t").alias("i"), parse_number("t").alias("n")).collect()}
    assert got["12"] == (12, 12.0) and got["+12"] == (12, 12.0) and got["-0"] == (0, 0.0)
    assert got["1.5"] == (None, 1.5) and got["1."] == (None, 1.0) and got[".5"] == (None, 0.5)
    for bad in ("1e3", "NaN", "Infinity", " 1", "1,0", "", None, "0x10", "١٢"):
        assert got[bad] == (None, None), bad
    assert got["99999999999999999999"][0] is None


def test_strict_timestamp_rules(spark):
    texts = ["2016-01-05 10:00:00", "2016-02-29 23:59:59", "2015-02-29 10:00:00", "2016-01-05T10:00:00",
             "2016-1-5 10:00:00", "2016-01-05 10:00", "2016-01-05 24:00:00", " 2016-01-05 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ok = [r.t for r in df.where(strict_timestamp(F.col("t")).isNotNull()).collect()]
    assert ok == ["2016-01-05 10:00:00", "2016-02-29 23:59:59"]
