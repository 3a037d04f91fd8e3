"""Number text rules used by the exports."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.numbers import plain_number_text, safe_div
from ledgerlens.functions.text import clean_ticker, split_ticker_list

VALUES = [0.0, -0.0, 1.0, 0.1, 0.30000000000000004, 123.456, 1e7, 1.5e10, 16235000.0, 2.5e-5,
          1e-3, 9.99e-4, 123456789012.5, 1e21, -4.2e16, 2.0 ** 60, 12.625]


def reference_plain(x: float) -> str:
    text = format(Decimal(repr(x)), "f")
    return text if "." in text else text + ".0"


def test_plain_number_text(spark):
    df = spark.createDataFrame([(v,) for v in VALUES] + [(None,), (float("nan"),)], "x double")
    got = [(r.x, r.t) for r in df.select("x", plain_number_text(F.col("x")).alias("t")).collect()]
    for x, t in got:
        if x is None or x != x:
            assert t is None
        else:
            assert t == reference_plain(x), x
            assert float(t) == x


def test_safe_div(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (-3.0, 2.0), (None, 2.0)], "a double, b double")
    assert [r.q for r in df.select(safe_div(F.col("a"), F.col("b")).alias("q")).collect()] == [None, None, -1.5, None]


def test_ticker_cleaning(spark):
    df = spark.createDataFrame([(" ab\t,, cd ,x y,  ",)], "peers string")
    row = df.select(split_ticker_list(F.col("peers")).alias("p"), clean_ticker(F.lit("\tq ")).alias("c")).first()
    assert list(row.p) == ["AB", "CD", "X Y"]
    assert row.c == "Q"
