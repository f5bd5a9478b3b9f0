import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import columns as C


def one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_timestamp_text_shapes(spark):
    values = [
        "2020-01-02",
        "2020-01-02T03:04:05.123Z",
        "2020-01-02 03:04:05",
        "2020-01-02T03:04:05.1234567Z",
        "",
        "0000-00-00",
        "31/12/2019",
        "2020-02-30",
        "2020",
        "2020-1-1",
        "2020-01-02Z",
        " 2020-01-02",
        None,
    ]
    got = one(spark, C.parse_timestamp_text(F.col("s")), values)
    assert got[:4] == [
        dt.datetime(2020, 1, 2),
        dt.datetime(2020, 1, 2, 3, 4, 5, 123000),
        dt.datetime(2020, 1, 2, 3, 4, 5),
        dt.datetime(2020, 1, 2, 3, 4, 5, 123456),
    ]
    assert got[4:] == [None] * 9
    ok = one(spark, C.timestamp_text_ok(F.col("s")), values)
    assert ok == [True] * 4 + [False] * 8 + [True]


def test_to_decimal_and_ok(spark):
    values = ["12.34", "NaN", "Infinity", "abc", "1.0000000005", "1E40", None, "-0.5"]
    got = one(spark, C.to_decimal(F.col("s")), values)
    assert got == [
        Decimal("12.340000000"),
        None,
        None,
        None,
        Decimal("1.000000001"),
        None,
        None,
        Decimal("-0.500000000"),
    ]
    ok = one(spark, C.decimal_text_ok(F.col("s")), values)
    assert ok == [True, False, False, False, True, False, True, True]


def test_currency_code(spark):
    got = one(spark, C.normalize_currency_code(F.col("s")), ["COP", "USDv ", "", None])
    assert got == ["cop", "usdv ", None, None]


def test_code_to_string(spark):
    got = one(spark, C.code_to_string(F.col("s")), [0, 42, None], "s int")
    assert got == [None, "42", None]


def test_retention_ratio_half_up(spark):
    df = spark.createDataFrame([(41 + 5120, 5120, 5120), (3, 1, 3), (5, 5, 0)], "t long, n long, p long")
    got = [r[0] for r in df.select(C.retention_ratio("t", "n", "p")).collect()]
    assert got == [Decimal("0.008007813"), Decimal("0.666666667"), None]


def test_format_iso(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 2, 3, 4, 5),), (dt.datetime(2020, 1, 2, 3, 4, 5, 120000),), (None,)],
        "t timestamp_ntz",
    )
    got = [r[0] for r in df.select(C.format_iso_timestamp("t")).collect()]
    assert got == ["2020-01-02T03:04:05", "2020-01-02T03:04:05.120000", None]


@pytest.mark.parametrize("text,expected", [("yes", True), ("off", False), ("T", True), ("maybe", None)])
def test_coerce_boolean(spark, text, expected):
    assert one(spark, C.coerce_boolean(F.col("s")), [text]) == [expected]
