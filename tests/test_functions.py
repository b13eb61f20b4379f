"""Column functions on hand-made values, checked in both ANSI modes."""

from __future__ import annotations

import math

import pytest

from rxlens.functions import columns as C

INTS = [
    ("10", 10), (" 12.9 ", 12), ("12.", 12), (".5", 0), ("-.25", 0), ("-3.9", -3), ("+7", 7), ("007", 7),
    ("", None), ("n/a", None), ("1,204", None), ("1e2", None), ("99999999999", None), (None, None), ("=25", None),
]
DECIMALS = [
    ("12.50", 12.5), (" 3 ", 3.0), ("-0.5", -0.5), (".25", 0.25), ("NaN", "nan"), (" nan ", "nan"),
    ("$5", None), ("free", None), ("", None), ("1e5", None), (None, None),
]
EXPERIENCE = [("=20", 20), ("= 50.9", 50), ("==25", None), (" 35", 35), ("unknown", None), ("", None)]
NPIS = [
    # Made-up ten-digit numbers: one passing the check digit, one failing it.
    ("1234567893", None), ("1234567890", "check_digit"), (" 1234567893", "format"), ("123", "format"), (None, "missing"),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "no-ansi"])
def ansi(spark, request):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", previous)


def _apply(spark, fn, cases):
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_parse_int(spark, ansi):
    assert _apply(spark, C.parse_int, INTS) == [c[1] for c in INTS]


def test_parse_decimal(spark, ansi):
    got = _apply(spark, C.parse_decimal, DECIMALS)
    for value, (_, want) in zip(got, DECIMALS):
        if want == "nan":
            assert math.isnan(value)
        else:
            assert value == want


def test_parse_experience(spark, ansi):
    assert _apply(spark, C.parse_experience, EXPERIENCE) == [c[1] for c in EXPERIENCE]


def test_npi_problem(spark):
    assert _apply(spark, C.npi_problem, NPIS) == [c[1] for c in NPIS]


def test_token_count_and_full_name(spark):
    df = spark.createDataFrame([("a  b ", None, None), ("", "AL", "ASH"), (None, None, "BAY")], "z string, f string, l string")
    rows = df.select(C.token_count("z"), C.full_name("f", "l")).collect()
    assert [tuple(r) for r in rows] == [(4, ""), (1, "AL ASH"), (None, "BAY")]


def test_utc_date_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP '2019-01-02 03:00:00 UTC' AS t")
        assert str(df.select(C.utc_date("t")).first()[0]) == "2019-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_fingerprint_treats_nulls_by_position(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    fps = [r[0] for r in df.select(C.row_fingerprint(df.schema)).collect()]
    assert fps[0] == fps[2] and fps[0] != fps[1]


def test_missing_test_by_type(spark):
    df = spark.createDataFrame([(" NaN ", float("nan"), None), ("x", 1.0, 2)], "s string, d double, i int")
    rows = df.select(
        C.is_missing("s", df.schema["s"].dataType), C.is_missing("d", df.schema["d"].dataType), C.is_missing("i", df.schema["i"].dataType)
    ).collect()
    assert [tuple(r) for r in rows] == [(True, True, True), (False, False, False)]


def test_text_ending_in_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("12\n", "1234567893\n")], "n string, npi string")
    row = df.select(C.parse_int("n").alias("i"), C.parse_decimal("n").alias("d"), C.npi_problem("npi").alias("p")).first()
    assert tuple(row) == (None, None, "format")


def test_money_sum_takes_values_beyond_the_decimal(spark):
    df = spark.createDataFrame([(1e30,), (0.1,), (0.2,), (None,), (float("nan"),)], "c double")
    assert df.select(C.exact_money_sum("c")).first()[0] == 1e30
    assert df.where("c < 1").select(C.exact_money_sum("c")).first()[0] == 0.3
