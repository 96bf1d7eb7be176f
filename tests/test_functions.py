"""Lenient parsers, calendar attributes and name cleaning, in both ANSI modes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    apply_cast_spec,
    day_name,
    month_name,
    parse_date,
    parse_date_time,
    parse_integer,
    parse_money,
    start_of_month,
    start_of_quarter,
    start_of_week,
    year_number,
)

INTEGER_CASES = [
    ("12", 12), (" 12 ", 12), ("12.7", 12), ("12.", 12), ("-12.7", -12), ("+3", 3),
    ("2147483647.9", 2147483647), (".5", None), (".", None), ("-.5", None), ("\t12", None), ("12\n", None),
    ("1e3", None), ("SO1", None), ("", None), ("2147483648", None), ("$90,000", None),
    ("1_000", None), ("0x10", None), ("+", None), (" ", None), (None, None), ("1 2", None),
]

MONEY_CASES = [
    ("1.005", Decimal("1.01")), ("-1.005", Decimal("-1.01")), ("13.0863", Decimal("13.09")),
    (" 4.2 ", Decimal("4.20")), ("5", Decimal("5.00")), ("99999999.994", Decimal("99999999.99")),
    ("99999999.995", None), ("x", None), ("$1,234.50", None), ("1e2", Decimal("100.00")), (" -1.55E-1 ", Decimal("-0.16")), ("12e7", None), ("1e", None), ("e2", None), ("1 e2", None),
    ("", None), (None, None),
]

DATE_CASES = [
    ("2020-02-29", dt.date(2020, 2, 29)), ("2021-02-29", None), ("2020-1-5", None),
    ("2020-01-05 00:00:00.0000000", None), ("1/5/2020", None), (" 2020-01-05", None), ("", None),
    ("unknown", None), (None, None), ("2020-01-01\n", None),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", previous)


def _parsed(spark, cases, parser):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = dict(df.select("i", parser(F.col("v")).alias("p")).collect())
    return [(v, got[i], want) for i, (v, want) in enumerate(cases)]


def test_parse_integer(spark, ansi):
    for raw, got, want in _parsed(spark, INTEGER_CASES, parse_integer):
        assert got == want, raw


def test_parse_bigint_range(spark, ansi):
    df = spark.createDataFrame([("2147483648",), ("9223372036854775808",)], "v string")
    assert [r[0] for r in df.select(parse_integer(F.col("v"), "bigint")).collect()] == [2147483648, None]


def test_parse_money(spark, ansi):
    for raw, got, want in _parsed(spark, MONEY_CASES, parse_money):
        assert got == want, raw


def test_parse_date(spark, ansi):
    for raw, got, want in _parsed(spark, DATE_CASES, parse_date):
        assert got == want, raw


def test_calendar_attributes(spark):
    cases = {
        dt.date(2020, 1, 1): ("Wednesday", "January", dt.date(2019, 12, 30), dt.date(2020, 1, 1), dt.date(2020, 1, 1), 2020),
        dt.date(2020, 2, 29): ("Saturday", "February", dt.date(2020, 2, 24), dt.date(2020, 2, 1), dt.date(2020, 1, 1), 2020),
        dt.date(2021, 1, 3): ("Sunday", "January", dt.date(2020, 12, 28), dt.date(2021, 1, 1), dt.date(2021, 1, 1), 2021),
        dt.date(2022, 6, 30): ("Thursday", "June", dt.date(2022, 6, 27), dt.date(2022, 6, 1), dt.date(2022, 4, 1), 2022),
    }
    df = spark.createDataFrame([(d,) for d in cases], "d date")
    d = F.col("d")
    rows = df.select(d, day_name(d), month_name(d), start_of_week(d), start_of_month(d), start_of_quarter(d), year_number(d))
    for row in rows.collect():
        assert tuple(row[1:]) == cases[row[0]]


def test_parse_date_time_drops_the_time(spark, ansi):
    cases = [
        ("2020-01-05 00:00:00.0000000", dt.date(2020, 1, 5)), ("2020-01-05T13:45", dt.date(2020, 1, 5)),
        ("2020-01-05", dt.date(2020, 1, 5)), ("2021-02-29 00:00:00", None), ("1/5/2020", None), (None, None),
    ]
    for raw, got, want in _parsed(spark, cases, parse_date_time):
        assert got == want, raw


def test_cast_spec_day_kind_accepts_timestamps(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 5, 13, 45), "2020-01-06 00:00:00")], "ts timestamp, txt string")
    typed = apply_cast_spec(df, {"ts": "day", "txt": "day"}).first()
    assert (typed.ts, typed.txt) == (dt.date(2020, 1, 5), dt.date(2020, 1, 6))
