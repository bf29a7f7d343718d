"""Integer and date decoding on edge values."""

from __future__ import annotations

import datetime as dt

from borderstar.functions import (
    double_to_int,
    parse_mmddyyyy,
    parse_yyyymmdd,
    sas_date,
    sas_date_rounded,
    text_to_int,
)


def test_text_to_int(spark):
    values = ["07152016", " 12 ", "D/S", "", "12.7", "00267", "LAND", "-5", "+7", "99999999999", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(text_to_int("s")).collect()]
    assert got == [7152016, 12, None, None, None, 267, None, -5, 7, None, None]


def test_double_to_int(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (float("nan"),), (5e10,), (None,)], "x double")
    assert [r[0] for r in df.select(double_to_int("x")).collect()] == [2, -2, None, None, None]


def test_sas_dates(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (3653.0,), (20513.0,), (None,), (2.5,), (float("nan"),)], "x double")
    trunc = [r[0] for r in df.select(sas_date("x")).collect()]
    rounded = [r[0] for r in df.select(sas_date_rounded("x")).collect()]
    d = dt.date
    assert trunc == [d(1960, 1, 1), d(1959, 12, 31), d(1970, 1, 1), d(2016, 2, 29), None, d(1960, 1, 3), None]
    assert rounded == [d(1960, 1, 1), d(1959, 12, 31), d(1970, 1, 1), d(2016, 2, 29), None, d(1960, 1, 4), None]


def test_character_dates(spark):
    values = ["07152016", "02302016", "071520161", "D/S", "", "0", "0615", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_mmddyyyy("s")).collect()]
    assert got == [dt.date(2016, 7, 15)] + [None] * 7
    df = spark.createDataFrame([("20160229",), ("20160230",), ("2016021",), (None,)], "s string")
    assert [r[0] for r in df.select(parse_yyyymmdd("s")).collect()] == [dt.date(2016, 2, 29), None, None, None]
