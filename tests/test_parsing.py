"""Strict parsers: every accepted and rejected form."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tatflow.functions.parsing import day_first_date, decimal_text, integer_text

DATES = {
    "5-3-2025": dt.date(2025, 3, 5),
    " 05-03-2025": dt.date(2025, 3, 5),
    "05-03-2025 ": dt.date(2025, 3, 5),
    "29-02-2024": dt.date(2024, 2, 29),
    "29-02-2025": None,
    "31-02-2025": None,
    "31-04-2025": None,
    "00-00-0000": None,
    "01-01-0000": None,
    "05/03/2025": None,
    "2025-03-05": None,
    "005-03-2025": None,
    "5-3-20255": None,
    "TBD": None,
    "n/a": None,
    " ": None,
    "": None,
}


def test_dash_dates(spark):
    df = spark.createDataFrame([(k,) for k in DATES] + [(None,)], "t string")
    got = {r.t: r.d for r in df.select("t", day_first_date("t", "-").alias("d")).collect()}
    assert got.pop(None) is None
    assert got == DATES


def test_slash_dates(spark):
    df = spark.createDataFrame([("5/3/2025",), ("31/02/2025",), ("2025/03/05",), ("05-03-2025",)], "t string")
    got = {r.t: r.d for r in df.select("t", day_first_date("t", "/").alias("d")).collect()}
    assert got == {"5/3/2025": dt.date(2025, 3, 5), "31/02/2025": None, "2025/03/05": None, "05-03-2025": None}


@pytest.mark.parametrize(
    "text,int_value,small_value,big_value,dec_value",
    [
        ("007", 7, 7, 7, 7.0),
        (" 2", 2, 2, 2, 2.0),
        ("+5", 5, 5, 5, 5.0),
        ("-12", -12, -12, -12, -12.0),
        ("1.0", None, None, None, 1.0),
        ("1250.40", None, None, None, 1250.4),
        ("40000", 40000, None, 40000, 40000.0),
        ("X07", None, None, None, None),
        ("N/A", None, None, None, None),
        ("12345678901234567890", None, None, None, 12345678901234567890.0),
        ("", None, None, None, None),
    ],
)
def test_numbers(spark, text, int_value, small_value, big_value, dec_value):
    row = (
        spark.createDataFrame([(text,)], "t string")
        .select(
            integer_text("t", "int").alias("i"),
            integer_text("t", "smallint").alias("s"),
            integer_text("t", "bigint").alias("b"),
            decimal_text("t").alias("d"),
        )
        .first()
    )
    assert (row.i, row.s, row.b, row.d) == (int_value, small_value, big_value, dec_value)


def test_parsers_never_raise_on_odd_text(spark):
    odd = [" ", "--", "1-1-", "99-99-9999", "-1--1-2025", "1e5", "0x10", "٣-٣-٢٠٢٥"]
    df = spark.createDataFrame([(t,) for t in odd], "t string")
    rows = df.select(day_first_date("t"), integer_text("t"), decimal_text("t"), F.lit(1)).collect()
    assert len(rows) == len(odd)
