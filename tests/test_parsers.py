"""Value tables for the price and line-time parsers and the blank-text test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesdeck.functions import is_blank, parse_timestamp, price_number

PRICES = [
    ("฿20,456", Decimal("20456")),
    ("2345", Decimal("2345")),
    ("  12  ", Decimal("12")),
    (" 12 ", Decimal("12")),
    ("720.40", Decimal("720.4")),
    ("-5.5", Decimal("-5.5")),
    ("1e3", Decimal("1000")),
    (" ฿1,234\t", Decimal("1234")),
    (None, Decimal("0")),
    ("", Decimal("0")),
    ("฿", Decimal("0")),
    ("N/A", Decimal("0")),
    ("oops", Decimal("0")),
    ("$5", Decimal("0")),
    ("nan", Decimal("0")),
    ("inf", Decimal("0")),
    ("1_000", Decimal("0")),
    ("99999999999", Decimal("0")),
    ("9999999999", Decimal("9999999999")),
    ("0012", Decimal("12")),
    ("12\n", Decimal("12")),
    ("١٢", Decimal("0")),
]

TIMES = [
    ("2025-04-03 10:05:00", dt.datetime(2025, 4, 3, 10, 5)),
    ("03/04/2025 10:05  ", dt.datetime(2025, 4, 3, 10, 5)),
    ("03/04/2025 10:05:33", dt.datetime(2025, 4, 3, 10, 5)),
    ("03/04/2025", dt.datetime(2025, 3, 4)),
    ("3/4/2025 10:05", dt.datetime(2025, 3, 4, 10, 5)),
    ("13/04/2025", dt.datetime(2025, 4, 13)),
    ("2024-01-02T13:45:29", dt.datetime(2024, 1, 2, 13, 45, 29)),
    ("2024-01-02", dt.datetime(2024, 1, 2)),
    ("2024-01-02 13:45", dt.datetime(2024, 1, 2, 13, 45)),
    ("May 3 2025", dt.datetime(2025, 5, 3)),
    ("Dec 8 2024", dt.datetime(2024, 12, 8)),
    ("september 30 2025", dt.datetime(2025, 9, 30)),
    (None, None),
    ("", None),
    ("bad-date", None),
    ("31/02/2025 09:00", None),
    ("31/02/2025 09:15", None),
    ("04/13/2025 10:05", None),
    ("2025-02-30", None),
    ("Foo 3 2025", None),
]


@pytest.mark.parametrize("text,expected", PRICES)
def test_price_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    (got,) = df.select(price_number(F.col("t"))).first()
    assert got == expected


def test_prices_in_bulk(spark):
    df = spark.createDataFrame([(t,) for t, _ in PRICES], "t string")
    got = [r[0] for r in df.select(price_number(F.col("t"))).collect()]
    assert got == [e for _, e in PRICES]


def test_timestamps_in_bulk(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()]
    assert got == [e for _, e in TIMES]


def test_blank_text(spark):
    values = [None, "", " ", "\t", " 　", " SKU-A", "sku", "​"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(is_blank(F.col("t"))).collect()]
    # A zero-width space is not white space, so it is not blank.
    assert got == [True, True, True, True, True, False, False, False]
