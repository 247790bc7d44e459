"""Cleansing rules on small hand-made feed values, including the odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from possum.functions import cleanse


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_blank_and_text(spark):
    values = [None, "", "   ", "\\N", "NULL", " \\N ", "null", "  Ada ", "São"]
    assert _apply(spark, cleanse.clean_text, values) == [
        None, None, None, None, None, None, "null", "Ada", "São"]


def test_ids(spark):
    values = ["12", " 12 ", "0012", "-3", "1.0", "", None, "99999999999999999999", "１２"]
    assert _apply(spark, cleanse.clean_id, values) == [12, 12, 12, None, None, None, None, None, None]


def test_zips(spark):
    values = ["73301", "560", "00560-1234", " 501 ", "N/A", "", "   ", None, "\\N", "-123"]
    assert _apply(spark, cleanse.clean_zip, values) == [
        73301, 560, 560, 501, None, None, None, None, None, None]


def test_birthdates(spark):
    values = ["3/7/1990", "09/17/1956", " 1985-11-02 ", "1990-3-7", "2/30/2020", "12/4/68",
              "0000-00-00", "00/00/0000", "1990-03-07 00:00:00", "unknown", None, "", "0000-05-05",
              "5/5/0000"]
    assert _apply(spark, cleanse.clean_birthdate, values) == [
        dt.date(1990, 3, 7), dt.date(1956, 9, 17), dt.date(1985, 11, 2), dt.date(1990, 3, 7),
        None, None, None, None, None, None, None, None, None, None]


def test_order_dates(spark):
    values = ["2024-01-05 09:30:00", "2024-01-05", "1/6/2024", "1/7/2024 08:00:00",
              "12/31/2024", " 2024-01-05", "2024-01-05T09:30:00", "2024/01/05",
              "2024-01-05 09:30", "Cancelled", "CANCELLED", "0000-00-00", "2024-02-30",
              "2024-1-5", "2024-01-05 24:00:00", None, "0000-01-05", "1/5/0000 10:00:00"]
    assert _apply(spark, cleanse.clean_order_date, values) == [
        dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 1, 7),
        dt.date(2024, 12, 31)] + [None] * 13


@pytest.mark.parametrize(
    "text,expected",
    [("$4,500.00", Decimal("4500.00")), ("$ 19.99", Decimal("19.99")), ("250", Decimal("250.00")),
     ("12.345", Decimal("12.35")), ("-5", Decimal("-5.00")), ("$10,000.00", None),
     ("9999.99", Decimal("9999.99")), ("n/a", None), ("\\N", None), (None, None), ("1e3", None)],
)
def test_prices(spark, text, expected):
    assert _apply(spark, cleanse.clean_price, [text]) == [expected]


def test_stock(spark):
    values = ["5", " 166 ", "-2", "+3", "", "NULL", None, "1.5", "x"]
    assert _apply(spark, cleanse.clean_stock, values) == [5, 166, -2, 3, None, None, None, None, None]


def test_line_breaks_are_no_numbers(spark):
    """Made-up values that end in a line break."""
    from pyspark.sql import functions as F
    from possum.functions import cleanse
    row = spark.createDataFrame([("12\n",)], "v string").select(
        cleanse.clean_id(F.col("v")), cleanse.clean_price(F.col("v")), cleanse.clean_stock(F.col("v"))).first()
    assert tuple(row) == (None, None, None)


def test_prices_out_of_range(spark):
    texts = ["9,999.99", "$10000", "1" * 31, "-" + "9" * 40, "0000012.5", "-0.00", "-.5", "n/a", "00010000", "", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, price string")
    found = {r.k for r in rows.filter(cleanse.price_out_of_range("price")).collect()}
    assert found == {1, 2, 3, 6, 8}
