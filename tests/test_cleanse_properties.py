"""The cleansing expressions agree with a plain statement of the rules on random text."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from possum.functions import cleanse

PIECES = st.sampled_from(["", " ", "0", "1", "7", "9", "12", "00501", "-", "+", ".", ",", "$",
                          "/", ":", "\\N", "NULL", "2024", "02", "30", "a", "é", "-1234",
                          "2024-02-29", "2023-02-29", "12/31/2024", " 10:20:30", " 24:00:00"])
TEXT = st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join))


def blank(v):
    return v is None or v.strip(" ") in ("", "\\N", "NULL")


def py_id(v):
    t = None if v is None else v.strip(" ")
    if t is None or not re.fullmatch(r"[0-9]+", t):
        return None
    n = int(t)
    return n if n < 2 ** 63 else None


def py_zip(v):
    if blank(v):
        return None
    t = v.strip(" ")
    p = (("0" * 5) + t)[-5:] if len(t) < 5 else t[:5]
    return int(p) if re.fullmatch(r"[0-9]{5}", p) else None


def py_price(v):
    if blank(v):
        return None
    t = v.replace("$", "").replace(",", "").replace(" ", "")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    try:
        d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < 10000 else None


def py_stock(v):
    t = None if v is None else v.strip(" ")
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -2 ** 31 <= n < 2 ** 31 else None


def py_birthdate(v):
    if blank(v) or v.strip(" ") in ("0000-00-00", "00/00/0000"):
        return None
    t = v.strip(" ")
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if m:
        month, day, year = map(int, m.groups())
    else:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", t)
        if not m:
            return None
        year, month, day = map(int, m.groups())
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


ORDER_SHAPES = [
    (r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", "ymdhms"),
    (r"([0-9]{4})-([0-9]{2})-([0-9]{2})", "ymd"),
    (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", "mdyhms"),
    (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "mdy"),
]


def py_order_date(v):
    if blank(v) or v.strip(" ") in ("0000-00-00", "00/00/0000"):
        return None
    for pattern, kind in ORDER_SHAPES:
        m = re.fullmatch(pattern, v)
        if not m:
            continue
        parts = list(map(int, m.groups()))
        year, month, day = (parts[0], parts[1], parts[2]) if kind.startswith("y") else (parts[2], parts[0], parts[1])
        hms = parts[3:] or [0, 0, 0]
        try:
            dt.time(*hms)
            return dt.date(year, month, day)
        except ValueError:
            return None
    return None


RULES = [(cleanse.clean_id, py_id), (cleanse.clean_order_date, py_order_date), (cleanse.clean_zip, py_zip), (cleanse.clean_price, py_price),
         (cleanse.clean_stock, py_stock), (cleanse.clean_birthdate, py_birthdate)]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXT, min_size=1, max_size=40))
def test_rules_match_plain_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(*[fn(F.col("v")).alias(f"c{i}") for i, (fn, _) in enumerate(RULES)]).collect()
    for value, row in zip(values, got):
        for i, (_, rule) in enumerate(RULES):
            assert row[i] == rule(value), (value, i)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=60))
def test_orderline_counts_units(spark, rows):
    from collections import Counter

    from possum.operators.normalize import load_orderline

    feed = spark.createDataFrame(rows, "OID string, PID string")
    got = {(r.order_id, r.product_id): r.quantity for r in load_orderline(feed).collect()}
    want = Counter((py_id(o), py_id(p)) for o, p in rows
                   if py_id(o) is not None and py_id(p) is not None)
    assert got == dict(want)
