"""Column rules on hand-picked edge cases."""

import re

import pytest
from pyspark.sql import functions as F

from tidemark.contracts import SENTINEL, STATISTICS, VISITOR
from tidemark.functions import coerce_date, counter_ok, counter_or_zero, is_valid_address, normalize_date, parse_counter
from tidemark.operators.validate import prepare_statistics, prepare_visitors

# Made-up addresses, dates and counters for the tests.
ADDRESSES = [
    ("a@b.co", True), ("a b@c d.e f", True), ("a@b.c@d", True), ("a@..c", True),
    ("a@@b.co", False), ("@a@b.co", False), ("a@b@c.de", False), ("a@b", False),
    ("a@.co", False), ("a@b.", False), ("missing", False), ("", False), (None, False),
    ("x\n@y.z", True), ("  pad@example.com  ", True), ("UPPER@EXAMPLE.NET", True),
]

DATES = [
    ("08/02/2013 18:30", "08/02/2013 18:30"), ("8/2/2013 8:5", "08/02/2013 08:05"),
    ("08/02/2013   18:30", "08/02/2013 18:30"), (" 8/02/2013 18:30", "08/02/2013 18:30"),
    ("29/02/2024 10:00", "29/02/2024 10:00"), ("10/03/2024 02:30", "10/03/2024 02:30"),
    (" 08/02/2013 18:30", SENTINEL), ("08/02/2013 18:30 ", SENTINEL),
    ("08/02/2013 18:30\n", SENTINEL), ("08/02/2013 18:30:00", SENTINEL),
    ("31/02/2013 10:00", SENTINEL), ("29/02/1500 10:00", SENTINEL),
    ("08/02/13 18:30", SENTINEL), ("08/02/2013 24:00", SENTINEL),
    ("08/02/2013 18:60", SENTINEL), ("008/02/2013 18:30", SENTINEL),
    ("01/01/0000 00:00", SENTINEL), ("01/01/1000 00:00", SENTINEL),
    ("2013-02-08 18:30", SENTINEL), ("-", SENTINEL), ("", SENTINEL), (None, SENTINEL),
    ("29/02/2000 23:59", "29/02/2000 23:59"), ("29/02/1900 00:00", SENTINEL),
]

VISITOR_COUNTERS = [
    ("7", 7), (" 7 ", 7), ("-3", -3), ("1.5", 0), ("7.0", 0), ("1e3", 0), ("abc", 0),
    ("9223372036854775808", 0), ("9223372036854775807", 9223372036854775807), ("", 0), (None, 0), ("+4", 4),
]


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_address_validity(spark):
    df = _one_col(spark, [a for a, _ in ADDRESSES]).select("v", is_valid_address("v").alias("ok"))
    got = {r["v"]: r["ok"] for r in df.collect()}
    assert got == dict(ADDRESSES)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_normalize_dates_any_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = _one_col(spark, [d for d, _ in DATES]).select("v", normalize_date("v").alias("n"))
        got = {r["v"]: r["n"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dict(DATES)


def test_normalize_is_idempotent(spark):
    df = _one_col(spark, [d for d, _ in DATES]).select(normalize_date("v").alias("n"))
    rows = df.select("n", normalize_date("n").alias("nn")).collect()
    assert all(r["n"] == r["nn"] for r in rows)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_coerce_dates(spark, zone):
    import datetime as dt

    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        vals = ["10/03/2024 02:30", "8/2/2013 8:5", "01/01/1000 00:00", "31/02/2013 10:00", None]
        got = {r["v"]: r["t"] for r in _one_col(spark, vals).select("v", coerce_date("v").alias("t")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got["10/03/2024 02:30"] == dt.datetime(2024, 3, 10, 2, 30)
    assert got["8/2/2013 8:5"] == dt.datetime(2013, 2, 8, 8, 5)
    assert got["01/01/1000 00:00"] is None and got["31/02/2013 10:00"] is None and got[None] is None


def test_visitor_counters(spark):
    df = _one_col(spark, [c for c, _ in VISITOR_COUNTERS]).select("v", counter_or_zero("v").alias("n"))
    assert {r["v"]: r["n"] for r in df.collect()} == dict(VISITOR_COUNTERS)


def test_statistics_counters(spark):
    cases = {"7": (7, True), " ": (None, True), "": (None, True), None: (None, True), "n/a": (None, False),
             "1.0": (None, False), "1e3": (None, False), "9223372036854775808": (None, False), "-2": (-2, True)}
    df = _one_col(spark, list(cases)).select("v", parse_counter("v").alias("n"), counter_ok("v").alias("ok"))
    assert {r["v"]: (r["n"], r["ok"]) for r in df.collect()} == cases


@pytest.mark.parametrize("contract, prepare", [(VISITOR, prepare_visitors), (STATISTICS, prepare_statistics)])
def test_validation_is_short_enough_to_be_compiled(spark, capsys, contract, prepare):
    """Java interprets methods of more than 8,000 bytes, which takes several times as long."""
    row = tuple("x" for _ in contract.columns)
    prepare(spark.createDataFrame([row], contract.feed_schema)).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 7500  # an ingest adds the code of its joins
