"""Parsers and title case against independent Python implementations."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force as bf
from tillhouse.functions import parse_date, parse_money, parse_quantity, parse_timestamp, title_case, trim_spaces

DATES = ["2023-01-10", " 2023-01-10 ", "06/01/2024", "09-Sep-2023", "09-SEP-2023", "9-Sep-2023", "2023-02-30",
         "2023", "20230214", "2023-02-14 junk", "invalid_date", "", None, "\t2023-01-10", "2024-02-29",
         "2023-02-29", "13/01/2024", "31-Abc-2023"]
TIMES = ["2024-01-05 08:00:00", "2024-01-05T08:00:00", "2024-01-05 08:00", "2024-01-05", "2024-01-05 08:00:00.123456",
         "2024-01-05 08:00:00.1234567", "never", "1/5/2024 8:00", "25:61:00", "2024-01-05 24:00:00",
         "2024-02-30 10:00:00", " 2024-01-05 08:00:00 ", "2024-01-05 08:00:00\t", None, "2024-01-05  08:00"]
MONEY = ["12.345", "-0.004", "4148.7682", "1,299.00", "$45.00", "N/A", "12.5.1", "123456789012.50", "99999999.995",
         "99999999.994", "+5", "0", "-12.5", " 7 ", "1e5", ".5", "5.", None, "abc", "0012.50"]
QTY = ["2.5", "0.4", "-2", "three", "1x", "2,5", "NULL ", "99999999999999999999", "9223372036854775807",
       "9223372036854775808", "-9223372036854775808", " 3 ", "0.5", "-0.5", None, ""]
NAMES = ["mo anzeve-shina", "o'rovanda", "kids_wear", "\tabc def", "ÉCOLE-été", "  ann LEE ", "home-decor",
         "x", "", "--a", "o'BRIEN-smith", "1st place", "a1b", "ß-straße"]


def _check(spark, values, spark_fn, py_fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: r["p"] for r in df.select("v", spark_fn(F.col("v")).alias("p")).collect()}
    for v in values:
        assert got[v] == py_fn(v), v


def test_dates(spark):
    _check(spark, DATES, parse_date, bf.p_date)


def test_timestamps(spark):
    _check(spark, TIMES, parse_timestamp, bf.p_ts)


def test_money(spark):
    _check(spark, MONEY, parse_money, bf.p_money)


def test_quantity(spark):
    _check(spark, QTY, parse_quantity, bf.p_qty)


def test_title_case(spark):
    _check(spark, NAMES, lambda c: title_case(trim_spaces(c)), lambda v: bf.title(bf.strip(v)))


def test_title_case_examples(spark):
    df = spark.createDataFrame([("mo anzeve-shina",), ("o'rovanda",), ("kids_wear",)], "v string")
    got = [r[0] for r in df.select(title_case("v")).collect()]
    assert got == ["Mo Anzeve-Shina", "O'rovanda", "Kids_Wear"]


number_texts = st.from_regex(r"\A[ ]?[+-]?[0-9]{0,12}(\.[0-9]{0,5})?[ ]?\Z")


@settings(max_examples=60, deadline=None)
@given(st.lists(number_texts, min_size=1, max_size=30))
def test_numbers_property(spark, values):
    _check(spark, values, parse_money, bf.p_money)
    _check(spark, values, parse_quantity, bf.p_qty)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="aZé' -_\t1.ß", max_size=12), min_size=1, max_size=20))
def test_title_case_property(spark, values):
    _check(spark, values, lambda c: title_case(trim_spaces(c)), lambda v: bf.title(bf.strip(v)))
