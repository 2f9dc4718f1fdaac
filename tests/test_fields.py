from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from condoflow.functions import fields
from condoflow.sources import inbox


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1.005", Decimal("1.01")),
        ("-1.005", Decimal("-1.01")),
        ("1.004999", Decimal("1.00")),
        ("42", Decimal("42.00")),
        ("0.1", Decimal("0.10")),
        ("9999999999999.99", Decimal("9999999999999.99")),
        ("9999999999999.995", None),
        ("10000000000000", None),
        ("abc", None),
        ("1.234.567,89", None),
        ("1.", None),
        (".5", None),
        ("+5", None),
        (" 5", None),
    ],
)
def test_money(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(fields.to_money(F.col("s"))).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text,expected",
    [("12", 12), ("-3", -3), ("1.5", None), ("x12", None), ("9223372036854775807", 9223372036854775807),
     ("9223372036854775808", None), ("", None), (" 1", None)],
)
def test_key(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(fields.to_key(F.col("s"))).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text,ok", [("2024-02-29", True), ("2024-02-30", False), ("2024", False), ("05/02/2024", False),
                ("2023-13-01", False), ("2024-1-01", False)]
)
def test_date(spark, text, ok):
    got = spark.createDataFrame([(text,)], "s string").select(fields.to_date(F.col("s"))).first()[0]
    assert (got is not None) == ok


def test_fields_honour_quotes(spark):
    line = 'Residencial Sol,"Rua A, 10, Centro",x,"diz ""oi"""'
    got = spark.createDataFrame([(line,)], "l string").select(inbox.split_fields(F.col("l"))).first()[0]
    assert got == ["Residencial Sol", "Rua A, 10, Centro", "x", 'diz "oi"']


def test_lines_drop_cr_and_final_empty_line(spark):
    text = "a,b\r\n1,2\r\n\n3,4\n"
    got = spark.createDataFrame([(text,)], "c string").select(inbox.split_lines(F.col("c"))).first()[0]
    assert got == ["a,b", "1,2", "", "3,4"]


def test_fit_length_cuts_only_trailing_spaces(spark):
    df = spark.createDataFrame([("ab  ",), ("a",)], "s string")
    got = [r[0] for r in df.select(fields.fit_length(F.col("s"), 2)).collect()]
    assert got == ["ab", "a"]
