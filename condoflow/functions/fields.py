"""Field conversion for delivery files: text in, typed values or null out.

The converters follow the table types strictly, with built-in expressions only
(they run inside whole-stage code generation):

* keys: an optional minus and digits that fit a signed 64-bit integer;
* dates: a valid ``yyyy-MM-dd`` calendar date;
* money: an optional minus, digits, optionally a point and digits, rounded
  half away from zero to cents, absolute value below 10^13.

A value that does not convert becomes null; ``invalid`` tells an empty field
(null) from one whose text failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from condoflow.model import MONEY

KEY_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Rounding to cents only needs the first three decimals: cut there, then round half up.
MONEY_PREFIX = r"^(-?[0-9]+(\.[0-9]{1,3})?)"
MONEY_LIMIT = 10**13


def blank_to_null(col: Column) -> Column:
    """An empty field is a missing value."""
    return F.when(col != F.lit(""), col)


def to_key(col: Column) -> Column:
    return F.when(col.rlike(KEY_PATTERN), col.try_cast("bigint"))


def to_date(col: Column) -> Column:
    return F.when(col.rlike(DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def to_money(col: Column) -> Column:
    cents = F.round(F.regexp_extract(col, MONEY_PREFIX, 1).try_cast("decimal(38,3)"), 2)
    return F.when(col.rlike(MONEY_PATTERN) & (F.abs(cents) < F.lit(MONEY_LIMIT)), cents.try_cast(MONEY))


def convert(col: Column, kind: str) -> Column:
    """Typed value of a non-empty text field, or null when it does not convert."""
    if kind == "key":
        return to_key(col)
    if kind == "date":
        return to_date(col)
    if kind == "money":
        return to_money(col)
    return col


def invalid(raw: Column, kind: str) -> Column:
    """True when the field has text that fails conversion."""
    return raw.isNotNull() & convert(raw, kind).isNull()


def fit_length(col: Column, limit: int) -> Column:
    """Cut trailing spaces beyond ``limit`` characters (text that fits once trimmed)."""
    return F.when(F.length(col) > limit, F.substring(col, 1, limit)).otherwise(col)
