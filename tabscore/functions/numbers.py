"""Numeric column expressions for missing-value handling and strict string parsing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, try_divide, when

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value.cast("double")) < math.inf, value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return when(~isnan(value), value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def wide(count: Column) -> Column:
    """Cast a count to decimal so that products of two row counts are exact."""
    return count.cast("decimal(18,0)")


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal, optionally space-padded, as a double; null if invalid.

    A plain cast would also accept ``1d``, ``0x1p3`` and ``Infinity``.
    """
    return when(
        text.rlike(rf"\A *{DECIMAL_PATTERN} *\z"),
        finite_or_null(text.try_cast("double")),
    )


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent; null if invalid."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer in any notation (``12``, ``12.0``, ``1.2e1``); null if invalid."""
    as_double = parse_number(text)
    as_decimal = text.try_cast("decimal(38,18)")
    return coalesce(
        parse_integer(text),
        when(as_double == 0, lit(0).cast("bigint")).when(
            F.abs(as_double) >= 1,
            when(as_decimal % 1 == 0, as_decimal.try_cast("bigint")),
        ),
    )
