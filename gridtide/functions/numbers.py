"""Numeric parsing for dirty input data."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

# Spark's cast alone would also accept '12d', 'NaN' and hexadecimal floats.
DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"

BANDS_PER_E_FOLD = 4096


def finite_or_null(value: Column) -> Column:
    """Cast a value to double, replacing NaN and infinite values with null.

    Spark sorts NaN above every number and ``coalesce`` keeps it, so a missing reading would
    otherwise be treated as a very high one.
    """
    number = value.cast("double")
    return F.when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal (optional sign, exponent and surrounding spaces); null if invalid."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def to_number(value: Column, data_type: DataType) -> Column:
    """Convert a value of any type to double, or null if it is not a finite number."""
    if isinstance(data_type, NumericType):
        return finite_or_null(value)
    return parse_number(value.cast("string"))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def magnitude_band(value: Column) -> Column:
    """Return a non-decreasing, log-scale bucket index. Each bucket is about 0.025% wide."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BANDS_PER_E_FOLD)
