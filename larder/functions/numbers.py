"""Numeric parsing for dirty strings, and arithmetic on values that may be missing."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, when

# Spark's cast alone would also accept NaN, Infinity, 3d and 0x1p3.
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)

# Computed values are compared at this many decimal places so that floating-point error does not affect the result.
COMPARISON_DECIMALS = 6


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal number with optional sign and exponent. Return null on invalid input or overflow."""
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def parse_count(text: Column) -> Column:
    """Parse a number and round it to an integer, half away from zero. Return null on 32-bit overflow."""
    return F.round(parse_number(text)).try_cast("int")


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values. Uses a range check to allow Parquet predicate pushdown."""
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null, since they represent unknown values."""
    return when(is_finite(number), number)


def is_positive(number: Column) -> Column:
    """Return true for finite numbers greater than zero."""
    return (number > 0) & (number < math.inf)


def round_for_comparison(number: Column) -> Column:
    """Round to the precision used to compare computed values."""
    return F.round(number, COMPARISON_DECIMALS)


def scale_to_portion(per_100g: Column, grams: Column) -> Column:
    """Scale an amount per 100 g to a portion."""
    return per_100g * grams / 100


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, columns)
