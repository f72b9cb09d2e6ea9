"""Exact sums of products of doubles of any magnitude, using multi-precision arithmetic.

Each number is rounded to six decimals and split into nine-digit *limbs*, least significant first, each with the
number's sign. Limbs at the same position are added, and the product of limbs at positions i and j has position i + j.
Spark can therefore sum each position independently and in any order, deferring carries and rounding until the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat_ws,
    format_string,
    lit,
    map_from_entries,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    signum,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

DECIMALS = 6

_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"
_LIMB_DIGITS = 9
# Beyond this, another limb could overflow the 38-digit decimal. A double holds only 17 significant digits.
_RETAINED_DIGITS = 28


def split_into_limbs(number: Column) -> Column:
    """Split a finite number into an array of limbs. Null input returns null."""
    digits = replace(format_string(f"%.{DECIMALS}f", F.abs(number)), lit("."))
    chunks = regexp_extract_all(reverse(digits), lit(f".{{1,{_LIMB_DIGITS}}}"), 0)
    sign = signum(number).cast("bigint")
    return when(
        number.isNotNull(),
        transform(chunks, lambda chunk: sign * reverse(chunk).cast("bigint")),
    )


def rounded_sum(
    position: Column, limb_sum: Column, dropped_digits: int, decimals: int
) -> Column:
    """Aggregate one ``limb_sum`` per ``position`` into a double, or null if every ``limb_sum`` is null.

    The last ``dropped_digits`` digits of the combined integer are rounded off (half away from zero), and the result
    is interpreted as having ``decimals`` decimal places.
    """
    sums_by_position = map_from_entries(
        collect_list(when(limb_sum.isNotNull(), struct(position, limb_sum)))
    )

    def append_limb(acc: Column, next_position: Column) -> Column:
        at_max_precision = F.abs(acc.digits) >= lit("1" + "0" * _RETAINED_DIGITS).cast(
            _INTEGER_DECIMAL_TYPE
        )
        new_digits = acc.digits * 10**_LIMB_DIGITS + zeroifnull(
            try_element_at(sums_by_position, next_position)
        )
        return when(
            at_max_precision, _make_scaled_number(acc.digits, acc.zeros + _LIMB_DIGITS)
        ).otherwise(_make_scaled_number(new_digits, lit(0)))

    def to_double(total: Column) -> Column:
        digits = when(
            total.zeros == 0, F.round(total.digits, -dropped_digits)
        ).otherwise(total.digits)
        return concat_ws("E", digits, total.zeros - dropped_digits - decimals).cast(
            "double"
        )

    max_position = F.max(when(limb_sum.isNotNull(), position))
    return aggregate(
        sequence(max_position, lit(0)),
        _make_scaled_number(lit(0), lit(0)),
        append_limb,
        to_double,
    )


def _make_scaled_number(significand: Column, exponent: Column) -> Column:
    return struct(
        significand.cast(_INTEGER_DECIMAL_TYPE).alias("digits"), exponent.alias("zeros")
    )
