"""Lenient number parsing and rounding rules for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    lit,
    log2,
    replace,
    try_divide,
    when,
    xxhash64,
)

# Allow up to 308 digits before the decimal point so that the value is always a finite double.
DECIMAL_PATTERN = r"\A-?0*[0-9]{1,308}(?:\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
# Base-2 exponent of the smallest positive double.
SMALLEST_EXPONENT = -1074


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal with optional commas as a double. Return null for other input (``NaN``, ``12.5m``)."""
    digits = replace(text, lit(","))
    return when(digits.rlike(DECIMAL_PATTERN), digits.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint. Return null for anything else, including ``4.0``."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide and round to ``decimals`` decimal places, rounding half away from zero.

    The numerator is scaled before dividing so that ties are ``x.5``, which a double represents exactly.
    """
    scale = float(10**decimals)
    return F.round(try_divide(numerator * scale, denominator)) / scale


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_ratio(part * 100, total, 1)


def billions(dollars: Column) -> Column:
    """Convert an amount to billions, rounded to two decimal places."""
    return rounded_ratio(dollars, lit(1e9), 2)


def truncate_to_significant_bits(value: Column, bits: int) -> Column:
    """Round ``value`` down to ``bits`` significant bits, regardless of its magnitude."""
    step = F.pow(
        lit(2.0),
        greatest(floor(log2(F.abs(value))) - (bits - 1), lit(SMALLEST_EXPONENT)),
    )
    return floor(value / step) * step


def hash_to_unit_interval(value: Column | str) -> Column:
    """Hash ``value`` to a pseudorandom number between 0 and 1 that is deterministic across task retries."""
    return xxhash64(value) / 2.0**64 + 0.5


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or 0 if it is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(values: Column | str) -> Column:
    """Sum ``values``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(values), lit(0))
