"""Numeric string parsing. Invalid input yields null instead of raising an error.

Spark re-evaluates an expression in every branch that references it, so each function matches its
regex once, in the outermost condition, and repeats only casts.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept '1d', '2f', '0x1p3' and 'NaN'.
DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
INFINITY_PATTERN = r"(?i)^[+-]?inf(?:inity)?\z"
# A value can overflow a bigint only if it contains an exponent, 'inf' or at least 19 digits.
LARGE_NUMBER_HINT_PATTERN = r"[eEiI]|\d{19}"

# Up to this magnitude, a double represents every multiple of 0.5 exactly.
EXACT_ROUNDING_LIMIT = 2.0**52
# Values this large overflow a bigint. They skip the decimal cast, which raises on extreme exponents.
BIGINT_OVERFLOW_BOUND = 1e19


def _is_finite(number: Column) -> Column:
    return F.abs(number) <= sys.float_info.max


def _round_decimal_text(decimal_text: Column) -> Column:
    number = decimal_text.try_cast("double")
    rounded_exact = F.bround(decimal_text.try_cast("decimal(38,18)")).try_cast("long")
    magnitude = F.abs(number)
    return F.when(magnitude <= EXACT_ROUNDING_LIMIT, F.floor(F.rint(number))).when(
        magnitude < BIGINT_OVERFLOW_BOUND, rounded_exact
    )


def real_number(text: Column) -> Column:
    """Parse a string as a double, accepting in-range decimal numbers, 'inf' and 'infinity'."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN), F.when(_is_finite(number), number)).when(
        text.rlike(INFINITY_PATTERN), number
    )


def whole_number(text: Column) -> Column:
    """Parse a decimal string as a bigint with half-even rounding. Return null on overflow."""
    return F.when(text.rlike(DECIMAL_PATTERN), _round_decimal_text(text))


def is_oversized(text: Column) -> Column:
    """Check whether the string represents infinity or a finite number that overflows a bigint."""
    overflows = _is_finite(text.try_cast("double")) & _round_decimal_text(text).isNull()
    return text.rlike(LARGE_NUMBER_HINT_PATTERN) & F.when(
        text.rlike(DECIMAL_PATTERN), overflows
    ).otherwise(text.rlike(INFINITY_PATTERN))
