"""Numeric parsing of dirty strings, and arithmetic that uses null as the only missing value."""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, exponent and surrounding spaces. Spark's cast would also accept
# "5d", "0x1p3" and "NaN", and a single NaN propagates to every sum that includes it.
NUMBER_PATTERN = r"^ *+[+-]?([0-9]++[.]?[0-9]*+|[.][0-9]++)([eE][+-]?[0-9]++)? *+\z"

# At or above this value, doubles cannot distinguish consecutive integers.
MAX_EXACT_INTEGER = float(2**53)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite double, or return null. Malformed input such as ``1 234`` is not cleaned up."""
    number = text.try_cast("double")
    is_number = text.rlike(NUMBER_PATTERN) & (F.abs(number) < math.inf)
    return F.when(
        _is_short_digit_string(text), text.try_cast("bigint").cast("double")
    ).when(is_number, number)


def parse_whole_number(text: Column) -> Column:
    """Parse ``text`` as a bigint using the rules of :func:`whole_number`: ``7``, ``07`` and ``7.0`` all return 7."""
    return F.when(_is_short_digit_string(text), text.try_cast("bigint")).when(
        text.rlike(NUMBER_PATTERN), whole_number(text.try_cast("double"))
    )


def _is_short_digit_string(text: Column) -> Column:
    """Check for 1 to 15 digits. This fast path covers nearly all values and is three times faster than a regex."""
    return F.octet_length(text).between(1, 15) & (
        F.ltrim(text, F.lit(string.digits)) == ""
    )


def whole_number(number: Column) -> Column:
    """Cast a double to bigint if it is an exact integer. Return null for fractions, NaN and out-of-range values."""
    return F.when(
        (F.abs(number) < MAX_EXACT_INTEGER) & (number == F.rint(number)),
        number.try_cast("bigint"),
    )


def number_text(number: Column) -> Column:
    """Format a double as its likely source string: 310.0 becomes ``310`` and NaN becomes null."""
    is_integer = (F.abs(number) < math.inf) & (number == F.rint(number))
    digits = F.format_string("%.0f", number + 0.0)
    return F.coalesce(
        whole_number(number).cast("string"),
        F.when(is_integer, digits).when(~F.isnan(number), number.cast("string")),
    )


def total(values: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator) * 100


def format_whole(number: Column) -> Column:
    """Format a number as an integer for reports: rounded half to even, with thousands separators and no ``-0``."""
    return F.format_number(F.rint(number) + 0.0, 0)
