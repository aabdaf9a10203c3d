"""Numeric expressions for amounts, file sizes and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartorio.functions.text import matches, strip
from cartorio.model.layouts import AMOUNT

# Size suffixes used in directory listings, in increasing powers of 1024.
_SIZE_UNITS = "KMG"

# Listed sizes are rounded, so the size on disk may differ by up to this percentage.
SIZE_TOLERANCE_PERCENT = 5


def amount(text: Column) -> Column:
    """Parse an amount with a decimal comma or point to two decimal places. Thousands separators are not supported."""
    is_number = matches(text, r"[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)")
    return F.when(is_number, F.replace(text, F.lit(","), F.lit(".")).try_cast(AMOUNT))


def whole_number(text: Column) -> Column:
    """Parse an optionally signed integer, ignoring surrounding whitespace."""
    text = strip(text)
    return F.when(matches(text, "[+-]?[0-9]++"), text.try_cast("bigint"))


def listed_size(text: Column) -> Column:
    """Parse a file size such as ``1024``, ``486M`` or ``1.5 g`` into an integer byte count."""
    text = F.upper(strip(text))
    number = F.regexp_extract(
        text,
        rf"\A([0-9]++\.?[0-9]*+|\.[0-9]++)\p{{IsWhite_Space}}*+[{_SIZE_UNITS}]?\z",
        1,
    )
    exponent = F.position(F.right(text, F.lit(1)), F.lit(_SIZE_UNITS))
    return F.try_multiply(
        number.try_cast("decimal(27,9)"), F.pow(1024, exponent).cast("int")
    ).try_cast("bigint")


def sizes_within_tolerance(actual: Column, expected: Column) -> Column:
    """Check whether both sizes are non-null and differ by no more than the tolerance."""
    actual = actual.cast("decimal(20,0)")
    expected = expected.cast("decimal(20,0)")
    is_within_tolerance = (
        F.abs(actual - expected) * 100
        <= F.greatest(expected, F.lit(1)) * SIZE_TOLERANCE_PERCENT
    )
    return F.coalesce(is_within_tolerance, F.lit(False))


def rate_per_second(quantity: Column, seconds: Column) -> Column:
    """Return the quantity per second, or 0 if either input is null or the duration is not positive."""
    return F.coalesce(F.when(seconds > 0, quantity / seconds), F.lit(0.0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
