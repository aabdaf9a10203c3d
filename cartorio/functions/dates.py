"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartorio.functions.text import matches, strip

ISO_MONTH = "[0-9]{4}-[0-9]{2}"
ISO_DAY = f"{ISO_MONTH}-[0-9]{{2}}"
CLOCK_TIME = "[0-9]{2}:[0-9]{2}"

# HTTP dates use these day and month names regardless of locale.
_WEEKDAYS = "Mon Tue Wed Thu Fri Sat Sun".split()
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_HTTP_DATE = rf"(?:{'|'.join(_WEEKDAYS)}), \d\d (?:{'|'.join(_MONTHS)}) (?!0000)\d{{4}} {CLOCK_TIME}:\d\d GMT"


def _format_iso_date(digits: Column) -> Column:
    padded = F.lpad(digits, 8, "0")
    return F.concat_ws(
        "-", padded.substr(1, 4), padded.substr(5, 2), padded.substr(7, 2)
    )


def format_compact_date(text: Column) -> Column:
    """Reformat ``YYYYMMDD`` as a ``YYYY-MM-DD`` string without validating the date.

    Returns an empty string for null, ``0`` and anything other than 1-8 digits.
    """
    return F.when(
        matches(text, r"(?!0\z)[0-9]{1,8}"), _format_iso_date(text)
    ).otherwise("")


def compact_date(text: Column) -> Column:
    """Parse ``YYYYMMDD``, with optional leading zeros, as a date in year 1 or later."""
    return F.when(
        matches(text, r"(?!0*+[0-9]{0,4}\z)[0-9]{5,8}"),
        _format_iso_date(text).try_cast("date"),
    )


def iso_date(text: Column) -> Column:
    """Parse strict ``YYYY-MM-DD`` as a date in year 1 or later.

    A plain cast would also accept ``2023`` or ``2023-1-5``.
    """
    return F.when(matches(text, f"(?!0000){ISO_DAY}"), text.try_cast("date"))


def compact_or_iso_date(text: Column) -> Column:
    """Parse a date in either ``YYYYMMDD`` or ``YYYY-MM-DD`` format."""
    return F.coalesce(compact_date(text), iso_date(text))


def snapshot_date_of(label: Column) -> Column:
    """Parse a snapshot label as a date: ``YYYY-MM-DD``, or ``YYYY-MM`` for the first of the month."""
    return iso_date(
        F.when(F.length(label) == 7, F.concat(label, F.lit("-01"))).otherwise(label)
    )


def listing_time(text: Column) -> Column:
    """A time as file servers list it: ``Thu, 01 Jan 2026 00:00:00 GMT``, ``2026-04-15 10:30`` or with a ``T``."""
    text = strip(text)
    month = F.find_in_set(text.substr(9, 3), F.lit(",".join(_MONTHS))).cast("string")
    http_date_as_iso = F.concat(
        F.concat_ws("-", text.substr(13, 4), month, text.substr(6, 2)),
        text.substr(17, 9),
    )
    return (
        F.when(matches(text, _HTTP_DATE), http_date_as_iso)
        .when(matches(text, f"(?!0000){ISO_DAY}[ T]{CLOCK_TIME}"), text)
        .try_cast("timestamp_ntz")
    )


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds, including fractions, between two ``timestamp_ntz`` values."""
    return (end - start).cast("decimal(20,6)")


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
