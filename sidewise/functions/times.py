"""Timestamp parsing and formatting. Results are in UTC regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
)

_ISO_DATETIME_PREFIX_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)\z"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with an offset or ``Z``. Returns null for anything else.

    A plain cast would also accept '2024', 'today' or a timestamp with no offset, and infer the missing parts.
    """
    with_seconds = concat(substring(text, 1, 16), lit(":00"), substring(text, 17, 6))
    return (
        when(
            text.rlike(
                _ISO_DATETIME_PREFIX_PATTERN + r":\d\d(\.\d+)?" + _UTC_OFFSET_PATTERN
            ),
            text,
        )
        .when(
            text.rlike(_ISO_DATETIME_PREFIX_PATTERN + _UTC_OFFSET_PATTERN), with_seconds
        )
        .try_cast("timestamp")
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(instant)
    return timestamp_seconds(seconds - pmod(seconds, lit(3600)))


def age_in_days(instant: Column, as_of: date) -> Column:
    """Return the number of UTC calendar days from a timestamp to ``as_of``; negative for later dates."""
    return datediff(lit(as_of), utc_date(instant)).cast("long")


def month_text(instant: Column) -> Column:
    """Format a timestamp as yyyy-MM, e.g. '2024-01'."""
    return substring(utc_date(instant).cast("string"), 1, 7)


def date_text(instant: Column) -> Column:
    """Format a timestamp as MM/dd/yyyy, e.g. '01/05/2024'."""
    return date_format(utc_date(instant), "MM/dd/yyyy")


def iso_text(instant: Column) -> Column:
    """Format a timestamp as ISO-8601 without fractional seconds or offset, e.g. '2024-01-05T15:04:00'."""
    time_of_day = concat_ws(":", *map(_zero_pad, _utc_time_parts(instant)))
    return concat(utc_date(instant).cast("string"), lit("T"), time_of_day)


def readable_text(instant: Column) -> Column:
    """Format a timestamp for display, e.g. '5 Jan 2024, 3:04 pm'."""
    hour, minute, _ = _utc_time_parts(instant)
    return concat(
        date_format(utc_date(instant), "d MMM yyyy, "),
        ((hour + 11) % 12 + 1).cast("string"),
        lit(":"),
        _zero_pad(minute),
        when(hour < 12, " am").otherwise(" pm"),
    )


def _utc_time_parts(instant: Column) -> tuple[Column, Column, Column]:
    seconds = pmod(unix_seconds(instant), lit(86_400))
    return floor(seconds / 3_600), floor(seconds / 60) % 60, seconds % 60


def _zero_pad(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
