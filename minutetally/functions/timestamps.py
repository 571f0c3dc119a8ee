"""Event timestamp parsing (ISO or compatibility mode) and formatting."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutetally.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    parse_utc_timestamp,
    format_utc_timestamp,
)

# Formats accepted by each parse mode.
_ISO_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_ISO_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_COMPAT_DATETIME_PATTERN = (
    r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,9}(?!\d)"
)


class ParseMode(StrEnum):
    """How timestamp strings are parsed.

    ``ISO`` is the correct interpretation. ``COMPAT`` matches lenient date parsers, which treat the
    fraction as a number of milliseconds, so ``12:54:43.064528`` becomes ``12:55:47.528``. Use it to
    keep adding to a table that was written that way.
    """

    ISO = "iso"
    COMPAT = "compat"


def parse_timestamp(text: Column, parse_mode: ParseMode = ParseMode.ISO) -> Column:
    """Parse a timestamp string in the given mode. Invalid input yields null, never an error."""
    return (
        _parse_iso_timestamp(text)
        if ParseMode(parse_mode) is ParseMode.ISO
        else _parse_compat_timestamp(text)
    )


def format_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as producers do: ``yyyy-MM-ddTHH:mm:ss.SSSSSS``, in UTC."""
    return format_utc_timestamp(ts, fraction_digits=6)


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse strictly: the regex validates the format, the cast the calendar and offset ranges."""
    return F.when(
        text.rlike(rf"{_ISO_DATETIME_PATTERN}\z"), parse_utc_timestamp(text)
    ).when(
        text.rlike(rf"{_ISO_DATETIME_PATTERN}{_ISO_ZONE_PATTERN}\z"),
        text.try_cast("timestamp"),
    )


def _parse_compat_timestamp(text: Column) -> Column:
    """Parse leniently, letting fields roll over. Trailing text, even a time zone, is ignored."""
    fields = F.split(F.regexp_extract(text, _COMPAT_DATETIME_PATTERN, 0), "[-T:.]")
    year, month, day, hour, minute, second, millis = (
        F.get(fields, index).try_cast("bigint") for index in range(7)
    )
    first_of_month = F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1)
    days = F.unix_date(first_of_month) + day - 1
    return F.timestamp_micros(
        days * DAY
        + hour * HOUR
        + minute * MINUTE
        + second * SECOND
        + millis * MILLISECOND
    )
