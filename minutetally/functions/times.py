"""UTC time arithmetic.

Spark's calendar functions use the session time zone. These helpers use epoch microseconds instead,
so results are consistent across sessions and daylight saving transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations, in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def periods_since_epoch(ts: Column | str, duration: int) -> Column:
    """Return the epoch-based index of the minute, hour, day or other period containing ``ts``."""
    return floor_div(F.unix_micros(ts), duration)


def floor_time(ts: Column | str, duration: int) -> Column:
    """Round down to a whole UTC minute, hour, day or other duration."""
    return F.timestamp_micros(F.unix_micros(ts) - micros_into_period(ts, duration))


def micros_into_period(ts: Column | str, duration: int) -> Column:
    """Return the microseconds elapsed since the start of the period containing ``ts``."""
    return F.pmod(F.unix_micros(ts), F.lit(duration))


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return (micros_into_period(ts, DAY) / HOUR).cast("int")


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add microseconds to a timestamp. ``micros`` may be negative."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from ``start`` to ``end``, after rounding both down to the minute."""
    return periods_since_epoch(end, MINUTE) - periods_since_epoch(start, MINUTE)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(periods_since_epoch(ts, DAY).cast("int"))


def _format_time_field(
    ts: Column | str, unit: int, period: int, width: int = 2
) -> Column:
    value = F.call_function("div", micros_into_period(ts, period), F.lit(unit))
    return F.lpad(value.cast("string"), width, "0")


def format_utc_hour(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH``. ``date_format`` would use the session time zone."""
    return F.concat(
        utc_date(ts).cast("string"), F.lit("T"), _format_time_field(ts, HOUR, DAY)
    )


def format_utc_minute(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm``."""
    return F.concat(
        format_utc_hour(ts), F.lit(":"), _format_time_field(ts, MINUTE, HOUR)
    )


def format_utc_timestamp(ts: Column | str, fraction_digits: int) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.S``, truncated to ``fraction_digits`` places."""
    seconds = _format_time_field(ts, SECOND, MINUTE)
    fraction = _format_time_field(
        ts, SECOND // 10**fraction_digits, SECOND, fraction_digits
    )
    return F.concat(format_utc_minute(ts), F.lit(":"), seconds, F.lit("."), fraction)


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse an ISO datetime without a time zone as UTC, returning null if it is invalid."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")
