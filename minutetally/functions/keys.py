"""Minute buckets and row keys. Both are strings that sort chronologically."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutetally.functions.times import parse_utc_timestamp, format_utc_minute

# Separates the bucket from the event type in a row key.
KEY_SEPARATOR = ":"

# Lengths of a bucket's day prefix, hour prefix and full string.
DAY_LENGTH = 10
HOUR_LENGTH = 13
BUCKET_LENGTH = 23

_KEY_PREFIX_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:00\.000" + KEY_SEPARATOR


def minute_bucket(ts: Column | str) -> Column:
    """Return a timestamp's UTC minute bucket, formatted as ``yyyy-MM-ddTHH:mm:00.000``."""
    return F.concat(format_utc_minute(ts), F.lit(":00.000"))


def datetime_to_bucket(ts: datetime) -> str:
    """Return the bucket for a timezone-aware datetime, for Parquet predicate pushdown."""
    if ts.tzinfo is None:
        raise ValueError(f"{ts} needs a time zone")
    minute = ts.astimezone(UTC).replace(second=0, microsecond=0, tzinfo=None)
    return minute.isoformat(timespec="milliseconds")


def bucket_start(bucket: Column | str = "bucket") -> Column:
    """Return the start timestamp of a bucket."""
    return parse_utc_timestamp(bucket)


def row_key(
    bucket: Column | str = "bucket", event_type: Column | str = "event_type"
) -> Column:
    """Concatenate a bucket and event type into a row key, or return null if either is null."""
    return F.concat(bucket, F.lit(KEY_SEPARATOR), event_type)


def key_bucket(key: Column) -> Column:
    """Extract the bucket from a row key by position, because both parts can contain colons."""
    return F.substring(key, 1, BUCKET_LENGTH)


def key_type(key: Column) -> Column:
    """Extract the event type from a row key."""
    return F.substr(key, F.lit(BUCKET_LENGTH + len(KEY_SEPARATOR) + 1))


def is_row_key(key: Column) -> Column:
    """Check whether a string starts with a valid minute bucket followed by the separator."""
    return key.rlike(_KEY_PREFIX_PATTERN) & bucket_start(key_bucket(key)).isNotNull()
