"""String encodings for counts and audit timestamps in a wide-column store."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutetally.functions.times import format_utc_timestamp

# Required formats for the CreatedAt/UpdatedAt cells and the Count cell, respectively.
_AUDIT_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"
_INTEGER_PATTERN = r"^[+-]?\d{1,18}\z"


def format_audit_timestamp(ts: Column | str) -> Column:
    """Format an audit timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSZ``, in UTC with a literal Z."""
    return F.concat(format_utc_timestamp(ts, fraction_digits=3), F.lit("Z"))


def parse_audit_timestamp(text: Column) -> Column:
    """Parse an audit timestamp, returning null for invalid input."""
    return F.when(text.rlike(_AUDIT_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_count(text: Column) -> Column:
    """Parse an optional sign and up to 18 digits, with no whitespace; otherwise return null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
