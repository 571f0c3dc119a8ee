"""Convert between raw JSON messages and typed events. All functions also support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutetally.functions import payloads
from minutetally.functions.keys import minute_bucket, row_key
from minutetally.functions.times import minutes_between
from minutetally.functions.timestamps import (
    ParseMode,
    format_timestamp,
    parse_timestamp,
)
from minutetally.plans.fences import prevent_filter_pushdown

EVENT_COLUMNS = ["event_id", "event_ts", "event_type"]


def extract_payload_fields(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` once, adding the event's fields as string columns.

    ``event_id`` and ``event_type`` are null unless the field is a string or a number.
    ``timestamp_text`` accepts any JSON type, since only a string can parse as a timestamp.
    ``is_object`` is false if the payload contains anything but whitespace or a JSON object.
    Apply ``prevent_filter_pushdown`` to these columns before filtering on them.
    """
    payload = F.col("payload")
    fields = F.col("_fields")
    is_object = fields["unparsed"].isNull()
    text_columns = {
        "event_id": payloads.string_or_number(payload, "id", fields["id"]),
        "timestamp_text": fields["timestamp"],
        "event_type": payloads.string_or_number(payload, "type", fields["type"]),
    }
    return messages.withColumn("_fields", payloads.parse_event_fields(payload)).select(
        *messages.columns,
        is_object.alias("is_object"),
        # Discard the partial results that Spark returns after some JSON syntax errors.
        *(
            F.when(is_object, column).alias(name)
            for name, column in text_columns.items()
        ),
    )


def parse_messages(messages: DataFrame, mode: ParseMode = ParseMode.ISO) -> DataFrame:
    """Add the event columns to every message, with nulls for fields that cannot be parsed."""
    event_ts = parse_timestamp(F.col("timestamp_text"), mode)
    return prevent_filter_pushdown(
        extract_payload_fields(messages).withColumn("event_ts", event_ts),
        *EVENT_COLUMNS,
    )


def is_valid_event() -> Column:
    """Check that a row has a non-null event ID, timestamp and type."""
    return F.isnotnull("event_id") & F.isnotnull("event_ts") & F.isnotnull("event_type")


def drop_malformed(messages: DataFrame, mode: ParseMode = ParseMode.ISO) -> DataFrame:
    """Return the messages that contain a valid event, unchanged."""
    return (
        parse_messages(messages, mode)
        .filter(is_valid_event())
        .select(*messages.columns)
    )


def parse_events(messages: DataFrame, mode: ParseMode = ParseMode.ISO) -> DataFrame:
    """Replace each valid message's payload with typed event columns, and drop invalid messages.

    Messages and IDs are not deduplicated: every delivery counts as an event.
    """
    envelope_columns = [name for name in messages.columns if name != "payload"]
    return (
        parse_messages(messages, mode)
        .filter(is_valid_event())
        .select(*envelope_columns, *EVENT_COLUMNS)
    )


def with_keys(events: DataFrame) -> DataFrame:
    """Add the ``bucket`` and ``row_key`` under which each event is counted."""
    return events.withColumn("bucket", minute_bucket("event_ts")).withColumn(
        "row_key", row_key()
    )


def bucket_events(messages: DataFrame, mode: ParseMode = ParseMode.ISO) -> DataFrame:
    """Map each valid message to its ``(bucket, event_type)`` pair."""
    return with_keys(parse_events(messages, mode)).select("bucket", "event_type")


def compare_parse_modes(messages: DataFrame) -> DataFrame:
    """Parse each string timestamp in ISO and compat mode and report the bucket shift in minutes."""
    timestamp_text = F.col("timestamp_text")
    # Only a JSON string can start with a date prefix, so most rows skip the second payload parse.
    is_string = F.when(timestamp_text.rlike(r"^\d{4}-"), True).when(
        timestamp_text.isNotNull(),
        payloads.is_string_field(F.col("payload"), "timestamp"),
    )
    return (
        prevent_filter_pushdown(extract_payload_fields(messages), "timestamp_text")
        .filter(is_string)
        .select(
            "message_id",
            timestamp_text,
            parse_timestamp(timestamp_text, ParseMode.ISO).alias("iso_ts"),
            parse_timestamp(timestamp_text, ParseMode.COMPAT).alias("compat_ts"),
        )
        .withColumn("shift_minutes", minutes_between("iso_ts", "compat_ts"))
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each valid event as a single-line JSON ``payload``, dropping events with nulls."""
    fields = F.struct(
        F.col("event_id").alias("id"),
        format_timestamp("event_ts").alias("timestamp"),
        F.col("event_type").alias("type"),
    )
    return events.filter(is_valid_event()).select(F.to_json(fields).alias("payload"))
