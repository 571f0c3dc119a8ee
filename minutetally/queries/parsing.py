"""Queries that parse messages into events, derive keys and counts, and encode events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutetally.functions import cell_text, keys, timestamps
from minutetally.operators import counts, events
from minutetally.plans.fences import prevent_filter_pushdown
from minutetally.queries.shared_sql import (
    AUDIT_FORMAT,
    BUCKET_FORMAT,
    COUNTS_CTE,
    MESSAGES_CTE,
    SENT_CTE,
    WIRE_FORMAT,
)
from minutetally.sources.tables import read_table, read_topic_events


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw messages into typed events with bucket and row key, dropping malformed ones."""
    return events.with_keys(read_topic_events(spark, data_dir)).drop("publisher_id")


PARSE_EVENTS_SQL = f"""WITH {MESSAGES_CTE}
SELECT message_id, arrival_ts, event_id, event_ts, event_type, bucket, row_key FROM valid"""


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw messages that pass the counting job's validation."""
    return events.drop_malformed(read_table(spark, data_dir, "topic_messages"))


DROP_MALFORMED_SQL = f"""WITH {MESSAGES_CTE}
SELECT message_id, publisher_id, payload, arrival_ts FROM valid"""


def bucket_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid message to its grouping key: minute bucket and event type."""
    return events.bucket_events(read_table(spark, data_dir, "topic_messages"))


BUCKET_EVENTS_SQL = f"WITH {MESSAGES_CTE} SELECT bucket, event_type FROM valid"


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's events by minute and type in one batch."""
    return counts.count_by_type(read_topic_events(spark, data_dir))


COUNT_BY_TYPE_SQL = f"""WITH {MESSAGES_CTE}
SELECT bucket, event_type, count(*) AS event_count FROM valid GROUP BY ALL"""


def group_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect event types into a list per bucket and one-minute arrival window."""
    return counts.group_by_bucket(read_topic_events(spark, data_dir))


GROUP_BY_BUCKET_SQL = f"""WITH {MESSAGES_CTE}
SELECT window_start, bucket, list(event_type ORDER BY event_type) AS event_types,
    count(*) AS event_count
FROM valid GROUP BY ALL"""


def group_by_bucket_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by arrival window, bucket and type, avoiding oversized rows during bursts."""
    return counts.count_by_arrival_window(read_topic_events(spark, data_dir))


GROUP_BY_BUCKET_TALLIES_SQL = f"""WITH {MESSAGES_CTE}
SELECT window_start, bucket, event_type, count(*) AS event_count FROM valid GROUP BY ALL"""


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time of each message with a valid timestamp, regardless of ID and type."""
    fields_df = events.extract_payload_fields(
        read_table(spark, data_dir, "topic_messages")
    )
    event_ts = timestamps.parse_timestamp(F.col("timestamp_text")).alias("event_ts")
    parsed_df = fields_df.select("message_id", "timestamp_text", event_ts)
    return prevent_filter_pushdown(parsed_df, "event_ts").dropna(subset="event_ts")


PARSE_TIMESTAMP_SQL = f"""WITH {MESSAGES_CTE}
SELECT message_id, timestamp_text, iso_ts AS event_ts FROM parsed WHERE iso_ts IS NOT NULL"""


def parse_timestamp_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each timestamp in ISO and compat modes and report the bucket shift in minutes."""
    return events.compare_parse_modes(read_table(spark, data_dir, "topic_messages"))


PARSE_TIMESTAMP_MODES_SQL = f"""WITH {MESSAGES_CTE}
SELECT message_id, timestamp_text, iso_ts, compat_ts,
    date_diff('minute', date_trunc('minute', iso_ts), date_trunc('minute', compat_ts))
        AS shift_minutes
FROM parsed WHERE timestamp_text IS NOT NULL"""


def minute_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the expected minute bucket to each event in the producer log."""
    sent_df = read_table(spark, data_dir, "sent_events")
    return sent_df.withColumn("bucket", keys.minute_bucket("event_ts"))


MINUTE_BUCKET_SQL = (
    f"WITH {SENT_CTE} SELECT *, strftime(event_ts, {BUCKET_FORMAT}) AS bucket FROM sent"
)


def row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row key for each lookup, or null if its bucket or event type is missing."""
    lookups_df = read_table(spark, data_dir, "key_lookups")
    return lookups_df.select("lookup_id", keys.row_key().alias("row_key"))


ROW_KEY_SQL = (
    "SELECT lookup_id, bucket || ':' || event_type AS row_key FROM key_lookups"
)


def audit_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored row's ``created_at`` and ``updated_at`` as audit timestamp strings."""
    return read_table(spark, data_dir, "stored_counts").select(
        "row_key",
        cell_text.format_audit_timestamp("created_at").alias("created_text"),
        cell_text.format_audit_timestamp("updated_at").alias("updated_text"),
    )


AUDIT_TIMESTAMP_SQL = f"""WITH {COUNTS_CTE}
SELECT row_key, strftime(created_at, {AUDIT_FORMAT}) AS created_text,
    strftime(updated_at, {AUDIT_FORMAT}) AS updated_text
FROM counts"""


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the producer log as JSON payloads, dropping events with null fields."""
    return events.encode_events(read_table(spark, data_dir, "sent_events"))


ENCODE_EVENTS_SQL = f"""WITH {SENT_CTE}
SELECT json_object('id', event_id, 'timestamp', strftime(event_ts, {WIRE_FORMAT}),
    'type', event_type)::VARCHAR AS payload
FROM sent WHERE COLUMNS(*) IS NOT NULL"""
