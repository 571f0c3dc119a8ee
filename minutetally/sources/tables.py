"""Readers for the Parquet tables in a data directory, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from minutetally import schemas
from minutetally.operators.events import parse_events

TABLE_SCHEMAS = {
    "topic_messages": schemas.MESSAGES,
    "sent_events": schemas.EVENTS,
    "stored_counts": schemas.COUNTS,
    "count_deltas": schemas.DELTAS,
    "count_cells": schemas.CELLS,
    "key_lookups": "lookup_id BIGINT, bucket STRING, event_type STRING, asked_at TIMESTAMP",
    "range_scans": "scan_id BIGINT, start_key STRING, stop_key STRING, event_type STRING",
    "reviewed_hours": "review_id BIGINT, event_type STRING, hour_start TIMESTAMP, incident BOOLEAN",
    # Timestamps stored without a time zone are interpreted as UTC.
    "events": "event_id BIGINT, ts TIMESTAMP, event_type STRING",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table declared in ``TABLE_SCHEMAS`` from ``data_dir``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid events from ``topic_messages``, including their envelope columns."""
    return parse_events(read_table(spark, data_dir, "topic_messages"))
