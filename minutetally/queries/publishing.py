"""Queries that publish events to a topic or read a topic as a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutetally import schemas
from minutetally.operators.events import (
    EVENT_COLUMNS,
    encode_events,
    parse_events,
    extract_payload_fields,
)
from minutetally.queries.shared_sql import BUCKET_FORMAT, SENT_CTE, WIRE_FORMAT
from minutetally.sources import topic as topics
from minutetally.sources.tables import read_table, table_path
from minutetally.storage import scratch_path
from minutetally.streaming import generator
from minutetally.streaming.counting import CountingSettings, start_counting
from minutetally.streaming.replay import stream_in_place
from minutetally.streaming.runs import RunConfig


def _new_topic(spark: SparkSession) -> str:
    topic_path = scratch_path(spark, "topic")
    topics.create_topic(spark, topic_path)
    return topic_path


def _publish_site_events(spark: SparkSession, data_dir: str) -> str:
    events_df = read_table(spark, data_dir, "events").select(
        F.col("event_id").cast("string"), F.col("ts").alias("event_ts"), "event_type"
    )
    topic_path = _new_topic(spark)
    topics.publish_messages(encode_events(events_df), topic_path)
    return topic_path


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic as a stream until it is drained, and return all received messages."""
    scratch_dir = scratch_path(spark, "received")
    stream_df = stream_in_place(spark, table_path(data_dir, "topic_messages"))
    writer = RunConfig(f"{scratch_dir}/progress", drain=True).writer(stream_df)
    writer.start(f"{scratch_dir}/messages", "parquet").awaitTermination()
    return spark.read.schema(schemas.MESSAGES).parquet(f"{scratch_dir}/messages")


READ_MESSAGES_SQL = """
SELECT * REPLACE (make_timestamp(epoch_us(arrival_ts)) AS arrival_ts) FROM topic_messages"""


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``events`` table to a new topic as JSON messages and return the payloads."""
    return topics.read_topic_snapshot(
        spark, _publish_site_events(spark, data_dir)
    ).select("payload")


PUBLISH_MESSAGES_SQL = f"""
SELECT json_object('id', event_id::VARCHAR, 'timestamp', strftime(ts, {WIRE_FORMAT}),
    'type', event_type)::VARCHAR AS payload
FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL"""


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the producer log to a new topic and return each payload with its decoded fields."""
    topic_path = _new_topic(spark)
    topics.publish_messages(
        encode_events(read_table(spark, data_dir, "sent_events")), topic_path
    )
    published_df = extract_payload_fields(topics.read_topic_snapshot(spark, topic_path))
    return published_df.select("payload", "event_id", "timestamp_text", "event_type")


PUBLISH_EVENTS_SQL = f"""WITH {SENT_CTE}
SELECT json_object('id', event_id, 'timestamp', strftime(event_ts, {WIRE_FORMAT}),
        'type', event_type)::VARCHAR AS payload,
    event_id, strftime(event_ts, {WIRE_FORMAT}) AS timestamp_text, event_type
FROM sent WHERE COLUMNS(*) IS NOT NULL"""


def publish_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``events`` table, run the counting job end to end, and return the counts."""
    scratch_dir = scratch_path(spark, "counts")
    settings = CountingSettings(
        source=_publish_site_events(spark, data_dir),
        table=f"{scratch_dir}/table",
        run=RunConfig(f"{scratch_dir}/progress", drain=True),
    )
    start_counting(spark, settings).awaitTermination()
    return settings.open_table(spark).read().drop("created_at", "updated_at")


PUBLISH_AND_COUNT_SQL = f"""
SELECT bucket || ':' || event_type AS row_key, bucket, event_type, count(*) AS event_count
FROM (SELECT strftime(ts, {BUCKET_FORMAT}) AS bucket, event_type FROM events)
WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""


def generate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish as many random events as the producer log has rows, and read them back."""
    topic_path = _new_topic(spark)
    # Skip an empty log: the generator treats a count of 0 as unbounded.
    if num_events := read_table(spark, data_dir, "sent_events").count():
        generator.generate_events(spark, topic_path, num_events)
    return parse_events(topics.read_topic_snapshot(spark, topic_path)).select(
        *EVENT_COLUMNS
    )
