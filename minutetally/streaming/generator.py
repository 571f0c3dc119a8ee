"""Synthetic event generator for load testing a deployment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutetally.operators.events import encode_events
from minutetally.schemas import DOCUMENTED_TYPES
from minutetally.sources.topic import publish_messages, require_topic
from minutetally.storage import scratch_path
from minutetally.streaming.runs import RunConfig, start_foreach_batch


def build_random_events(df: DataFrame) -> DataFrame:
    """Build one event per row with a random UUID, the current time and a random documented type."""
    type_index = F.floor(F.rand() * len(DOCUMENTED_TYPES)).cast("int")
    # ``current_timestamp`` is evaluated once per query, which would put all events in one minute.
    now = F.reflect(F.lit("java.time.Instant"), F.lit("now")).cast("timestamp")
    return df.select(
        F.uuid().alias("event_id"),
        now.alias("event_ts"),
        F.get(F.lit(list(DOCUMENTED_TYPES)), type_index).alias("event_type"),
    )


def generate_events(
    spark: SparkSession, topic: str, count: int = 0, per_second: int = 1000
) -> StreamingQuery | None:
    """Publish ``count`` random events to a topic directory.

    If ``count`` is 0, return a query that publishes at a rate of ``per_second`` until stopped.
    """
    if count < 0:
        raise ValueError("count must not be negative")
    require_topic(spark, topic)
    if count:
        publish_messages(encode_events(build_random_events(spark.range(count))), topic)
        return None
    rate_stream = spark.readStream.format("rate").load(rowsPerSecond=per_second)
    return start_foreach_batch(
        rate_stream,
        RunConfig(scratch_path(spark, "generator"), flush_interval="1 second"),
        lambda batch_df, flush_id: publish_messages(
            encode_events(build_random_events(batch_df)),
            topic,
            f"{flush_id.writer}-{flush_id.number}",
        ),
    )
