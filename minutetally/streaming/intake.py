"""Streaming jobs for data the counting job discards: raw messages, rejects and traffic metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutetally import schemas
from minutetally.functions.times import hour_of_day, utc_date
from minutetally.operators.counts import arrival_window, event_minute, sum_where
from minutetally.operators.events import EVENT_COLUMNS, is_valid_event, parse_messages
from minutetally.operators.quality import rejection_reason
from minutetally.plans.caching import cached
from minutetally.sources.flush_log import FlushId, FlushLog
from minutetally.streaming.runs import RunConfig, start_foreach_batch


class MessageArchive:
    """Archives raw messages for backfills, partitioned by UTC arrival date and hour."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def start(self, messages: DataFrame, config: RunConfig) -> StreamingQuery:
        """Archive a stream. The file sink's metadata log prevents duplicates after a restart.

        Only the checkpoint and trigger from ``config`` apply to this sink.
        """
        arrival = F.col("arrival_ts")
        partition_cols = {
            "arrival_date": utc_date(arrival),
            "arrival_hour": hour_of_day(arrival),
        }
        writer = config.writer(messages.withColumns(partition_cols)).partitionBy(
            *partition_cols
        )
        return writer.format("parquet").start(self._path)

    def read(self) -> DataFrame:
        """Read the archive. Filters on ``arrival_date`` and ``arrival_hour`` prune partitions."""
        schema = f"{schemas.MESSAGES}, arrival_date DATE, arrival_hour INT"
        return self._spark.read.schema(schema).parquet(self._path)


class Quarantine:
    """Splits a stream into a table of valid events and a dead-letter table."""

    def __init__(self, spark: SparkSession, path: str):
        envelope = "message_id BIGINT, arrival_ts TIMESTAMP"
        self._events = FlushLog(
            spark, f"{path}/events", f"{envelope}, {schemas.EVENTS}"
        )
        self._rejected = FlushLog(
            spark, f"{path}/rejected", f"{envelope}, payload STRING, reason STRING"
        )

    def start(self, messages: DataFrame, config: RunConfig) -> StreamingQuery:
        """Route every message to exactly one of the two tables."""
        validated_df = parse_messages(messages).select(
            "message_id",
            "arrival_ts",
            *EVENT_COLUMNS,
            F.when(~is_valid_event(), F.col("payload")).alias("payload"),
            rejection_reason().alias("reason"),
        )
        return start_foreach_batch(validated_df, config, self._write)

    def _write(self, batch_df: DataFrame, flush_id: FlushId) -> None:
        with cached(batch_df):
            self._events.append(batch_df.filter(F.isnull("reason")), flush_id)
            self._rejected.append(batch_df.filter(F.isnotnull("reason")), flush_id)

    def events(self) -> DataFrame:
        """Return the valid events."""
        return self._events.read().drop("writer", "flush")

    def rejected(self) -> DataFrame:
        """Return the rejected messages, each with its ``reason``."""
        return self._rejected.read().drop("writer", "flush")


class ThroughputMonitor:
    """Tracks input messages and bytes, and valid, late and early events, per arrival minute."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = FlushLog(
            spark,
            path,
            "window_start TIMESTAMP, minute TIMESTAMP, event_type STRING, "
            "messages BIGINT, payload_bytes BIGINT",
        )

    def start(self, messages: DataFrame, config: RunConfig) -> StreamingQuery:
        """Log traffic per window and key, so distinct keys can be counted across batches."""
        sizes_df = parse_messages(messages).select(
            arrival_window(),
            F.when(is_valid_event(), event_minute()).alias("minute"),
            F.when(is_valid_event(), F.col("event_type")).alias("event_type"),
            F.zeroifnull(F.octet_length("payload")).alias("size"),
        )
        return start_foreach_batch(sizes_df, config, self._write)

    def _write(self, batch_df: DataFrame, flush_id: FlushId) -> None:
        traffic_df = batch_df.groupBy("window_start", "minute", "event_type").agg(
            F.count("*").alias("messages"), F.sum("size").alias("payload_bytes")
        )
        self._log.append(traffic_df, flush_id)

    def read(self) -> DataFrame:
        """Return one row of throughput metrics per arrival window."""
        minute = F.col("minute")
        window_start = F.col("window_start")
        return (
            self._log.read()
            .groupBy(window_start)
            .agg(
                F.sum("messages").alias("messages"),
                F.sum("payload_bytes").alias("payload_bytes"),
                sum_where(minute.isNotNull(), "messages").alias("kept"),
                sum_where(minute.isNull(), "messages").alias("dropped"),
                sum_where(minute < window_start, "messages").alias("late"),
                sum_where(minute > window_start, "messages").alias("early"),
                F.count_distinct(minute, "event_type").alias("keys_written"),
            )
        )
