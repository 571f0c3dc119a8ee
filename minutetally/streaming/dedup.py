"""Streaming counts that deduplicate redelivered or retried events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutetally.operators.counts import event_minute, minute_to_bucket
from minutetally.operators.events import EVENT_COLUMNS, parse_events
from minutetally.schemas import KEY_COLUMNS
from minutetally.sources.flush_log import FlushLog
from minutetally.streaming.runs import RunConfig, start_log_sink


class DistinctCounts:
    """Counts distinct events per minute and type, deduplicating on ID, type and timestamp.

    Events stay in the state store indefinitely, since a duplicate may arrive at any time.
    Deduplication uses an aggregation rather than ``dropDuplicates``: partial aggregation combines
    duplicates before the shuffle, so a heavily repeated message does not cause task skew.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = FlushLog(
            spark,
            path,
            "bucket STRING, event_type STRING, new_events BIGINT, deliveries BIGINT",
        )

    def start(self, messages: DataFrame, run_config: RunConfig) -> StreamingQuery:
        """Start counting deliveries per event and per key. Per-key rows have a null event ID."""
        key_cols = ["minute", "event_type"]
        dedup_cols = ["minute", *EVENT_COLUMNS]
        delivery_counts = (
            parse_events(messages)
            # This is the micro-batch timestamp, which stays the same when the batch is replayed.
            .select(
                event_minute(),
                *EVENT_COLUMNS,
                F.current_timestamp().alias("batch_time")
            )
            .groupingSets([key_cols, dedup_cols], *dedup_cols)
            .agg(
                F.count("*").alias("deliveries"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )
        return start_log_sink(delivery_counts, run_config, self._log, self._entries)

    @staticmethod
    def _entries(batch_df: DataFrame) -> DataFrame:
        counts_by_key = batch_df.groupBy("minute", "event_type").agg(
            F.count_if(F.col("is_new") & F.isnotnull("event_id")).alias("new_events"),
            F.max("deliveries").alias("deliveries"),
        )
        return minute_to_bucket(counts_by_key)

    def read(self) -> DataFrame:
        """Return the number of distinct events and duplicate deliveries for each key."""
        distinct_count = F.sum("new_events")
        duplicate_count = F.max("deliveries") - distinct_count
        grouped = self._log.read().groupBy(*KEY_COLUMNS)
        return grouped.agg(
            distinct_count.alias("event_count"), duplicate_count.alias("repeats")
        )
