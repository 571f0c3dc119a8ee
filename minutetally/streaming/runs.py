"""Configure and start streaming queries: checkpoints, triggers and state store settings."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from minutetally.session import configured, get_unset_defaults
from minutetally.sources.flush_log import FlushId, FlushLog

# Totals never expire, so keep state on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Start queries one at a time so settings do not leak between jobs that share a session.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class RunConfig:
    """Settings common to all streaming jobs.

    Attributes:
        checkpoint: Checkpoint location. A job restarted with the same location resumes from it.
        drain: Process all available data and stop, instead of running indefinitely.
        flush_interval: Processing-time trigger interval, used when ``drain`` is false.
        after_flush: Callback invoked after a flush is written, before its batch is committed.
        spark_settings: Session settings that apply only to this job's micro-batches.
    """

    checkpoint: str
    drain: bool = False
    flush_interval: str = "1 minute"
    after_flush: Callable[[FlushId], None] | None = None
    spark_settings: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.checkpoint:
            raise ValueError("a checkpoint location is required")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer for ``stream`` with the configured checkpoint and trigger."""
        trigger = (
            {"availableNow": True}
            if self.drain
            else {"processingTime": self.flush_interval}
        )
        return stream.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )


def start_foreach_batch(
    stream: DataFrame,
    config: RunConfig,
    write_batch: Callable[[DataFrame, FlushId], object],
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch, with a flush ID that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        flush_id = FlushId(query_id, batch_id)
        write_batch(batch_df, flush_id)
        if config.after_flush:
            config.after_flush(flush_id)

    # A query copies the session's settings when it starts.
    spark = stream.sparkSession
    with _QUERY_START_LOCK, configured(
        spark,
        {**get_unset_defaults(spark, _STATE_STORE_DEFAULTS), **config.spark_settings},
    ):
        return (
            config.writer(stream).outputMode(mode).foreachBatch(process_batch).start()
        )


def start_log_sink(
    aggregates_df: DataFrame,
    config: RunConfig,
    log: FlushLog,
    build_entries: Callable[[DataFrame], DataFrame],
    mode: str = "update",
) -> StreamingQuery:
    """Apply ``build_entries`` to each batch of a stateful aggregation and append to ``log``."""

    def write_batch(batch_df: DataFrame, flush_id: FlushId) -> None:
        log.require_sole_writer(flush_id)
        if not log.append(build_entries(batch_df), flush_id):
            advance_state(batch_df)

    return start_foreach_batch(aggregates_df, config, write_batch, mode)


def advance_state(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch to update the state store, discarding its output."""
    batch_df.write.format("noop").mode("append").save()
