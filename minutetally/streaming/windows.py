"""Windowed counts: tumbling arrival-time windows, sliding event-time windows and rollups."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutetally.functions.keys import minute_bucket
from minutetally.functions.times import GRAINS, MINUTE, SECOND, floor_time, add_micros
from minutetally.operators.counts import arrival_window, event_minute, count_by_minute
from minutetally.operators.events import parse_events
from minutetally.plans.caching import cached
from minutetally.sources.flush_log import FlushId, FlushLog
from minutetally.streaming.runs import RunConfig, start_foreach_batch

END_OF_INPUT = FlushId("end-of-input")


class ArrivalWindows:
    """Counts events per key in one-minute arrival-time windows, emitting each once when it closes.

    A window closes when the latest arrival is ``disorder_seconds`` past its end, so events are
    never excluded by event time. Spark's watermark would silently drop events that the source
    delays for longer than that. They are kept as ``stragglers`` instead, so window and straggler
    counts sum to the input count. Each flush carries the open windows over to the next.
    """

    def __init__(self, spark: SparkSession, path: str, disorder_seconds: int = 60):
        self._open_for = MINUTE + disorder_seconds * SECOND
        self._log = FlushLog(
            spark,
            path,
            "window_start TIMESTAMP, minute TIMESTAMP, event_type STRING, event_count BIGINT, "
            "arrival_ts TIMESTAMP, status STRING",
        )

    def start(self, messages: DataFrame, config: RunConfig) -> StreamingQuery:
        """Start counting events, appending each window as it closes."""
        if self._log.has(END_OF_INPUT):
            raise RuntimeError("these windows have been closed for good")
        events_df = parse_events(messages).select(
            arrival_window(), event_minute(), "event_type", "arrival_ts"
        )
        return start_foreach_batch(
            events_df.withColumn("event_count", F.lit(1)), config, self._write
        )

    def _write(self, batch_df: DataFrame, flush_id: FlushId) -> None:
        self._log.require_sole_writer(flush_id)
        # The latest arrival's window is always open, so the max arrival time is carried over too.
        pending_df = (
            self._log.read_previous(flush_id).filter("status = 'open'").drop("status")
        )
        counts_df = (
            batch_df.unionByName(pending_df)
            .groupBy("window_start", "minute", "event_type")
            .agg(
                F.sum("event_count").alias("event_count"),
                F.max("arrival_ts").alias("arrival_ts"),
            )
        )
        deadline = add_micros("window_start", self._open_for)
        with cached(counts_df):
            previous_watermark, watermark = (
                df.agg(F.max("arrival_ts")).scalar() for df in (pending_df, counts_df)
            )
            status = (
                F.when(
                    deadline.isNull() | (deadline <= previous_watermark), "straggler"
                )
                .when(deadline <= watermark, "closed")
                .otherwise("open")
            )
            self._log.append(counts_df.withColumn("status", status), flush_id)

    def close(self) -> None:
        """Close all open windows. Call after the input has ended and the job has stopped."""
        pending_df = self._log.read_latest().filter("status = 'open'")
        self._log.append(pending_df.withColumn("status", F.lit("closed")), END_OF_INPUT)

    def _with_status(self, status: str) -> DataFrame:
        filtered_df = self._log.read().filter(F.col("status") == status)
        return filtered_df.select(
            "window_start",
            add_micros("window_start", MINUTE).alias("window_end"),
            minute_bucket("minute").alias("bucket"),
            "event_type",
            "event_count",
        )

    def read(self) -> DataFrame:
        """Return the counts for all closed windows."""
        return self._with_status("closed")

    def stragglers(self) -> DataFrame:
        """Return per-flush counts of events with an already closed window or no arrival time."""
        return self._with_status("straggler")


class SlidingCounts:
    """Counts events by type in event-time windows sliding every minute, with unlimited lateness."""

    def __init__(self, spark: SparkSession, path: str, length: str = "5 minutes"):
        self._length = length
        self._log = FlushLog(
            spark, path, "minute TIMESTAMP, event_type STRING, event_count BIGINT"
        )

    def start(self, messages: DataFrame, config: RunConfig) -> StreamingQuery:
        """Log each batch's per-minute counts. Windows share them, so each event is stored once."""
        events_df = parse_events(messages).select("event_ts", "event_type")
        return start_foreach_batch(
            events_df,
            config,
            lambda df, flush_id: self._log.append(count_by_minute(df), flush_id),
        )

    def read(self) -> DataFrame:
        """Return the count for each window and event type that has events."""
        return (
            self._log.read()
            .groupBy(F.window("minute", self._length, "1 minute"), "event_type")
            .agg(F.sum("event_count").alias("event_count"))
            .select(
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "event_type",
                "event_count",
            )
        )


class Rollups:
    """Maintains minute, hour and day totals in separate tables, all updated on write.

    Writes are idempotent per table and flush. After a crash between writes, the replayed batch is
    appended only to the tables that are missing it.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "period_start TIMESTAMP, event_type STRING, event_count BIGINT"
        self._logs = {
            grain: FlushLog(spark, f"{path}/{grain}", schema) for grain in GRAINS
        }

    def start(self, messages: DataFrame, config: RunConfig) -> StreamingQuery:
        """Aggregate a stream into all three tables."""
        events_df = parse_events(messages).select("event_ts", "event_type")
        return start_foreach_batch(events_df, config, self._write)

    def _write(self, batch_df: DataFrame, flush_id: FlushId) -> None:
        with cached(count_by_minute(batch_df)) as counts_df:
            for grain, log in self._logs.items():
                period_start = floor_time("minute", GRAINS[grain]).alias("period_start")
                grouped = counts_df.groupBy(period_start, "event_type")
                log.append(
                    grouped.agg(F.sum("event_count").alias("event_count")), flush_id
                )

    def read_grain(self, grain: str) -> DataFrame:
        """Return the totals by ``minute``, ``hour`` or ``day``."""
        grouped = self._logs[grain].read().groupBy("period_start", "event_type")
        return grouped.agg(F.sum("event_count").alias("event_count"))

    def read(self) -> DataFrame:
        """Return the union of the totals at every grain."""
        dfs = (
            self.read_grain(grain).select(F.lit(grain).alias("grain"), "*")
            for grain in GRAINS
        )
        return reduce(DataFrame.unionByName, dfs)
