"""Sessionization by event type, with support for arbitrarily late events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutetally.functions.times import DAY, MINUTE, floor_time, micros_between
from minutetally.operators.events import parse_events
from minutetally.plans.caching import cached
from minutetally.sources.dated_log import DatePartitionedLog
from minutetally.sources.flush_log import FlushId
from minutetally.streaming.runs import RunConfig, start_foreach_batch

_SESSION_KEY = ["event_type", "first_ts", "last_ts"]


def _apply_retractions(changelog: DataFrame) -> DataFrame:
    """Net each session against its retraction, which is the same row with a negated count."""
    totals = changelog.groupBy(*_SESSION_KEY).agg(
        F.sum("event_count").alias("event_count")
    )
    return totals.filter(F.col("event_count") != 0)


class TypeSessionizer:
    """Groups each type's events into sessions separated by gaps longer than ``gap_minutes``.

    Spark's session windows either drop late events or emit every session in every batch. Instead,
    each flush logs only its new sessions and retracts those they extend or merge. Stored sessions
    are split at midnight, so a flush reads only the dates that its events fall on.
    """

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 5):
        self._gap = gap_minutes * MINUTE
        self._log = DatePartitionedLog(
            spark,
            path,
            "event_type STRING, first_ts TIMESTAMP, last_ts TIMESTAMP, event_count BIGINT",
            F.col("first_ts"),
            _SESSION_KEY,
            slot=DAY,
        )

    def start(self, messages: DataFrame, run_config: RunConfig) -> StreamingQuery:
        """Start the sessionization query."""
        events = parse_events(messages).select("event_ts", "event_type")
        return start_foreach_batch(events, run_config, self._write)

    def _write(self, batch_df: DataFrame, flush_id: FlushId) -> None:
        # A slot cannot contain a session gap, so pre-aggregate by slot to bound the sort input.
        slot_start = F.greatest(
            floor_time("event_ts", self._gap), floor_time("event_ts", DAY)
        )
        slots = (
            batch_df.groupBy("event_type", slot_start.alias("slot"))
            .agg(
                F.min("event_ts").alias("first_ts"),
                F.max("event_ts").alias("last_ts"),
                F.count("*").alias("event_count"),
            )
            .drop("slot")
        )
        with cached(slots):
            changelog = self._log.read_slots(self._log.touched_slots(slots))
            existing_sessions = _apply_retractions(
                changelog.join(slots, "event_type", "left_semi")
            )
            retractions = existing_sessions.withColumn(
                "event_count", -F.col("event_count")
            )
            intervals = slots.unionByName(existing_sessions).withColumn(
                "day", floor_time("first_ts", DAY)
            )
            merged_sessions = self._join_up(intervals, "event_type", "day").drop("day")
            self._log.append(
                _apply_retractions(merged_sessions.unionByName(retractions)), flush_id
            )

    def _join_up(self, intervals: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("first_ts")
        max_prior_end = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "opens", micros_between(max_prior_end, "first_ts") > self._gap
            )
            .withColumn("burst", F.count_if("opens").over(window))
            .groupBy(*partition_cols, "burst")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("event_count").alias("event_count"),
            )
            .drop("burst")
        )

    def read(self) -> DataFrame:
        """Return the current sessions, including open ones."""
        return self._join_up(_apply_retractions(self._log.read()), "event_type")

    def compact_into(self, target: str) -> None:
        """Write a compacted copy of the log to ``target``, dropping retracted sessions."""
        self._log.compact_into(
            target, lambda df: _apply_retractions(df).repartitionByRange("first_ts")
        )
