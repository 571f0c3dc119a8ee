"""Streaming alerts for per-minute count thresholds, inactive publishers and hourly surges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutetally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    floor_time,
    micros_between,
    add_micros,
)
from minutetally.operators.counts import event_minute, minute_to_bucket
from minutetally.operators.events import parse_events
from minutetally.operators.reports import compute_hourly_totals
from minutetally.plans.caching import cached
from minutetally.plans.running import with_running_aggregates
from minutetally.session import get_shuffle_partitions
from minutetally.sources.dated_log import DatePartitionedLog
from minutetally.sources.flush_log import SNAPSHOT, FlushId, FlushLog
from minutetally.storage import application_path, materialize
from minutetally.streaming.runs import RunConfig, start_foreach_batch

_MINUTE_KEY = ["minute", "event_type"]
_HOUR_KEY = ["hour_start", "event_type"]


class ThresholdAlerts:
    """Emits one alert per key and threshold, at the arrival time when the count reaches it.

    Running counts are kept in streaming state and never expire. Messages must be in arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Sequence[int] = (10, 100, 1000),
    ):
        self._thresholds = list(thresholds)
        self._alerts = FlushLog(
            spark,
            path,
            "bucket STRING, event_type STRING, threshold INT, reached_at TIMESTAMP",
        )

    def start(self, messages: DataFrame, run_config: RunConfig) -> StreamingQuery:
        """Start the query. Each batch contains its arrivals and their keys' updated totals."""
        # Spark reuses the shuffle and upstream parsing only if both branches have identical plans.
        # Both therefore use every shuffled column, and no column comes directly from the source.
        arrival_micros = F.unix_micros("arrival_ts").alias("arrival")
        events = parse_events(messages).select(
            event_minute(), "event_type", arrival_micros
        )
        arrivals = events.repartition(get_shuffle_partitions(messages.sparkSession))
        totals = arrivals.groupBy(*_MINUTE_KEY).agg(
            F.count("*").alias("total"), F.max("arrival").alias("arrival")
        )
        arrivals_and_totals = arrivals.unionByName(totals, allowMissingColumns=True)
        return start_foreach_batch(
            arrivals_and_totals, run_config, self._write, mode="update"
        )

    def _write(self, batch_df: DataFrame, flush_id: FlushId) -> None:
        self._alerts.require_sole_writer(flush_id)
        with cached(batch_df), cached(self._crossings(batch_df)) as crossings:
            # Materialize so the planner sees how few keys cross and state updates even on replay.
            crossings.count()
            arrivals = batch_df.filter(F.isnull("total")).drop("total")
            self._alerts.append(self._locate(arrivals, crossings), flush_id)

    def _crossings(self, batch_df: DataFrame) -> DataFrame:
        """Find keys that reach a threshold; ``place`` is the triggering arrival's in-batch rank."""
        return (
            batch_df.groupBy(*_MINUTE_KEY)
            .agg(
                F.max("total").alias("total"),
                F.count_if(F.isnull("total")).alias("added"),
            )
            .withColumn("threshold", F.explode(F.lit(self._thresholds)))
            .withColumn("place", F.col("threshold") - F.col("total") + F.col("added"))
            .filter(F.col("place").between(1, F.col("added")))
        )

    @staticmethod
    def _locate(arrivals: DataFrame, crossings: DataFrame) -> DataFrame:
        """Find crossing times by ranking only the crossing keys' arrivals, in one-second blocks."""
        ranked = with_running_aggregates(
            arrivals.join(crossings, _MINUTE_KEY, "left_semi")
            .groupBy(*arrivals.columns)
            .count(),
            _MINUTE_KEY,
            order=["arrival"],
            block=floor_div(F.col("arrival"), SECOND),
            before={"earlier": (F.sum, F.col("count"))},
        )
        reaches_threshold = (F.col("place") - F.zeroifnull("earlier")).between(
            1, F.col("count")
        )
        alerts = ranked.join(crossings, _MINUTE_KEY).filter(reaches_threshold)
        return minute_to_bucket(
            alerts.withColumn("reached_at", F.timestamp_micros("arrival"))
        )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read().drop("writer", "flush")


class InactivityAlerts:
    """Emits an alert when a publisher is inactive for longer than ``timeout_minutes``.

    The clock is the topic's latest arrival time, so an alert opens without waiting for the
    publisher's next message, and closes when it resumes. Each flush carries every publisher's
    last-seen timestamp forward to the next. Messages must be in arrival order.
    """

    def __init__(self, spark: SparkSession, path: str, timeout_minutes: int = 30):
        self._patience = timeout_minutes * MINUTE
        self._log = FlushLog(
            spark,
            path,
            "publisher_id BIGINT, last_seen TIMESTAMP, resumed_at TIMESTAMP, silent BOOLEAN",
        )

    def start(self, messages: DataFrame, run_config: RunConfig) -> StreamingQuery:
        """Start the query. Every message counts as activity, even an invalid one."""
        return start_foreach_batch(
            messages.select("publisher_id", "arrival_ts"), run_config, self._write
        )

    def _write(self, batch_df: DataFrame, flush_id: FlushId) -> None:
        self._log.require_sole_writer(flush_id)
        previous_state = (
            self._log.read_previous(flush_id)
            .filter(F.isnull("resumed_at"))
            .select("publisher_id", F.col("last_seen").alias("arrival_ts"))
        )
        # No gap within a slot can exceed the timeout, so only its first and last arrivals matter.
        slots = (
            batch_df.unionByName(previous_state)
            .groupBy("publisher_id", floor_time("arrival_ts", self._patience))
            .agg(
                F.min("arrival_ts").alias("first_seen"),
                F.max("arrival_ts").alias("last_seen"),
            )
        )
        # Reference both columns so that this subquery can reuse the slot aggregation's shuffle.
        latest_arrival = slots.agg(
            F.max(F.greatest("first_seen", "last_seen"))
        ).scalar()
        publisher_window = Window.partitionBy("publisher_id").orderBy("last_seen")
        idle_micros = micros_between(
            "last_seen", F.coalesce("resumed_at", latest_arrival)
        )
        gaps = (
            slots.withColumn("resumed_at", F.lead("first_seen").over(publisher_window))
            .withColumn("silent", idle_micros > self._patience)
            .filter(F.col("silent") | F.isnull("resumed_at"))
        )
        self._log.append(gaps, flush_id)

    def read(self) -> DataFrame:
        """Return all alerts emitted so far; ``resumed_at`` is null for open alerts."""
        closed_alerts = (
            self._log.read().filter(F.isnotnull("resumed_at")).drop("writer", "flush")
        )
        return (
            closed_alerts.unionByName(
                self._log.read_latest().filter(F.isnull("resumed_at"))
            )
            .filter(F.col("silent") & F.isnotnull("publisher_id"))
            .select(
                "publisher_id",
                "last_seen",
                add_micros("last_seen", self._patience).alias("alert_at"),
                "resumed_at",
            )
        )


class SurgeDetector:
    """Compares live hourly counts with a baseline: the same hour on preceding days in ``history``.

    A surge is an hour with at least ``min_events`` events and over ``factor`` times the mean count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history: DataFrame,
        days: int = 7,
        min_events: int = 10,
        factor: int = 3,
    ):
        self._days = days
        self._floor = min_events
        self._factor = factor
        self._usual = DatePartitionedLog(
            spark,
            application_path(spark, "usual-counts"),
            "hour_start TIMESTAMP, event_type STRING, week_count BIGINT",
            F.col("hour_start"),
            ["event_type"],
            slot=HOUR,
        )
        self._usual.append(
            self._usual_counts(history).repartitionByRange(*_HOUR_KEY), SNAPSHOT
        )
        self._known_types = materialize(
            history.select("event_type").distinct(), "known-types"
        )
        self._log = FlushLog(
            spark,
            path,
            "hour_start TIMESTAMP, event_type STRING, event_count BIGINT, week_count BIGINT, "
            "status STRING",
        )

    def start(self, messages: DataFrame, run_config: RunConfig) -> StreamingQuery:
        """Start the query, reclassifying an hour whenever its count increases."""
        totals = (
            parse_events(messages)
            .groupBy(floor_time("event_ts", HOUR).alias("hour_start"), "event_type")
            .agg(F.count("*").alias("event_count"))
        )
        return start_foreach_batch(totals, run_config, self._write, mode="update")

    def _write(self, batch_df: DataFrame, flush_id: FlushId) -> None:
        self._log.require_sole_writer(flush_id)
        # Collecting the affected hours evaluates the batch, which updates state even on replay.
        with cached(batch_df):
            self._log.append(
                self._entries(batch_df, self._usual.touched_slots(batch_df)), flush_id
            )

    def _usual_counts(self, history: DataFrame) -> DataFrame:
        return (
            compute_hourly_totals(history)
            .withColumn("days", F.explode(F.sequence(F.lit(1), F.lit(self._days))))
            .groupBy(
                add_micros("hour_start", F.col("days") * DAY).alias("hour_start"),
                "event_type",
            )
            .agg(F.sum("event_count").alias("week_count"))
        )

    def _entries(self, batch_df: DataFrame, hours: set[int]) -> DataFrame:
        count = F.col("event_count")
        is_surge = (count >= self._floor) & (
            count * self._days > F.col("week_count") * self._factor
        )
        status = (
            F.when(F.isnull("known"), "new_type")
            .when(is_surge, "surge")
            .otherwise("normal")
        )
        baseline = self._usual.read_slots(hours).join(batch_df, _HOUR_KEY, "left_semi")
        known_types = self._known_types.join(batch_df, "event_type", "left_semi")
        return (
            batch_df.join(baseline, _HOUR_KEY, "left")
            .join(known_types.withColumn("known", F.lit(True)), "event_type", "left")
            .fillna({"week_count": 0})
            .withColumn("status", status)
        )

    def read(self) -> DataFrame:
        """Return the latest status for each hour and event type."""
        latest = F.max(F.struct("event_count", "week_count", "status")).alias("latest")
        statuses = self._log.read().groupBy("hour_start", "event_type").agg(latest)
        return statuses.select("hour_start", "event_type", "latest.*")
