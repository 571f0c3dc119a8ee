"""Streaming reconciliation of the producer log against the messages delivered to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutetally.functions.times import MINUTE, SECOND, floor_time, add_micros, utc_date
from minutetally.operators.events import parse_events
from minutetally.plans.caching import cached
from minutetally.plans.running import with_running_aggregates
from minutetally.sources.dated_log import DatePartitionedLog
from minutetally.sources.flush_log import FlushId, FlushLog
from minutetally.streaming.runs import RunConfig, start_foreach_batch

# Timestamp ties sort as interval start, arrival, interval end, making both bounds inclusive.
_OPENS, _ARRIVES, _CLOSES = -1, 0, 1


class DeliveryMatcher:
    """Counts arrivals matching each sent event's ID within an interval around its send time.

    A stream-stream join would need a watermark, which one skewed clock could advance, and reused
    IDs would match many-to-many. Instead, both streams are appended to the ``sightings`` log, and
    each flush recounts deliveries for the IDs and time ranges it affects. A recount never
    overcounts, so the maximum is correct regardless of which side arrives first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        early_minutes: int = 1,
        late_minutes: int = 10,
    ):
        self._early = early_minutes * MINUTE
        self._late = late_minutes * MINUTE
        self._sightings = DatePartitionedLog(
            spark,
            f"{path}/sightings",
            "event_id STRING, at TIMESTAMP, sent BOOLEAN, count BIGINT",
            F.col("at"),
            ["event_id"],
            slot=4 * MINUTE,
        )
        self._matches = FlushLog(
            spark,
            f"{path}/matches",
            "event_id STRING, event_ts TIMESTAMP, deliveries BIGINT, first_arrival TIMESTAMP",
        )

    def start(
        self, sent_events: DataFrame, messages: DataFrame, run_config: RunConfig
    ) -> StreamingQuery:
        """Start matching the stream of sent events against the stream of messages."""
        sent = sent_events.select("event_id", "event_ts", F.lit(True)).dropna()
        received = parse_events(messages).select("event_id", "arrival_ts", F.lit(False))
        return start_foreach_batch(
            sent.union(received).toDF("event_id", "at", "sent"), run_config, self._write
        )

    def _write(self, batch_df: DataFrame, flush_id: FlushId) -> None:
        observed = self._sightings.append_noting_slots(
            batch_df.groupBy(*batch_df.columns).count(), flush_id
        )
        new_records = self._sightings.read_flush(flush_id)
        slots = self._sightings.touched_slots(
            new_records, reach=self._early + self._late, noted=observed
        )
        history = self._sightings.read_slots(slots)
        # Deduplicate by ID and date so the join gets its own shuffle and can split skewed keys.
        event_ids = new_records.select("event_id", utc_date("at")).distinct()
        with cached(history.join(event_ids, "event_id", "left_semi")) as candidates:
            self._matches.append(self._recount(candidates), flush_id)

    def _recount(self, candidates: DataFrame) -> DataFrame:
        """Count arrivals in each interval as those after its start minus those after its end."""
        is_start = F.col("step") == _OPENS
        is_end = F.col("step") == _CLOSES
        steps = F.when(F.col("sent"), F.lit([_OPENS, _CLOSES])).otherwise(
            F.lit([_ARRIVES])
        )
        offset = F.when(is_start, -self._early).when(is_end, self._late).otherwise(0)
        sweep_points = candidates.withColumn("step", F.explode(steps)).withColumns(
            {
                "event_ts": F.when(F.col("sent"), F.col("at")),
                "at": add_micros("at", offset),
                "count": F.when(~F.col("sent"), F.col("count")),
            }
        )
        timeline = with_running_aggregates(
            sweep_points,
            ["event_id"],
            order=["at", "step"],
            block=floor_time("at", SECOND),
            after={
                "to_come": (F.sum, F.col("count")),
                "next_arrival": (F.min, F.when(F.col("step") == _ARRIVES, F.col("at"))),
            },
        )
        # An event logged by multiple flushes has duplicate boundary rows with identical values.
        later_arrivals = F.zeroifnull("to_come")
        deliveries = F.max(F.when(is_start, later_arrivals)) - F.max(
            F.when(is_end, later_arrivals)
        )
        return (
            timeline.filter(F.col("step") != _ARRIVES)
            .groupBy("event_id", "event_ts")
            .agg(
                deliveries.alias("deliveries"),
                F.when(deliveries > 0, F.min("next_arrival")).alias("first_arrival"),
            )
        )

    def read(self) -> DataFrame:
        """Return one row per sent event ID and timestamp, flagged ``overdue`` while unmatched."""
        return (
            self._matches.read()
            .groupBy("event_id", "event_ts")
            .agg(
                F.max("deliveries").alias("deliveries"),
                F.min("first_arrival").alias("first_arrival"),
            )
            .withColumn("overdue", F.col("deliveries") == 0)
        )
