"""Late-event policies: revise past totals, or publish once and send late events to a side table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutetally import schemas
from minutetally.functions.times import MINUTE, floor_time, minutes_between, add_micros
from minutetally.operators.counts import (
    arrival_window,
    count_by_type,
    event_minute,
    minute_to_bucket,
)
from minutetally.operators.events import EVENT_COLUMNS, parse_events
from minutetally.plans.caching import cached
from minutetally.schemas import KEY_COLUMNS
from minutetally.sources.flush_log import FlushId, FlushLog
from minutetally.streaming.runs import RunConfig, start_foreach_batch, start_log_sink
from minutetally.streaming.windows import END_OF_INPUT


class RevisionLog:
    """Maintains running totals that never expire and logs every revision caused by late events.

    Totals are kept in streaming state, so a batch updates only its own keys regardless of history
    size. Messages must be in arrival order, but a batch boundary may fall inside a window.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = FlushLog(
            spark,
            path,
            "bucket STRING, event_type STRING, window_start TIMESTAMP, minutes_late BIGINT, "
            "added BIGINT, total BIGINT",
        )

    def start(self, messages: DataFrame, config: RunConfig) -> StreamingQuery:
        """Count events per key (null window) and per late window in a single aggregation."""
        window = F.col("window_start")
        null_window = F.lit(None).cast("timestamp")
        target_windows = F.when(
            window > F.col("minute"), F.array(null_window, window)
        ).otherwise(F.array(null_window))
        counts_df = (
            parse_events(messages)
            .select(event_minute(), "event_type", arrival_window())
            .withColumn("window_start", F.explode(target_windows))
            .groupBy("minute", "event_type", "window_start")
            .count()
        )
        return start_log_sink(counts_df, config, self._log, self._entries)

    @staticmethod
    def _entries(updated_df: DataFrame) -> DataFrame:
        """Derive running totals by subtracting later windows from each key's null-window total."""
        count = F.col("count")
        window_spec = (
            Window.partitionBy("minute", "event_type")
            .orderBy(F.desc_nulls_first("window_start"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        total = F.sum(F.when(F.isnull("window_start"), count).otherwise(-count)).over(
            window_spec
        )
        revision_cols = {
            "minutes_late": minutes_between("minute", "window_start"),
            "added": F.when(F.isnotnull("window_start"), count),
            "total": F.coalesce(total, count),
        }
        return minute_to_bucket(updated_df.withColumns(revision_cols))

    def totals(self) -> DataFrame:
        """Return the current total for each key."""
        return (
            self._log.read()
            .groupBy(*KEY_COLUMNS)
            .agg(F.max("total").alias("event_count"))
        )

    def read(self) -> DataFrame:
        """Return the increment and running total for each key and late arrival window."""
        return (
            self._log.read()
            .filter(F.col("minutes_late") > 0)
            .groupBy(*KEY_COLUMNS, "window_start", "minutes_late")
            .agg(F.max("added").alias("added"), F.max("total").alias("total"))
        )


class LateEventRouter:
    """Publishes each minute once, after a grace period, and routes late events to a side table.

    Minutes close on an arrival-time watermark, because one skewed producer clock could advance an
    event-time watermark by years. Each flush carries the counts of open minutes over to the next,
    so its cost does not grow with history. An event that the source delivers after its minute has
    closed is also late, regardless of its arrival timestamp.
    """

    def __init__(self, spark: SparkSession, path: str, grace_minutes: int = 10):
        self._open_for = (grace_minutes + 1) * MINUTE
        self._late = FlushLog(
            spark, f"{path}/late", f"arrival_ts TIMESTAMP, {schemas.EVENTS}"
        )
        self._counts = FlushLog(
            spark,
            f"{path}/counts",
            "minute TIMESTAMP, event_type STRING, on_time BIGINT, arrival_ts TIMESTAMP, "
            "published BOOLEAN",
        )

    def start(self, messages: DataFrame, config: RunConfig) -> StreamingQuery:
        """Start counting on-time events and routing late events to the side table."""
        if self._counts.has(END_OF_INPUT):
            raise RuntimeError("these minutes have been published for good")
        events_df = parse_events(messages).select("arrival_ts", *EVENT_COLUMNS)
        return start_foreach_batch(events_df, config, self._write)

    def _deadline(self, time_column: str) -> Column:
        return add_micros(floor_time(time_column, MINUTE), self._open_for)

    def _write(self, batch_df: DataFrame, flush_id: FlushId) -> None:
        self._counts.require_sole_writer(flush_id)
        # Counts are written last, so a replayed batch can be skipped if its counts already exist.
        if self._counts.has(flush_id):
            return
        # Union carried-over counts into the batch as null-ID events, so each is read only once.
        previous_df = self._counts.read_previous(flush_id).withColumnRenamed(
            "minute", "event_ts"
        )
        pending_df = self._still_open(previous_df, ~F.col("published"))
        new_events_df = batch_df.withColumn("on_time", F.lit(1))
        is_new = F.isnotnull("event_id")
        with cached(
            new_events_df.unionByName(pending_df, allowMissingColumns=True)
        ) as combined_df:
            previous_watermark, watermark = self._clocks(combined_df, is_new)
            effective_arrival = F.greatest("arrival_ts", previous_watermark)
            is_late = is_new & (effective_arrival >= self._deadline("event_ts"))
            self._late.append(combined_df.filter(is_late), flush_id)
            counts_df = (
                self._still_open(combined_df, ~is_late)
                .groupBy(event_minute(), "event_type")
                .agg(
                    F.sum("on_time").alias("on_time"),
                    F.max("arrival_ts").alias("arrival_ts"),
                )
                .withColumn("published", watermark >= self._deadline("minute"))
            )
            self._counts.append(counts_df, flush_id)

    @staticmethod
    def _clocks(df: DataFrame, is_new: Column) -> list[Column]:
        """Return the max arrival time before and after the batch, as literals both writes share."""
        arrival_micros = F.unix_micros("arrival_ts")
        watermarks = df.agg(
            F.max(F.when(~is_new, arrival_micros)), F.max(arrival_micros)
        ).first()
        return [
            F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in watermarks
        ]

    @staticmethod
    def _still_open(df: DataFrame, is_open: Column) -> DataFrame:
        """Null out closed rows but keep ``arrival_ts``, so the watermark survives aggregation."""
        masked_cols = ("event_ts", "event_type", "on_time")
        return df.select(
            "arrival_ts", *(F.when(is_open, df[c]).alias(c) for c in masked_cols)
        )

    def close(self) -> None:
        """Publish all open minutes. Call after the input has ended and the job has stopped."""
        pending_df = self._counts.read_latest().filter(~F.col("published"))
        self._counts.append(
            pending_df.withColumn("published", F.lit(True)), END_OF_INPUT
        )

    def published(self) -> DataFrame:
        """Return the on-time counts published so far, as one immutable row per key."""
        counts_df = self._counts.read().filter("published")
        return minute_to_bucket(counts_df.select("minute", "event_type", "on_time"))

    def late_events(self) -> DataFrame:
        """Return the late events from the side table."""
        return self._late.read().drop("writer", "flush")

    def read(self) -> DataFrame:
        """Return the published count and late-event count for each key."""
        late_counts_df = count_by_type(self.late_events()).withColumnRenamed(
            "event_count", "late"
        )
        return self.published().join(late_counts_df, KEY_COLUMNS, "full").fillna(0)
