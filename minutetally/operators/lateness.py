"""How late events arrive, and what that means for those who read or limit the counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutetally.functions.times import DAY, MINUTE, SECOND, floor_time, micros_between
from minutetally.operators.counts import arrival_window, event_minute, minute_to_bucket
from minutetally.plans.quantiles import exact_quantile, with_cumulative_weights
from minutetally.plans.running import with_running_aggregates
from minutetally.storage import materialize

ALLOWANCES_MINUTES = (0, 1, 5, 15, 60, 360, 1440)


def compute_watermark_loss(
    events: DataFrame, allowances: Sequence[int] = ALLOWANCES_MINUTES
) -> DataFrame:
    """Count the events that a watermark on event time would drop, for each allowance in minutes.

    An event's mark is the greatest event time seen in earlier arrival windows. ``lost_capped``
    shows the loss if no event time is trusted beyond its own arrival, which keeps one clock that
    runs ahead from dragging the mark along.
    """
    times = materialize(events.select("arrival_ts", "event_ts"), "event-times")
    windows = times.groupBy(arrival_window()).agg(
        F.max("event_ts").alias("latest"),
        F.max(F.least("event_ts", "arrival_ts")).alias("latest_capped"),
    )
    marks = with_running_aggregates(
        windows,
        [],
        order=["window_start"],
        block=floor_time("window_start", DAY),
        before={
            "mark": (F.max, F.col("latest")),
            "capped_mark": (F.max, F.col("latest_capped")),
        },
    )
    # Once written, the marks are broadcast if they are small; if not, a busy window is split.
    marks = materialize(marks.select("window_start", "mark", "capped_mark"), "marks")
    behind = times.select(arrival_window(), "event_ts").join(marks, "window_start")
    losses = [
        F.struct(
            F.lit(minutes).alias("allowance_minutes"),
            F.count("*").alias("total_events"),
            *(
                F.count_if(micros_between("event_ts", mark) > minutes * MINUTE).alias(
                    name
                )
                for name, mark in (("lost", "mark"), ("lost_capped", "capped_mark"))
            ),
        )
        for minutes in allowances
    ]
    return behind.agg(F.array(*losses).alias("losses")).select(F.inline("losses"))


def compute_settle_times(events: DataFrame) -> DataFrame:
    """Tell when half, 95% and all of each minute's events had arrived, and in how many flushes."""
    arrivals = with_cumulative_weights(
        events.groupBy(event_minute(), "arrival_ts").count(),
        ["minute"],
        value="arrival_ts",
        weight=F.col("count"),
        block=floor_time("arrival_ts", SECOND),
    )
    settled = arrivals.groupBy("minute").agg(
        F.sum("count").alias("event_count"),
        exact_quantile("arrival_ts", 50).alias("half_at"),
        exact_quantile("arrival_ts", 95).alias("nearly_at"),
        F.max("arrival_ts").alias("complete_at"),
        F.count_distinct(floor_time("arrival_ts", MINUTE)).alias("flushes"),
    )
    return minute_to_bucket(settled)
