"""Time series operators on sparse per-minute counts, where a missing minute counts as 0.

To avoid sending a skewed event type to a single task, window functions run on time blocks of each
type's history. Each block includes copies of the preceding rows that it needs for its lookback.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from minutetally.functions.keys import bucket_start
from minutetally.functions.times import DAY, MINUTE, floor_div, periods_since_epoch
from minutetally.plans.running import with_running_aggregates
from minutetally.schemas import KEY_COLUMNS

_MINUTES_PER_DAY = DAY // MINUTE


def with_epoch_minute(counts_df: DataFrame) -> DataFrame:
    """Select the keys and counts, and add each bucket's ``minute`` since the epoch."""
    minute = periods_since_epoch(bucket_start(), MINUTE)
    return counts_df.select(*KEY_COLUMNS, "event_count", minute.alias("minute"))


def split_into_blocks(
    counts_df: DataFrame, block_minutes: int, lead_in: int, lead_out: int = 0
) -> DataFrame:
    """Split the output of ``with_epoch_minute`` into blocks of ``block_minutes`` minutes.

    Each block also includes copies of the rows up to ``lead_in`` minutes before it and ``lead_out``
    minutes after it. ``own`` is false for these overlap rows.
    """
    minute = F.col("minute")
    block_ids = F.sequence(
        floor_div(minute - lead_out, block_minutes),
        floor_div(minute + lead_in, block_minutes),
    )
    return (
        with_epoch_minute(counts_df)
        .withColumn("block", F.explode(block_ids))
        .withColumn("own", F.col("block") == floor_div(minute, block_minutes))
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy("event_type", "block").orderBy("minute")


def compute_moving_counts(
    counts_df: DataFrame, window_sizes: tuple[int, ...] = (5, 60)
) -> DataFrame:
    """Compute each event type's rolling sums over ``window_sizes`` minutes and day-to-date sum."""
    blocks_df = split_into_blocks(
        counts_df, _MINUTES_PER_DAY, lead_in=max(window_sizes) - 1
    )
    day_window = _block_window()
    totals = {
        f"last_{size}": F.sum("event_count").over(day_window.rangeBetween(1 - size, 0))
        for size in window_sizes
    }
    totals["day_to_date"] = F.sum(F.when(F.col("own"), F.col("event_count"))).over(
        day_window
    )
    return (
        blocks_df.withColumns(totals)
        .filter("own")
        .select(*KEY_COLUMNS, "event_count", *totals)
    )


def compute_smoothed_rates(counts_df: DataFrame, weight: float = 0.1) -> DataFrame:
    """Compute each type's exponential moving average, with smoothing factor ``weight`` per minute.

    The recurrence is expressed as a running sum of counts scaled by powers of the decay. The
    lookback extends until the decay is below 2**-120, where even the largest 64-bit count is
    negligible in double precision, so the result matches a single pass over the whole series.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie between 0 and 1")
    decay = 1 - weight
    lookback = math.ceil(-120 / math.log2(decay))
    block_minutes = 5 * lookback
    blocks_df = split_into_blocks(counts_df, block_minutes, lead_in=lookback)
    window = _block_window()
    scale = F.pow(F.lit(decay), F.col("minute") - F.col("block") * block_minutes)
    ema = weight * scale * F.sum(F.col("event_count") / scale).over(window)
    return (
        blocks_df.withColumn("smoothed", ema)
        .filter("own")
        .select(*KEY_COLUMNS, "event_count", "smoothed")
    )


def detect_spikes(
    counts_df: DataFrame, min_count: int = 20, factor: int = 5, lookback: int = 60
) -> DataFrame:
    """Find runs of consecutive spike minutes for each event type.

    A minute is a spike if its count is at least ``min_count`` and exceeds ``factor`` times the mean
    of the preceding ``lookback`` minutes.
    """
    blocks_df = split_into_blocks(counts_df, _MINUTES_PER_DAY, lead_in=lookback)
    day_window = _block_window()
    count = F.col("event_count")
    preceding_sum = F.zeroifnull(
        F.sum(count).over(day_window.rangeBetween(-lookback, -1))
    )
    decimal_type = "decimal(20, 0)"
    exceeds_threshold = (
        count.cast(decimal_type) * lookback
        > F.col("preceding").cast(decimal_type) * factor
    )
    segments_df = (
        blocks_df.withColumn("preceding", preceding_sum)
        .filter(F.col("own") & (count >= min_count) & exceeds_threshold)
        .withColumn("run", F.col("minute") - F.row_number().over(day_window))
        .groupBy("event_type", "block", "run")
        .agg(
            F.min("bucket").alias("first_bucket"),
            F.max("bucket").alias("last_bucket"),
            F.sum(count).alias("event_count"),
            F.max(count).alias("peak_count"),
            F.min("minute").alias("start"),
            (F.max("minute") + 1).alias("end"),
        )
    )
    # Only segments that start or end at midnight (at most two a day) can merge across blocks.
    start, end = F.col("start"), F.col("end")
    interior_block = F.when(
        (start % _MINUTES_PER_DAY != 0) & (end % _MINUTES_PER_DAY != 0), F.col("block")
    )
    merge_window = Window.partitionBy("event_type", "inside").orderBy(start)
    return (
        segments_df.withColumn("inside", interior_block)
        .withColumn("episode", end - F.sum(end - start).over(merge_window))
        .groupBy("event_type", "inside", "episode")
        .agg(
            F.min("first_bucket").alias("first_bucket"),
            F.max("last_bucket").alias("last_bucket"),
            F.sum(count).alias("event_count"),
            F.max("peak_count").alias("peak_count"),
        )
        .drop("inside", "episode")
    )


def _instant(minute_col: str) -> Column:
    return F.timestamp_micros(F.col(minute_col) * MINUTE).alias(minute_col)


def find_inactivity_gaps(counts_df: DataFrame, min_minutes: int = 60) -> DataFrame:
    """Find each type's gaps of at least ``min_minutes``, and count other types' events in them.

    No such gap fits inside a slot of ``min_minutes``, so only each slot's first and last minute are
    compared. ``other_events`` is the difference between the running totals at the gap's boundaries.
    """
    minutes_df = with_epoch_minute(counts_df)
    slot_window = Window.partitionBy("event_type").orderBy("slot")
    gap_keys = ["event_type", "gap_start", "gap_end"]
    boundaries_df = (
        minutes_df.groupBy(
            "event_type", floor_div(F.col("minute"), min_minutes).alias("slot")
        )
        .agg(F.min("minute").alias("first"), (F.max("minute") + 1).alias("gap_start"))
        .withColumn("gap_end", F.lead("first").over(slot_window))
        .filter(F.col("gap_end") - F.col("gap_start") >= min_minutes)
        .select(*gap_keys, F.explode(F.array("gap_start", "gap_end")).alias("minute"))
    )
    running_totals_df = with_running_aggregates(
        minutes_df.groupBy("minute").agg(F.sum("event_count").alias("total")),
        [],
        order=["minute"],
        block=floor_div(F.col("minute"), _MINUTES_PER_DAY),
        before={"earlier": (F.sum, F.col("total"))},
    )
    # The gap excludes the type's active minutes on either side of it.
    is_gap_start = F.col("minute") == F.col("gap_start")
    signed_total = F.when(
        F.col("opens"), -F.zeroifnull("earlier") - F.col("total")
    ).otherwise(F.col("earlier"))
    return (
        boundaries_df.withColumns(
            {
                "opens": is_gap_start,
                "minute": F.col("minute") - is_gap_start.cast("int"),
            }
        )
        .join(running_totals_df, "minute")
        .groupBy(*gap_keys)
        .agg(F.sum(signed_total).alias("other_events"))
        .select(
            "event_type",
            _instant("gap_start"),
            _instant("gap_end"),
            (F.col("gap_end") - F.col("gap_start")).alias("silent_minutes"),
            "other_events",
        )
    )
