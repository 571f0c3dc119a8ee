"""Robust baselines and level shift detection per event type.

Spark aggregates each event type into a small histogram or hourly series. The iterative algorithms
then use Python's arbitrary-precision integers, because ties must be detected exactly.
"""

from bisect import bisect_left, bisect_right
from datetime import datetime
from fractions import Fraction
from itertools import accumulate
from math import isqrt, sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutetally.functions.times import HOUR, micros_between, add_micros
from minutetally.operators.reports import between, compute_hourly_totals, hours_between
from minutetally.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_BASELINE_SCHEMA = (
    "rounds INT, kept BIGINT, removed BIGINT, mean_count DOUBLE, stddev_count DOUBLE"
)


def _sigma_clip(values: list[int], weights: list[int], num_stddevs: int) -> tuple:
    """Clip a sorted histogram until all values are within ``num_stddevs`` sigma of the mean."""
    prefix_sums = [
        [
            0,
            *accumulate(
                weight * value**power for value, weight in zip(values, weights)
            ),
        ]
        for power in range(3)
    ]
    low, high, iterations = 0, len(values), 0
    while True:
        n, total, sum_squares = (sums[high] - sums[low] for sums in prefix_sums)
        scaled_variance = n * sum_squares - total**2
        threshold = isqrt(num_stddevs**2 * scaled_variance)
        new_bounds = (
            bisect_left(values, total - threshold, low, high, key=n.__mul__),
            bisect_right(values, total + threshold, low, high, key=n.__mul__),
        )
        if new_bounds == (low, high):
            return (
                iterations,
                n,
                prefix_sums[0][-1] - n,
                total / n,
                sqrt(scaled_variance) / n,
            )
        (low, high), iterations = new_bounds, iterations + 1


def compute_robust_baselines(counts: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of each event type's minute counts.

    An event type with n events has at most sqrt(2n) distinct counts, bounding its histogram size.
    """
    if num_stddevs < 1:
        raise ValueError("deviations must be at least 1")

    @F.pandas_udf(_BASELINE_SCHEMA)
    def clip_udf(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            _sigma_clip(value.tolist(), weight.tolist(), num_stddevs)
            for value, weight in zip(values, weights)
        )

    return (
        counts.groupBy("event_type", "event_count")
        .count()
        .groupBy("event_type")
        .agg(
            F.sort_array(F.collect_list(F.struct("event_count", "count"))).alias(
                "histogram"
            )
        )
        .select(
            "event_type",
            clip_udf("histogram.event_count", "histogram.count").alias("baseline"),
        )
        .select("event_type", "baseline.*")
    )


def _segment_series(
    series: list[int], min_length: int, min_gain: Fraction
) -> list[dict]:
    """Split segments while doing so reduces their squared error by a fraction over ``min_gain``."""
    prefix_sums = [0, *accumulate(series)]
    prefix_squares = [0, *accumulate(value**2 for value in series)]
    pending, segments = [(0, len(series))], []
    while pending:
        low, high = pending.pop()
        length = high - low
        total = prefix_sums[high] - prefix_sums[low]
        # Errors and gains are scaled by the segment length and kept as exact integer ratios.
        error = length * (prefix_squares[high] - prefix_squares[low]) - total**2
        best_split, (best_gain, best_scale) = (
            None,
            (min_gain * error).as_integer_ratio(),
        )
        for split in range(low + min_length, high - min_length + 1):
            gain = (
                length * (prefix_sums[split] - prefix_sums[low]) - (split - low) * total
            ) ** 2
            scale = (split - low) * (high - split)
            if gain * best_scale > best_gain * scale:
                best_split = split
                best_gain = gain
                best_scale = scale
        if best_split is None:
            segments.append({"offset": low, "hours": length, "event_count": total})
        else:
            pending += [(low, best_split), (best_split, high)]
    return segments


def detect_level_shifts(
    counts: DataFrame,
    start: datetime,
    end: datetime,
    min_hours: int = 24,
    min_gain: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Segment each event type's hourly totals over a period at sustained changes in volume.

    Uses binary segmentation: each segment is split at the point that minimizes squared error,
    provided both parts span at least ``min_hours``. Ties resolve to the earliest split point.
    """
    period_hours = hours_between(start, end)

    @F.pandas_udf("ARRAY<STRUCT<offset: INT, hours: INT, event_count: BIGINT>>")
    def segment_udf(offsets: pd.Series, hourly_counts: pd.Series) -> pd.Series:
        sparse = (
            dict(zip(hour.tolist(), count.tolist()))
            for hour, count in zip(offsets, hourly_counts)
        )
        dense = (
            [totals.get(hour, 0) for hour in range(period_hours)] for totals in sparse
        )
        return pd.Series(
            [_segment_series(series, min_hours, min_gain) for series in dense]
        )

    offset = (micros_between(F.lit(start), "hour_start") / HOUR).cast("int")
    return (
        compute_hourly_totals(between(counts, start, end))
        .groupBy("event_type")
        .agg(
            F.collect_list(F.struct(offset.alias("offset"), "event_count")).alias(
                "series"
            )
        )
        .select(
            "event_type",
            F.inline_outer(segment_udf("series.offset", "series.event_count")),
        )
        .select(
            "event_type",
            add_micros(F.lit(start), F.col("offset") * HOUR).alias("segment_start"),
            "hours",
            "event_count",
        )
    )
