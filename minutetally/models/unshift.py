"""Estimate the true per-minute counts for a table written with compat-mode timestamp parsing.

Compat mode parses a six-digit fraction as milliseconds, which adds a delay uniformly distributed
over 1,000 seconds to each event. The stored series is therefore the true series convolved with an
18-minute kernel. Richardson-Lucy deconvolution recovers it as far as the noise allows.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutetally.functions.times import MINUTE
from minutetally.functions.timestamps import ParseMode, parse_timestamp
from minutetally.operators.counts import event_minute, minute_to_bucket
from minutetally.operators.events import is_valid_event, parse_messages
from minutetally.operators.series import split_into_blocks, with_epoch_minute
from minutetally.plans.fences import prevent_filter_pushdown
from minutetally.plans.shipping import register_pickle_by_value
from minutetally.schemas import KEY_COLUMNS
from minutetally.session import get_shuffle_partitions
from minutetally.storage import materialize

register_pickle_by_value(__name__)

_BLOCK_MINUTES = 1440
_SMOOTH_STEPS = 3
_MIN_IMPROVEMENT = 0.005

# In units of Poisson noise: the mean squared residual that indicates a poor fit, and the residual
# that indicates a peak.
_NOISE_THRESHOLD = 2.0
_PEAK_THRESHOLD = 3.0

# Maximum fraction of events in unexplained peaks for a series to be classified as shifted.
_MAX_PEAK_SHARE = 0.1

_RESTORED_SCHEMA = (
    "offset ARRAY<BIGINT>, estimated_count ARRAY<DOUBLE>, looks_shifted BOOLEAN"
)


def shift_kernel() -> np.ndarray:
    """Return the probabilities that compat parsing shifts an event by 0, 1, ... 17 minutes."""
    second_of_minute, delay_seconds, carry = np.ogrid[:60, :1000, :2]
    frequencies = np.bincount(
        ((second_of_minute + delay_seconds + carry) // 60).ravel()
    )
    return frequencies / frequencies.sum()


def _redistribute_counts(
    observed: np.ndarray, rates: np.ndarray, kernel: np.ndarray
) -> np.ndarray:
    """Distribute each count over its possible source minutes (one Richardson-Lucy update)."""
    expected = np.convolve(rates, kernel)
    ratio = np.divide(
        observed, expected, out=np.zeros_like(observed), where=expected > 0
    )
    return rates * np.correlate(ratio, kernel)


def _anscombe_residuals(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return residuals on the Anscombe scale, where Poisson noise has unit variance."""
    return 2 * (np.sqrt(observed + 0.375) - np.sqrt(expected + 0.375))


def _deconvolve_rates(observed: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Run a few global Richardson-Lucy updates, then refine only near errors above the noise level.

    Iteration stops when the excess error reaches zero or stops improving.
    """
    rates = np.correlate(observed, kernel)
    previous_error = np.inf
    for _ in range(_SMOOTH_STEPS):
        rates = _redistribute_counts(observed, rates, kernel)
    while True:
        residuals = _anscombe_residuals(observed, np.convolve(rates, kernel))
        excess_error = np.maximum(
            np.correlate(residuals**2, kernel) - _NOISE_THRESHOLD, 0
        )
        if not 0 < excess_error.sum() < (1 - _MIN_IMPROVEMENT) * previous_error:
            return rates
        update_mask = (
            np.convolve(excess_error, np.ones(2 * len(kernel) - 1), "same") > 0
        )
        rates = np.where(
            update_mask, _redistribute_counts(observed, rates, kernel), rates
        )
        previous_error = excess_error.sum()


def _is_shifted(observed: np.ndarray, expected: np.ndarray) -> bool:
    peaks = _anscombe_residuals(observed, expected) > _PEAK_THRESHOLD
    return bool((observed - expected)[peaks].sum() <= _MAX_PEAK_SHARE * observed.sum())


def _restore_blocks(offsets: pd.Series, counts: pd.Series) -> pd.DataFrame:
    """Deconvolve each block. Margins are used only for fitting, to avoid double counting."""
    kernel, restored = shift_kernel(), []
    for offset, count in zip(offsets, counts):
        start = offset.min() - 2 * len(kernel)
        stop = offset.max() + 2 * len(kernel)
        in_block = (offset >= 0) & (offset < _BLOCK_MINUTES)
        observed = np.bincount(offset - start, count, stop - start)
        block_counts = np.bincount(offset - start, count * in_block, stop - start)
        rates = _deconvolve_rates(observed, kernel)
        is_shifted = _is_shifted(observed, np.convolve(rates, kernel))
        estimate = (
            _redistribute_counts(block_counts, rates, kernel)
            if is_shifted
            else block_counts
        )
        source_indices = np.flatnonzero(np.correlate(block_counts, kernel))
        restored.append((source_indices + start, estimate[source_indices], is_shifted))
    return pd.DataFrame(
        restored, columns=["offset", "estimated_count", "looks_shifted"]
    )


def restore_history(
    counts: DataFrame, margin_minutes: int = 60, min_count: int = 1
) -> DataFrame:
    """Return the ``stored_count`` and deconvolved ``estimated_count`` per minute and event type.

    The result has a row for every possible source minute of a stored event. Estimates are
    non-negative and preserve each event type's total. Counts below ``min_count`` are dropped as
    corrupt. Each event type and day is restored independently, with ``margin_minutes`` of overlap
    with adjacent days. ``looks_shifted`` is false for days with peaks too sharp for the shift
    kernel to explain. Those were probably parsed correctly, so their counts are left unchanged.
    """
    valid_counts = counts.where(F.col("event_count") >= min_count)
    # Marked nondeterministic only to prevent the optimizer from evaluating the UDF twice.
    restore_udf = F.pandas_udf(_restore_blocks, _RESTORED_SCHEMA).asNondeterministic()
    block_start = F.col("block") * _BLOCK_MINUTES
    entry = F.struct((F.col("minute") - block_start).alias("offset"), "event_count")
    estimates = (
        split_into_blocks(
            valid_counts,
            _BLOCK_MINUTES,
            lead_in=margin_minutes,
            lead_out=margin_minutes,
        )
        # Blocks are small but CPU-intensive, so prevent AQE from coalescing their partitions.
        .repartition(get_shuffle_partitions(counts.sparkSession), "event_type", "block")
        .groupBy("event_type", "block")
        .agg(F.collect_list(entry).alias("series"))
        .withColumn("restored", restore_udf("series.offset", "series.event_count"))
        .select(
            "*", F.inline(F.arrays_zip("restored.offset", "restored.estimated_count"))
        )
        .withColumn("minute", block_start + F.col("offset"))
        .select("minute", "event_type", "estimated_count", "restored.looks_shifted")
    )
    combined = (
        estimates.unionByName(with_epoch_minute(valid_counts), allowMissingColumns=True)
        .groupBy("minute", "event_type")
        .agg(
            F.zeroifnull(F.sum("event_count")).alias("stored_count"),
            F.zeroifnull(F.sum("estimated_count")).alias("estimated_count"),
            F.coalesce(F.bool_and("looks_shifted"), F.lit(False)).alias(
                "looks_shifted"
            ),
        )
    )
    return minute_to_bucket(
        combined.withColumn("minute", F.timestamp_micros(F.col("minute") * MINUTE))
    )


def backtest_restoration(messages: DataFrame) -> DataFrame:
    """Compare shifted, restored and true counts for messages that are valid in both parse modes."""
    compat_ts = parse_timestamp(F.col("timestamp_text"), ParseMode.COMPAT)
    events = prevent_filter_pushdown(
        parse_messages(messages).withColumn("compat_ts", compat_ts), "compat_ts"
    )
    counts = (
        events.where(is_valid_event() & F.isnotnull("compat_ts"))
        .selectExpr(
            "event_type",
            "stack(2, compat_ts, true, event_ts, false) (event_ts, shifted)",
        )
        .groupBy(event_minute(), "event_type")
        .agg(
            F.count_if("shifted").alias("event_count"),
            F.count_if(~F.col("shifted")).alias("true_count"),
        )
    )
    counts = materialize(minute_to_bucket(counts), "both-readings")
    restored = restore_history(counts.drop("true_count"))
    return restored.join(counts.drop("event_count"), KEY_COLUMNS, "left").select(
        *KEY_COLUMNS,
        F.col("stored_count").alias("shifted_count"),
        F.zeroifnull("true_count").alias("true_count"),
        "estimated_count",
    )
