"""Approximate queries using compact sketches that can be merged across tasks, hours and runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutetally.functions.times import (
    HOUR,
    floor_time,
    micros_between,
    format_utc_hour,
)
from minutetally.operators.reports import explode_rollup_periods

# 2**15 HyperLogLog registers: a standard error of 0.6% in at most 32 KB.
_HLL_LOG_REGISTERS = 15

# KLL sketch size (k), which gives a rank error of about 0.07%.
_QUANTILE_SKETCH_SIZE = 4096

# Per-task sketches are merged into this many intermediate sketches before the final merge.
MERGE_SALT_BUCKETS = 256

# 16 bits per id, 6 of them set within one 64-bit word: about 0.4% false positives.
_IDS_PER_WORD = 4
_BITS_PER_ID = 6


def build_hourly_id_sketches(events_df: DataFrame) -> DataFrame:
    """Compute the exact event count and a HyperLogLog sketch of event ids for each hour.

    A high-volume hour has a partial sketch from every input task, so the merge runs in two stages.
    """
    # Hash the ids first, because the sketch ignores empty strings.
    id_sketch = F.hll_sketch_agg(F.xxhash64("event_id"), _HLL_LOG_REGISTERS)
    return (
        events_df.withColumn("lane", F.spark_partition_id() % MERGE_SALT_BUCKETS)
        .groupBy(floor_time("event_ts", HOUR).alias("hour"), "lane")
        .agg(F.count("*").alias("event_count"), id_sketch.alias("ids"))
        .groupBy("hour")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_union_agg("ids").alias("ids"),
        )
        .withColumn("hour", format_utc_hour("hour"))
    )


def estimate_distinct_ids(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct id counts per hour, day and overall from ``build_hourly_id_sketches``."""
    return (
        sketches_df.select("*", explode_rollup_periods("hour"))
        .groupBy("grain", "period")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_ids"),
        )
    )


def estimate_delay_quantiles(
    events_df: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the event-to-arrival delay per event type, in microseconds.

    A KLL sketch stores 64-bit values exactly, so each estimate is an observed delay.
    A high-volume type has a partial sketch from every input task, so the merge runs in two stages.
    """
    delay = micros_between("event_ts", "arrival_ts")
    merged_sketch = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    ranks = F.lit([percent / 100 for percent in percentiles])
    return (
        events_df.withColumn("lane", F.spark_partition_id() % MERGE_SALT_BUCKETS)
        .groupBy("event_type", "lane")
        .agg(
            F.count("*").alias("events"),
            F.kll_sketch_agg_bigint(delay, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("event_type")
        .agg(
            F.sum("events").alias("event_count"),
            F.kll_sketch_get_quantile_bigint(merged_sketch, ranks).alias("delays"),
        )
        .withColumns(
            {
                f"p{percent}_us": F.col("delays")[i]
                for i, percent in enumerate(percentiles)
            }
        )
        .drop("delays")
    )


def _bloom_hash_columns(num_words: Column) -> list[Column]:
    """Return the Bloom filter word index (``word``) and bit mask (``bits``) for an event id."""
    # Each 6-bit slice of a second hash selects one of the word's 64 bit positions.
    positions = (
        f"shiftright(xxhash64(event_id, 'bits'), {6 * n}) & 63"
        for n in range(_BITS_PER_ID)
    )
    bit_mask = F.expr(
        " | ".join(f"shiftleft(1L, int({position}))" for position in positions)
    )
    return [
        F.pmod(F.xxhash64("event_id"), num_words).alias("word"),
        bit_mask.alias("bits"),
    ]


def _all_bits_set() -> Column:
    return F.col("set_bits").bitwiseAND(F.col("bits")).eqNullSafe(F.col("bits"))


def build_bloom_filter(events_df: DataFrame, capacity: int) -> DataFrame:
    """Build a blocked Bloom filter for up to ``capacity`` ids, as a table of 64-bit words.

    As a table, it is built, stored and probed in parallel and never has to fit on one machine.
    """
    num_words = F.lit(capacity // _IDS_PER_WORD + 1).cast("bigint")
    return (
        events_df.select(*_bloom_hash_columns(num_words))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("set_bits"))
        .withColumn("words", num_words)
    )


def probe_bloom_filter(
    candidates_df: DataFrame, bloom_filter_df: DataFrame
) -> DataFrame:
    """Test each distinct ``event_id`` against a filter from ``build_bloom_filter``.

    ``maybe_seen`` can have false positives but no false negatives.
    """
    size_row = bloom_filter_df.select("words").first()
    return (
        candidates_df.select("event_id")
        .dropna()
        .distinct()
        .select(
            "event_id", *_bloom_hash_columns(F.lit(size_row.words if size_row else 1))
        )
        .join(bloom_filter_df, "word", "left")
        .select("event_id", _all_bits_set().alias("maybe_seen"))
    )
