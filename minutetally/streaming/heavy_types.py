"""Estimate the most frequent event types in a stream using bounded memory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutetally.operators.events import parse_events
from minutetally.operators.sketches import MERGE_SALT_BUCKETS
from minutetally.sources.flush_log import FlushLog
from minutetally.streaming.runs import RunConfig, start_log_sink

# Spark's frequent-items sketch has an error bound of this factor * total events / tracked items.
_SKETCH_ERROR = 3.5


class HeavyHitters:
    """Reports every type with at least ``share`` of all events, with counts within ``tolerance``.

    Both are fractions of the total; types below ``share - tolerance`` are never reported. Each task
    builds a Misra-Gries sketch sized by ``tolerance`` alone. Sketches are merged into a fixed
    number of salt buckets, the only streaming state, so no task has to merge every task's sketch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        share: float = 0.005,
        tolerance: float = 0.001,
    ):
        if not 0 < tolerance < share:
            raise ValueError("tolerance must lie between 0 and share")
        self._cutoff = share - tolerance / 2
        self._candidates = math.ceil(1 / (share - tolerance))
        self._tracked = max(math.ceil(2 * _SKETCH_ERROR / tolerance), self._candidates)
        self._log = FlushLog(
            spark, path, "event_type STRING, approx_count BIGINT, total_events BIGINT"
        )

    def start(self, messages: DataFrame, run_config: RunConfig) -> StreamingQuery:
        """Start the query, writing the current heavy hitters on every flush."""
        sketch = F.call_function(
            "approx_top_k_accumulate", "event_type", F.lit(self._tracked)
        )
        salted_sketches = (
            parse_events(messages)
            .withColumn("lane", F.spark_partition_id() % MERGE_SALT_BUCKETS)
            .groupBy("lane")
            .agg(sketch.alias("sketch"), F.count("*").alias("events"))
        )
        return start_log_sink(
            salted_sketches, run_config, self._log, self._entries, mode="complete"
        )

    def _entries(self, salted_sketches: DataFrame) -> DataFrame:
        merged_sketch = F.call_function(
            "approx_top_k_combine", "sketch", F.lit(self._tracked)
        )
        top_k = F.call_function(
            "approx_top_k_estimate", merged_sketch, F.lit(self._candidates)
        )
        # Group by a constant so that empty input yields no rows rather than a missing sketch.
        summary = salted_sketches.groupBy(F.lit(True)).agg(
            top_k.alias("top"), F.sum("events").alias("total_events")
        )
        candidates = summary.select(
            F.inline("top").alias("event_type", "approx_count"), "total_events"
        )
        return candidates.filter(
            F.col("approx_count") >= self._cutoff * F.col("total_events")
        )

    def read(self) -> DataFrame:
        """Return the heavy hitters from the latest flush."""
        return self._log.read_latest()
