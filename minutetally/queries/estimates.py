"""Approximate queries based on sketches or trained models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from minutetally.models.forecast import backtest_day
from minutetally.models.incidents import score_hours
from minutetally.models.nowcast import nowcast_totals
from minutetally.models.profiles import cluster_profiles
from minutetally.models.unshift import backtest_restoration
from minutetally.operators import sketches
from minutetally.operators.reports import between
from minutetally.queries.reports import PERIOD_END, PERIOD_START
from minutetally.sources.tables import read_table, read_topic_events
from minutetally.storage import scratch_path, write_table

FORECAST_DAY = datetime(2024, 3, 9, tzinfo=UTC)
NOWCAST_START = datetime(2024, 3, 10, tzinfo=UTC)
NOWCAST_END = datetime(2024, 3, 10, 11, tzinfo=UTC)
VERDICT_CUT = datetime(2024, 3, 8, tzinfo=UTC)


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly ID sketches and estimate distinct IDs per hour, per day and overall."""
    sketches_df = sketches.build_hourly_id_sketches(read_topic_events(spark, data_dir))
    return sketches.estimate_distinct_ids(
        write_table(sketches_df, scratch_path(spark, "id-sketches"))
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of event-to-arrival delay for each event type."""
    return sketches.estimate_delay_quantiles(read_topic_events(spark, data_dir))


def approx_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of counted IDs and find the logged events that are safe to resend."""
    capacity = read_table(spark, data_dir, "topic_messages").count()
    bloom_filter_df = sketches.build_bloom_filter(
        read_topic_events(spark, data_dir), capacity
    )
    stored_filter_df = write_table(bloom_filter_df, scratch_path(spark, "id-filter"))
    return sketches.probe_bloom_filter(
        read_table(spark, data_dir, "sent_events"), stored_filter_df
    )


def restore_shifted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate true minute counts from the topic's compat-mode counts and compare with actuals."""
    return backtest_restoration(read_table(spark, data_dir, "topic_messages"))


def forecast_hourly_counts(
    spark: SparkSession, data_dir: str, day: datetime = FORECAST_DAY
) -> DataFrame:
    """Forecast hourly counts per type for ``day`` from the prior week and compare with actuals."""
    return backtest_day(read_table(spark, data_dir, "stored_counts"), day)


def nowcast_bucket_totals(
    spark: SparkSession,
    data_dir: str,
    start: datetime = NOWCAST_START,
    end: datetime = NOWCAST_END,
) -> DataFrame:
    """Model late-arriving events to predict each bucket's final total from its first flush."""
    return nowcast_totals(read_topic_events(spark, data_dir), start, end)


def cluster_daily_profiles(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Group event types into four clusters by their time-of-day activity profiles."""
    return cluster_profiles(
        between(read_table(spark, data_dir, "stored_counts"), start, end)
    )


def detect_incidents(
    spark: SparkSession, data_dir: str, cut: datetime = VERDICT_CUT
) -> DataFrame:
    """Train on labeled hours before ``cut`` and predict each later hour's incident probability."""
    reviews_df = read_table(spark, data_dir, "reviewed_hours")
    return score_hours(reviews_df, read_table(spark, data_dir, "stored_counts"), cut)
