"""Count events by minute and type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutetally.functions.keys import minute_bucket, row_key
from minutetally.functions.times import MINUTE, floor_time
from minutetally.schemas import KEY_COLUMNS


def event_minute() -> Column:
    """Truncate event time to the minute. Jobs group by it and format the bucket once per group."""
    return floor_time("event_ts", MINUTE).alias("minute")


def arrival_window() -> Column:
    """Return the start of the one-minute window in which a message arrived."""
    return floor_time("arrival_ts", MINUTE).alias("window_start")


def minute_to_bucket(df: DataFrame) -> DataFrame:
    """Convert the ``minute`` column to ``bucket``, preserving column order."""
    return df.withColumn("minute", minute_bucket("minute")).withColumnRenamed(
        "minute", "bucket"
    )


def count_by_minute(events: DataFrame) -> DataFrame:
    """Count events by ``minute`` and type. Hot keys are partially aggregated before the shuffle."""
    return events.groupBy(event_minute(), "event_type").agg(
        F.count("*").alias("event_count")
    )


def count_by_type(events: DataFrame) -> DataFrame:
    """Count events by ``bucket`` and type."""
    return minute_to_bucket(count_by_minute(events))


def count_by_arrival_window(events: DataFrame) -> DataFrame:
    """Count events by arrival window, bucket and type, with one row per group regardless of size."""
    grouped = events.groupBy(arrival_window(), event_minute(), "event_type")
    return minute_to_bucket(grouped.agg(F.count("*").alias("event_count")))


def group_by_bucket(events: DataFrame) -> DataFrame:
    """Collect the type of every event into a sorted array per arrival window and bucket.

    Only one count per type is shuffled and collected; the array is expanded last, in the output
    row. It has one element per event, so prefer ``count_by_arrival_window`` if counts are enough.
    """
    counts_by_type = events.groupBy(
        arrival_window(), event_minute(), "event_type"
    ).count()
    sorted_counts = F.sort_array(F.collect_list(F.struct("event_type", "count")))
    repeated_types = F.transform(
        sorted_counts,
        lambda entry: F.array_repeat(entry["event_type"], entry["count"].cast("int")),
    )
    grouped = counts_by_type.groupBy("window_start", "minute").agg(
        F.flatten(repeated_types).alias("event_types"),
        F.sum("count").alias("event_count"),
    )
    return minute_to_bucket(grouped)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(condition, value).otherwise(0))


def merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several rows of a counts table into one."""
    return [
        F.sum("event_count").alias("event_count"),
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
    ]


def to_counts_table(df: DataFrame) -> DataFrame:
    """Select the columns of a counts table, deriving the row key."""
    return df.select(
        row_key().alias("row_key"),
        *KEY_COLUMNS,
        "event_count",
        "created_at",
        "updated_at"
    )
