"""Downsample and normalize a counts table while preserving its totals."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutetally.functions.keys import bucket_start
from minutetally.functions.times import DAY, HOUR, SECOND, floor_time
from minutetally.operators.counts import to_counts_table, merge_aggregates
from minutetally.plans.salting import salt


def as_periods(table: DataFrame) -> DataFrame:
    """Convert a counts table to the downsampled schema, with every row at minute grain."""
    return table.select(
        F.lit("minute").alias("grain"),
        bucket_start().alias("period_start"),
        "event_type",
        "event_count",
        "created_at",
        "updated_at",
    )


def downsample(
    periods: DataFrame, hours_from: datetime, minutes_from: datetime
) -> DataFrame:
    """Roll up rows before ``hours_from`` by day, and the rest before ``minutes_from`` by hour.

    The result has the same schema as the input, so the job can be rerun as the cutoffs advance.
    """
    if hours_from > minutes_from:
        raise ValueError("hours_from must not be after minutes_from")
    if hours_from.timestamp() % (DAY // SECOND) or minutes_from.timestamp() % (
        HOUR // SECOND
    ):
        raise ValueError(
            "hours_from must be a UTC midnight and minutes_from a whole hour"
        )
    period_start = F.col("period_start")
    grain = F.col("grain")
    is_day = (period_start < hours_from) | (grain == "day")
    is_hour = (period_start < minutes_from) | (grain == "hour")
    return periods.groupBy(
        F.when(is_day, "day").when(is_hour, "hour").otherwise("minute").alias("grain"),
        F.when(is_day, floor_time(period_start, DAY))
        .when(is_hour, floor_time(period_start, HOUR))
        .otherwise(period_start)
        .alias("period_start"),
        "event_type",
    ).agg(*merge_aggregates())


def merge_spellings(table: DataFrame) -> DataFrame:
    """Merge types that differ only in case or surrounding spaces into their most frequent spelling.

    The join to the canonical spellings is salted to spread a skewed event type across many tasks.
    """
    normalized_type = F.lower(F.trim("event_type"))
    salted_rows = table.withColumns(
        {"plain": normalized_type, "salt": salt(table, "bucket")}
    )
    most_frequent_spelling = F.min(
        F.struct((-F.col("total")).alias("rank"), "event_type")
    )["event_type"]
    canonical_spellings = (
        salted_rows.groupBy("plain", "event_type")
        .agg(F.sum("event_count").alias("total"))
        .groupBy("plain")
        .agg(most_frequent_spelling.alias("event_type"))
        .join(salted_rows.select("plain", "salt").distinct(), "plain")
    )
    merged_counts = salted_rows.groupBy("bucket", "plain", "salt").agg(
        *merge_aggregates()
    )
    return to_counts_table(merged_counts.join(canonical_spellings, ["plain", "salt"]))
