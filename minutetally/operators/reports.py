"""Reports that aggregate a counts table by hour, day and event type."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutetally.functions.keys import (
    DAY_LENGTH,
    HOUR_LENGTH,
    datetime_to_bucket,
    bucket_start,
)
from minutetally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    add_micros,
    parse_utc_timestamp,
)
from minutetally.operators.counts import sum_where
from minutetally.plans.salting import with_group_aggregates
from minutetally.schemas import DOCUMENTED_TYPES
from minutetally.storage import materialize


def between(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter to buckets from ``start`` (inclusive) to ``end`` (exclusive)."""
    return df.filter(
        (F.col("bucket") >= datetime_to_bucket(start))
        & (F.col("bucket") < datetime_to_bucket(end))
    )


def compute_hourly_totals(counts_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum the counts per ``hour_start`` and event type, and compute any ``extra_aggs``."""
    return (
        counts_df.groupBy(
            F.substring("bucket", 1, HOUR_LENGTH).alias("hour_start"), "event_type"
        )
        .agg(F.sum("event_count").alias("event_count"), *extra_aggs)
        .withColumn(
            "hour_start", parse_utc_timestamp(F.concat("hour_start", F.lit(":00:00")))
        )
    )


def hourly_totals_map() -> Column:
    """Collect one event type's ``compute_hourly_totals`` rows into an hour-to-count map.

    Use only for a fixed-length period, so that the map size is bounded.
    """
    return F.map_from_entries(F.collect_list(F.struct("hour_start", "event_count")))


def get_active_days(counts_df: DataFrame) -> DataFrame:
    """Return each distinct UTC ``day`` that has a bucket.

    Years have four digits, so the result has fewer than four million rows.
    """
    days_df = counts_df.select(
        F.substring("bucket", 1, DAY_LENGTH).alias("day")
    ).distinct()
    return days_df.withColumn(
        "day", parse_utc_timestamp(F.concat("day", F.lit("T00:00:00")))
    )


def explode_rollup_periods(hour_col: str) -> Column:
    """Explode an hour label into hourly, daily and all-time ``(grain, period)`` rows."""
    periods = {
        "hour": F.col(hour_col),
        "day": F.substring_index(hour_col, "T", 1),
        "all": F.lit("all"),
    }
    period_structs = [
        F.struct(F.lit(grain).alias("grain"), period.alias("period"))
        for grain, period in periods.items()
    ]
    return F.inline(F.array(*period_structs))


def rollup(counts_df: DataFrame) -> DataFrame:
    """Roll up minute counts to hourly, daily and all-time totals, per event type and overall."""
    type_totals_df = (
        counts_df.groupBy(
            F.substring("bucket", 1, HOUR_LENGTH).alias("hour"), "event_type"
        )
        .agg(F.sum("event_count").alias("events"), F.count("*").alias("minutes"))
        .select("*", explode_rollup_periods("hour"))
        .groupBy("grain", "period", "event_type")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("minutes").alias("active_minutes"),
        )
    )
    return with_group_aggregates(
        type_totals_df,
        ["grain", "period"],
        spread_by="event_type",
        period_total=F.sum("event_count"),
        period_types=F.count("active_minutes"),
    )


def build_minute_series(counts_df: DataFrame) -> DataFrame:
    """Build a zero-filled minute series for active days, with a column per documented type."""
    minute_offsets = F.explode(F.sequence(F.lit(0), F.lit(DAY - MINUTE), F.lit(MINUTE)))
    calendar_df = (
        get_active_days(counts_df)
        .select("day", minute_offsets.alias("offset"))
        .select(
            add_micros("day", F.col("offset")).alias("minute_start"),
            F.lit(0).alias("event_count"),
        )
    )
    event_type = F.col("event_type")
    type_conditions = {name.lower(): event_type == name for name in DOCUMENTED_TYPES}
    type_conditions["other_types"] = ~event_type.isin(*DOCUMENTED_TYPES)
    return (
        counts_df.select(
            bucket_start().alias("minute_start"), event_type, "event_count"
        )
        .unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("minute_start")
        .agg(
            *(
                sum_where(cond, "event_count").alias(name)
                for name, cond in type_conditions.items()
            ),
            F.sum("event_count").alias("total"),
        )
    )


def rank_top_types(counts_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` event types by count for each hour.

    For the ranking, each task shuffles only its local top N rows per hour.
    """
    hourly_df = compute_hourly_totals(counts_df)
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.desc("event_count"), "event_type"
    )
    totals_df = hourly_df.groupBy("hour_start").agg(
        F.sum("event_count").alias("hour_total")
    )
    return (
        hourly_df.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(totals_df, "hour_start")
        .select(
            "hour_start",
            "place",
            "event_type",
            "event_count",
            (F.col("event_count") / F.col("hour_total")).alias("share"),
        )
    )


def type_summary(counts_df: DataFrame) -> DataFrame:
    """Summarize each event type's time range, volume, and median and peak count per minute.

    The median is computed from a histogram of the type's counts. The distinct counts of a type with
    n events sum to at most n, so its histogram has at most sqrt(2n) rows regardless of input size.
    """
    histogram_df = counts_df.groupBy(
        "event_type", F.col("event_count").alias("value")
    ).agg(
        F.count("*").alias("minutes"),
        F.min("bucket").alias("first"),
        F.max("bucket").alias("last"),
    )
    type_window = Window.partitionBy("event_type")
    cumulative_minutes = F.sum("minutes").over(type_window.orderBy("value"))
    is_upper_half = 2 * cumulative_minutes >= F.sum("minutes").over(type_window)
    return (
        histogram_df.withColumn("upper_half", is_upper_half)
        .groupBy("event_type")
        .agg(
            F.col("event_type").isin(*DOCUMENTED_TYPES).alias("documented"),
            F.min("first").alias("first_bucket"),
            F.max("last").alias("last_bucket"),
            F.sum("minutes").alias("active_minutes"),
            F.sum(F.col("value") * F.col("minutes")).alias("event_count"),
            F.min(F.when(F.col("upper_half"), F.col("value"))).alias("median_count"),
            F.max("value").alias("peak_count"),
            F.max_by("first", "value").alias("peak_bucket"),
        )
    )


def _with_previous_period(
    hourly_df: DataFrame, value: Column, lag_micros: int
) -> DataFrame:
    """Return the ``current`` and ``previous`` (``lag_micros`` earlier) value per hour and type."""
    current_and_lagged = F.array(
        F.struct(
            F.col("hour_start"), value.alias("current"), F.lit(0).alias("previous")
        ),
        F.struct(
            add_micros("hour_start", lag_micros).alias("hour_start"),
            F.lit(0).alias("current"),
            value.alias("previous"),
        ),
    )
    return (
        hourly_df.select("event_type", F.inline(current_and_lagged))
        .groupBy("hour_start", "event_type")
        .agg(F.sum("current").alias("current"), F.sum("previous").alias("previous"))
    )


def compare_day_over_day(counts_df: DataFrame) -> DataFrame:
    """Compute day-over-day growth per hour and event type, where both days have data."""
    days_df = get_active_days(counts_df)
    comparable_days_df = days_df.join(
        days_df.withColumn("day", add_micros("day", DAY)), "day", "left_semi"
    )
    current = F.col("current")
    previous = F.col("previous")
    return (
        _with_previous_period(
            compute_hourly_totals(counts_df), F.col("event_count"), DAY
        )
        .join(
            F.broadcast(comparable_days_df),
            floor_time("hour_start", DAY) == F.col("day"),
            "left_semi",
        )
        .select(
            "hour_start",
            "event_type",
            current.alias("event_count"),
            previous.alias("previous_count"),
            F.try_divide(current - previous, previous).alias("growth"),
        )
    )


def compute_type_mix_drift(counts_df: DataFrame) -> DataFrame:
    """Compute the total variation distance between consecutive hours' event type distributions."""
    hourly_df = with_group_aggregates(
        compute_hourly_totals(counts_df),
        ["hour_start"],
        "event_type",
        hour_total=F.sum("event_count"),
    )
    current = F.col("current")
    previous = F.col("previous")
    return (
        _with_previous_period(
            hourly_df, F.col("event_count") / F.col("hour_total"), HOUR
        )
        .groupBy("hour_start")
        .agg(
            F.least(F.sum(F.abs(current - previous)) / 2, F.lit(1.0)).alias("distance"),
            F.count_if(previous == 0).alias("appeared"),
            F.count_if(current == 0).alias("vanished"),
            (F.bool_or(current > 0) & F.bool_or(previous > 0)).alias("comparable"),
        )
        .filter("comparable")
        .drop("comparable")
    )


def hours_between(start: datetime, end: datetime) -> int:
    """Return the number of hours in a period, which must start and end on UTC hour boundaries."""
    if end <= start or start.timestamp() % 3600 or end.timestamp() % 3600:
        raise ValueError("a period must run from a whole UTC hour to a later one")
    return int(end.timestamp() - start.timestamp()) // 3600


def compute_type_correlation(
    counts_df: DataFrame, start: datetime, end: datetime, top_n: int = 5
) -> DataFrame:
    """Correlate each event type's hourly counts over a period with those of the ``top_n`` types.

    Only the series of these highest-volume types (the leaders) are zero-filled. Once they are
    mean-centered, the other type's missing hours contribute nothing to the covariance, so that side
    can stay sparse.
    """
    num_hours = hours_between(start, end)
    hourly_df = materialize(
        compute_hourly_totals(between(counts_df, start, end)), "hourly-totals"
    )
    leaders_df = (
        hourly_df.groupBy("event_type")
        .agg(F.sum("event_count").alias("total"))
        .orderBy(F.desc("total"), "event_type")
        .limit(top_n)
    )
    hour_start = add_micros(F.lit(start), F.col("hour") * HOUR)
    leader_count = F.zeroifnull(F.try_element_at("series", hour_start))
    leader_window = Window.partitionBy("leader_type")
    leader_hours_df = (
        hourly_df.join(F.broadcast(leaders_df), "event_type")
        .groupBy(F.col("event_type").alias("leader_type"), "total")
        .agg(hourly_totals_map().alias("series"))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(num_hours - 1))))
        .select(
            "leader_type",
            hour_start.alias("hour_start"),
            (leader_count > 0).alias("leader_active"),
            (leader_count - F.col("total") / num_hours).alias("centred"),
        )
        .withColumn("leader_spread", F.stddev_pop("centred").over(leader_window))
    )
    count = F.col("event_count")
    active_ratio = F.count("*") / num_hours
    stddev = F.sqrt(
        active_ratio * (F.var_pop(count) + (1 - active_ratio) * F.avg(count) ** 2)
    )
    covariance = F.sum(count * F.col("centred")) / num_hours
    return (
        # Safe to broadcast: leader_hours_df has at most top_n * num_hours rows.
        hourly_df.join(F.broadcast(leader_hours_df), "hour_start")
        .filter(F.col("event_type") != F.col("leader_type"))
        .groupBy("event_type", "leader_type")
        .agg(
            F.try_divide(covariance, stddev * F.max("leader_spread")).alias(
                "correlation"
            ),
            F.count_if("leader_active").alias("shared_hours"),
        )
    )
