"""Day-ahead forecasts of hourly counts per event type."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutetally.functions.times import DAY, HOUR, floor_div, micros_between, add_micros
from minutetally.models.rhythm import fit_seasonality, hourly_activity, seasonal_factor
from minutetally.operators.counts import sum_where
from minutetally.operators.reports import (
    between,
    compute_hourly_totals,
    hourly_totals_map,
)

_LEVEL_DAYS = 3


def forecast_day(counts: DataFrame, day: datetime, history_days: int = 7) -> DataFrame:
    """Forecast the 24 hours from ``day`` for each event type seen in the prior ``history_days``.

    The expected count is the seasonal factor times the level. The level is the median of the last
    three days, so it tracks sustained changes but ignores a single spike. The forecast targets the
    median count rather than the mean to minimize absolute error: 0 if the hour is more likely than
    not to be empty, otherwise the mean minus a quarter of the burst size (``clump``).
    """
    days_back = floor_div(micros_between("hour_start", F.lit(day)) - 1, DAY)
    daily_totals = F.array(
        *(sum_where(days_back == n, "event_count") for n in range(_LEVEL_DAYS))
    )
    level = F.sort_array(daily_totals)[_LEVEL_DAYS // 2] / 24
    mean = F.col("level") * seasonal_factor("hour_start")
    burst_size = F.col("clump")
    return (
        hourly_activity(between(counts, day - timedelta(days=history_days), day))
        .groupBy("event_type")
        .agg(*fit_seasonality(), level.alias("level"))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("hour_start", add_micros(F.lit(day), F.col("hour") * HOUR))
        .select(
            "event_type",
            "hour_start",
            F.when(mean > burst_size * math.log(2), mean - burst_size / 4)
            .otherwise(0.0)
            .alias("forecast"),
        )
    )


def backtest_day(counts: DataFrame, day: datetime, history_days: int = 7) -> DataFrame:
    """Join ``forecast_day`` to the actual counts for each hour and the same hour a day earlier."""
    hourly = compute_hourly_totals(
        between(counts, day - timedelta(days=1), day + timedelta(days=1))
    )
    actuals = hourly.groupBy("event_type").agg(hourly_totals_map().alias("totals"))
    hours = {
        "actual": F.col("hour_start"),
        "day_before": add_micros("hour_start", -DAY),
    }
    observed = {
        name: F.zeroifnull(F.try_element_at("totals", ts)) for name, ts in hours.items()
    }
    forecasts = forecast_day(counts, day, history_days)
    return (
        forecasts.join(actuals, "event_type", "left")
        .withColumns(observed)
        .drop("totals")
    )
