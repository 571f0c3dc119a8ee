"""Predict each minute's final count from the events received by the end of that minute."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutetally.functions.times import MINUTE, micros_between
from minutetally.operators.counts import event_minute, minute_to_bucket
from minutetally.storage import materialize


def _fit_late_events(
    training: DataFrame, outlier_quantile: float, outlier_factor: float
) -> tuple[float, float]:
    """Regress the late-arriving count on the early count; return the intercept and slope."""
    baseline = training.agg(F.percentile("settled_count", outlier_quantile)).scalar()
    late = F.col("settled_count") - F.col("early_count")
    intercept, slope, mean = (
        training.filter(F.col("settled_count") <= baseline * outlier_factor)
        .agg(
            F.regr_intercept(late, "early_count"),
            F.regr_slope(late, "early_count"),
            F.avg(late),
        )
        .first()
    )
    return (mean or 0.0, 0.0) if slope is None else (intercept, slope)


def nowcast_totals(
    events: DataFrame,
    start: datetime,
    end: datetime,
    settle_minutes: int = 60,
    outlier_quantile: float = 0.9,
    outlier_factor: float = 3,
) -> DataFrame:
    """Return predicted and actual totals for the minutes in ``[start, end)``.

    A total is considered final ``settle_minutes`` after its minute starts. The model trains only on
    minutes that were final by ``start``. Spikes above ``outlier_factor`` times the
    ``outlier_quantile`` of those totals are excluded because their arrival delays are atypical.
    """
    arrival_lag = micros_between("minute", "arrival_ts")
    early = F.col("early_count")
    minute_counts = materialize(
        events.select(event_minute(), "arrival_ts")
        .groupBy("minute")
        .agg(
            F.count_if(arrival_lag < MINUTE).alias("early_count"),
            F.count_if(arrival_lag < settle_minutes * MINUTE).alias("settled_count"),
        )
        .filter(early > 0),
        "first-flushes",
    )
    minute = F.col("minute")
    training_cutoff = start - timedelta(minutes=settle_minutes)
    training = minute_counts.filter(minute <= training_cutoff)
    intercept, slope = _fit_late_events(training, outlier_quantile, outlier_factor)
    predicted = early + F.greatest(early * slope + intercept, F.lit(0.0))
    target_minutes = minute_counts.filter((minute >= start) & (minute < end))
    return minute_to_bucket(target_minutes.withColumn("predicted", predicted))
