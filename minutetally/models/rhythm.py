"""Daily seasonality: an event type's volume by hour of day, relative to its hourly mean.

Seasonality is modeled as a truncated Fourier series. The coefficients are sums over hourly totals,
so all event types are fitted in a single aggregation.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutetally.functions.times import DAY, micros_into_period
from minutetally.operators.reports import compute_hourly_totals

# Active minutes at which each harmonic gets half weight. Sparse types shrink to a flat profile.
_SHRINKAGE_BY_HARMONIC = {1: 8, 2: 128}
_MIN_SEASONAL_FACTOR = 0.1
_FOURIER_BASIS = {"cos": F.cos, "sin": F.sin}


def hourly_activity(
    counts: DataFrame, outlier_quantile: float = 0.9, outlier_factor: float = 2.0
) -> DataFrame:
    """Count events and active minutes per event type and hour.

    ``tamed_count`` is the count capped at ``outlier_factor`` times the ``outlier_quantile`` of the
    event type's hourly counts, so that one spike or corrupt count cannot dominate the seasonal fit.
    """
    quantile_count = F.percentile_approx("event_count", outlier_quantile)
    cap = quantile_count.over(Window.partitionBy("event_type")) * outlier_factor
    hourly = compute_hourly_totals(counts, F.count("*").alias("active_minutes"))
    return hourly.withColumn("tamed_count", F.least("event_count", cap))


def _fourier_terms(hour: Column | str) -> dict[str, tuple[int, Column]]:
    angle = micros_into_period(hour, DAY) * (math.tau / DAY)
    return {
        f"{name}{harmonic}": (harmonic, basis_fn(angle * harmonic))
        for harmonic in _SHRINKAGE_BY_HARMONIC
        for name, basis_fn in _FOURIER_BASIS.items()
    }


def fit_seasonality() -> list[Column]:
    """Return aggregate expressions for the Fourier coefficients and the burst size (``clump``).

    Apply these to ``hourly_activity`` grouped by event type. Events arrive in bursts, whose size is
    approximated by the mean count per active minute.
    """
    events = F.sum("tamed_count")
    minutes = F.sum("active_minutes")
    coefficients = []
    for name, (harmonic, term) in _fourier_terms("hour_start").items():
        weight = minutes / (minutes + _SHRINKAGE_BY_HARMONIC[harmonic])
        coefficients.append(
            (weight * 2 * F.sum(term * F.col("tamed_count")) / events).alias(name)
        )
    return [*coefficients, (events / minutes).alias("clump")]


def seasonal_factor(hour: Column | str) -> Column:
    """Compute the seasonal factor at ``hour`` from the ``fit_seasonality`` coefficients."""
    weighted_terms = (
        F.col(name) * term for name, (_, term) in _fourier_terms(hour).items()
    )
    return F.greatest(sum(weighted_terms, F.lit(1.0)), F.lit(_MIN_SEASONAL_FACTOR))
