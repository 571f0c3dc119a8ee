"""Score hourly activity for spikes and outages with a classifier trained on operator labels."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutetally.functions.times import DAY, HOUR, floor_time, add_micros
from minutetally.models.rhythm import fit_seasonality, hourly_activity, seasonal_factor
from minutetally.operators.counts import sum_where
from minutetally.operators.reports import get_active_days
from minutetally.storage import materialize

_HOUR_KEY = ["event_type", "hour_start"]

# Hour offsets used to estimate the baseline, far enough away that the incident does not bias it.
_NEAREST, _FARTHEST = 3, 26


def _split_by_sign(deviation: Column) -> list[Column]:
    return [F.greatest(deviation, F.lit(0.0)), F.greatest(-deviation, F.lit(0.0))]


def _anscombe_residual(observed: Column, expected: Column) -> Column:
    """Return the residual on the Anscombe scale, which stabilizes Poisson variance."""
    return F.sqrt(observed + 0.375) - F.sqrt(expected + 0.375)


def hour_features(hours: DataFrame, counts: DataFrame) -> DataFrame:
    """Build observed-versus-expected features for each event type and hour and its adjacent hours.

    The expected volume is the event type's daily seasonality scaled to the level of the surrounding
    hours. Days absent from ``counts`` are excluded as missing data rather than treated as zero.
    Volumes are measured in bursts (``clumps``), which are closer to independent than single events.
    """
    hourly = hourly_activity(counts)
    seasonality = hourly.groupBy("event_type").agg(*fit_seasonality())
    distance = F.abs("offset")
    windows = {
        "own": distance == 0,
        "beside": distance == 1,
        "around": distance >= _NEAREST,
    }
    window_totals = (
        hours.select(*_HOUR_KEY)
        .distinct()
        .join(seasonality, "event_type", "left")
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(-_FARTHEST), F.lit(_FARTHEST)))
        )
        .withColumn("at", add_micros("hour_start", F.col("offset") * HOUR))
        .join(
            hourly.withColumnRenamed("hour_start", "at"), ["event_type", "at"], "left"
        )
        .join(
            F.broadcast(get_active_days(counts)),
            floor_time("at", DAY) == F.col("day"),
            "left",
        )
        .withColumn("clumps", F.zeroifnull(F.col("event_count") / F.col("clump")))
        .withColumn(
            "rhythm", F.when(F.isnotnull("day"), seasonal_factor("at")).otherwise(0.0)
        )
        .groupBy(*_HOUR_KEY)
        .agg(
            sum_where(windows["own"], F.zeroifnull("active_minutes")).alias(
                "active_minutes"
            ),
            *(
                sum_where(condition, measure).alias(f"{measure}_{window_name}")
                for window_name, condition in windows.items()
                for measure in ("clumps", "rhythm")
            ),
        )
    )
    level = F.zeroifnull(F.try_divide("clumps_around", "rhythm_around"))
    observed = F.col("clumps_own")
    expected = level * F.col("rhythm_own")
    is_empty = (observed == 0).cast("double")
    features = F.array(
        *_split_by_sign(_anscombe_residual(observed, expected)),
        *_split_by_sign(F.log1p(observed) - F.log1p(expected)),
        *_split_by_sign(
            _anscombe_residual(F.col("clumps_beside"), level * F.col("rhythm_beside"))
        ),
        F.log1p(observed) - F.log1p("active_minutes"),
        F.log1p(expected),
        is_empty,
        is_empty * F.log1p(expected),
    )
    return window_totals.select(*_HOUR_KEY, features.alias("features"))


def score_hours(reviews: DataFrame, counts: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on labeled hours before ``cutoff`` and score the reviews from ``cutoff`` onward.

    Each ``score`` is in [0, 1]. If the training set lacks either class, every score is 0.5.
    """
    features = materialize(hour_features(reviews, counts), "hour-features")
    examples = reviews.join(features, _HOUR_KEY).withColumn(
        "features", array_to_vector("features")
    )
    is_before_cutoff = F.col("hour_start") < cutoff
    training = examples.filter(is_before_cutoff & F.isnotnull("incident")).select(
        "features", F.col("incident").cast("double").alias("label")
    )
    holdout = examples.filter(~is_before_cutoff).drop("incident")
    if training.agg(F.min("label") < F.max("label")).first()[0]:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        scored = model.transform(holdout).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored = holdout.withColumn("score", F.lit(0.5))
    return scored.select("review_id", *_HOUR_KEY, "score")
