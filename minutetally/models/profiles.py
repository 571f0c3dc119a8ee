"""Cluster event types by their hour-of-day activity profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutetally.functions.keys import bucket_start
from minutetally.functions.times import hour_of_day
from minutetally.operators.counts import sum_where
from minutetally.storage import materialize

_HOURS = range(24)
_SMOOTHING_RADIUS = 2


def daily_profiles(counts: DataFrame, min_events: int) -> DataFrame:
    """Return the share of events per UTC hour for each event type with at least ``min_events``."""
    total = F.sum("events")
    shares = (sum_where(F.col("hour") == hour, "events") / total for hour in _HOURS)
    return (
        counts.groupBy("event_type", hour_of_day(bucket_start()).alias("hour"))
        .agg(F.sum("event_count").alias("events"))
        .groupBy("event_type")
        .agg(total.alias("event_count"), F.array(*shares).alias("profile"))
        .filter(F.col("event_count") >= min_events)
    )


def _smooth_profile(profile: Column) -> Column:
    """Apply a circular moving average so that clusters reflect seasonality rather than noise."""
    offsets = range(-_SMOOTHING_RADIUS, _SMOOTHING_RADIUS + 1)
    return F.transform(
        profile,
        lambda _, hour: sum(profile[(hour + n + 24) % 24] for n in offsets)
        / len(offsets),
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, restarts: int
) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    points = profiles.withColumn(
        "features", array_to_vector(_smooth_profile(F.col("profile")))
    )
    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(k=num_clusters, predictionCol="cluster_id", solver="row")
    models = (k_means.setSeed(seed).fit(points) for seed in range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def cluster_profiles(
    counts: DataFrame, num_clusters: int = 4, min_events: int = 100, restarts: int = 3
) -> DataFrame:
    """Cluster ``daily_profiles`` with k-means and compute each one's distance to its cluster mean.

    A single run can assign an entire cluster to one outlier, so the lowest-cost model of
    ``restarts`` runs is used.
    """
    profiles = materialize(daily_profiles(counts, min_events), "daily-profiles")
    assignments = _assign_clusters(profiles, num_clusters, restarts)
    centroids = assignments.groupBy("cluster_id").agg(
        F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias("mean")
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Broadcast the centroids, which have only one row per cluster.
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        "event_type", "event_count", "cluster_id", distance.alias("distance")
    )
