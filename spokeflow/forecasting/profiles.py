"""Cluster stations by their hourly net flow profile on working days."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.forecasting.features import SEED
from spokeflow.functions.clock import is_working_day
from spokeflow.operators.flows import balance
from spokeflow.session import checkpoint_with_metrics

HOURS = range(24)


def build_daily_profiles(rides: DataFrame, min_traffic: int = 100) -> DataFrame:
    """Build traffic-normalized hourly net flow profiles for stations that reach ``min_traffic``."""
    workday_rides = rides.filter(
        is_working_day() & F.col("hour").between(HOURS[0], HOURS[-1])
    )
    hourly_sums = [
        F.sum(F.when(F.col("hour") == hour, F.col("net_flow"))) for hour in HOURS
    ]
    normalized_profile = F.transform(
        "profile", lambda net_flow: F.zeroifnull(net_flow) / F.col("traffic")
    )
    return (
        balance(workday_rides, ["hour"])
        .groupBy("station_id")
        .agg(
            F.sum(F.col("outflow") + F.col("inflow")).alias("traffic"),
            F.array(*hourly_sums).alias("profile"),
        )
        .filter(F.col("traffic") >= min_traffic)
        .withColumn("profile", normalized_profile)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = SEED
) -> DataFrame:
    """Cluster profiles with k-means and compute each one's Euclidean distance to its centroid."""
    profiles, metrics = checkpoint_with_metrics(
        profiles, varied=F.min("profile") != F.max("profile")
    )
    if not metrics["varied"]:
        # MLlib's k-means fails with fewer than two distinct points.
        clustered = profiles.withColumn("cluster_id", F.lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id").fit(
            vectors
        )
        clustered = model.transform(vectors)
    centroids = clustered.groupBy("cluster_id").agg(
        F.array(*[F.avg(F.col("profile")[hour]) for hour in HOURS]).alias("centre")
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one row per cluster.
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "station_id", "traffic", "cluster_id", distance.alias("centre_distance")
    )
