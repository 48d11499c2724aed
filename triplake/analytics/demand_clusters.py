"""K-means clustering of pickup zones by hourly demand profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.columns import all_not_null
from triplake.session import materialize

MIN_TRIPS = 20

_MAX_ITERATIONS = 1000
_MAX_ATTEMPTS = 20


def zone_demand_clusters(trips: DataFrame, max_clusters: int = 4) -> DataFrame:
    """Return the trip count, peak hour and cluster of each location with at least ``MIN_TRIPS``.

    The k-means features are the location's 24 hourly trip shares. Clusters are numbered from 0 in
    order of their minimum location id.
    """
    profiles = materialize(_build_hourly_profiles(trips))
    num_clusters = profiles.select("shares").distinct().limit(max_clusters).count()
    clustered, cluster_id = profiles, F.lit(0)
    if num_clusters > 1:
        clustered, ordered_labels = _fit_kmeans(profiles, num_clusters)
        cluster_id = (
            F.array_position(F.lit(ordered_labels), F.col("prediction")) - 1
        ).cast("int")
    output_columns = ("pulocationid", "trip_count", "peak_hour")
    return clustered.select(*output_columns, cluster_id.alias("cluster_id"))


def _build_hourly_profiles(trips: DataFrame) -> DataFrame:
    counts_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count")))
    return (
        trips.filter(all_not_null("pickup_datetime", "pulocationid"))
        .groupBy("pulocationid", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(F.sum("count").alias("trip_count"), counts_by_hour.alias("by_hour"))
        .filter(F.col("trip_count") >= MIN_TRIPS)
        .withColumn(
            "shares",
            F.expr("transform(sequence(0, 23), h -> nvl(by_hour[h], 0) / trip_count)"),
        )
        .withColumn(
            "peak_hour", F.expr("int(array_position(shares, array_max(shares))) - 1")
        )
        .drop("by_hour")
    )


def _fit_kmeans(profiles: DataFrame, num_clusters: int) -> tuple[DataFrame, list[int]]:
    """Fit k-means to convergence, retrying with a new seed if any cluster is empty.

    Return the profiles with a ``prediction`` column, and the labels ordered by minimum location id.
    """
    features = profiles.withColumn("features", array_to_vector("shares"))
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_clusters, seed=seed, tol=1e-9, maxIter=_MAX_ITERATIONS
        ).fit(features)
        clustered = model.transform(features)
        min_location_rows = (
            clustered.groupBy("prediction")
            .agg(F.min("pulocationid").alias("first"))
            .collect()
        )
        if len(min_location_rows) == num_clusters:
            return clustered, [
                row.prediction
                for row in sorted(min_location_rows, key=lambda row: row.first)
            ]
    raise RuntimeError(
        f"k-means left a cluster empty from {_MAX_ATTEMPTS} different starts"
    )
