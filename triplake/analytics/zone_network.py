"""Graph analytics with zones as nodes and trips as edges.

Trips are aggregated to at most one edge per pair of known zones before the iterative algorithms
run, so the cost of each iteration is independent of the trip count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.analytics.plausible import is_plausible_duration
from triplake.functions.times import whole_seconds_between
from triplake.operators.graphs import page_rank, shortest_paths
from triplake.operators.joins import filter_by_lookup
from triplake.session import materialize

MIN_TRIPS_PER_EDGE = 3

_EDGE_COLUMNS = ["source", "target"]


def zone_flow_rank(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's outbound and inbound trip counts and trip-weighted PageRank ``score``."""
    route_counts = (
        _filter_known_zones(trips, zones)
        .groupBy(_EDGE_COLUMNS)
        .agg(F.count("*").alias("weight"))
    )
    edges = materialize(route_counts)
    ranked = page_rank(zones.select(F.col("locationid").alias("node")), edges)
    for endpoint, count_column in (("source", "trips_out"), ("target", "trips_in")):
        totals = edges.groupBy(F.col(endpoint).alias("node")).agg(
            F.sum("weight").alias(count_column)
        )
        ranked = ranked.join(totals, "node", "left").fillna({count_column: 0})
    return ranked.select(
        F.col("node").alias("locationid"), "trips_out", "trips_in", "score"
    )


def zone_travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute shortest paths between zones, using median trip durations as edge weights."""
    edges = materialize(_median_route_durations(trips, zones))
    direct_durations = edges.withColumnRenamed("weight", "direct_seconds")
    return (
        shortest_paths(edges)
        .join(direct_durations, _EDGE_COLUMNS, "left")
        .selectExpr(
            "source AS from_location_id",
            "target AS to_location_id",
            "weight AS fastest_seconds",
            "edges AS link_count",
            "direct_seconds",
        )
    )


def _filter_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    trips = trips.withColumnsRenamed(
        {"pulocationid": "source", "dolocationid": "target"}
    )
    for endpoint in _EDGE_COLUMNS:
        trips = filter_by_lookup(trips, endpoint, zones, "locationid")
    return trips


def _median_route_durations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each route's exact lower median from a histogram of whole-second durations.

    The histogram has at most one row per route and plausible duration, regardless of trip volume.
    """
    histogram = (
        _filter_known_zones(trips, zones)
        .filter((F.col("source") != F.col("target")) & is_plausible_duration())
        .select(*_EDGE_COLUMNS, "pickup_datetime", "dropoff_datetime")
        .distinct()
        .withColumn(
            "seconds", whole_seconds_between("pickup_datetime", "dropoff_datetime")
        )
        .groupBy(*_EDGE_COLUMNS, "seconds")
        .count()
    )
    route_window = Window.partitionBy(_EDGE_COLUMNS)
    trip_count = F.sum("count")
    return (
        histogram.withColumn("so_far", trip_count.over(route_window.orderBy("seconds")))
        .withColumn("total", trip_count.over(route_window))
        .filter(
            (F.col("total") >= MIN_TRIPS_PER_EDGE)
            & (2 * F.col("so_far") >= F.col("total"))
        )
        .groupBy(_EDGE_COLUMNS)
        .agg(F.min("seconds").alias("weight"))
    )
