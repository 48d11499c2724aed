"""Approximate aggregates, graph analytics and ML models over the raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.analytics import (
    demand_clusters,
    estimates,
    tariffs,
    trip_models,
    zone_network,
)
from triplake.queries.common import get_raw_dataset
from triplake.services import ALL_SERVICES, METERED, YELLOW


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip counts per service by month, by year and overall."""
    return estimates.approx_distinct_trips(
        get_raw_dataset(spark, data_dir).stacked_trips(ALL_SERVICES)
    )


def approx_trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of fare, distance and duration per service and month."""
    return estimates.approx_percentiles(
        get_raw_dataset(spark, data_dir).stacked_trips(METERED)
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by centrality in the trip graph."""
    dataset = get_raw_dataset(spark, data_dir)
    return zone_network.zone_flow_rank(
        dataset.stacked_trips(ALL_SERVICES), dataset.zones
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between all zone pairs over observed routes."""
    dataset = get_raw_dataset(spark, data_dir)
    return zone_network.zone_travel_times(
        dataset.stacked_trips(ALL_SERVICES), dataset.zones
    )


def fare_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the base fare, per-mile rate and per-minute rate for each service and year."""
    return tariffs.yearly_tariffs(
        get_raw_dataset(spark, data_dir).stacked_trips(METERED)
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict yellow trip durations on held-out days."""
    return trip_models.predict_durations(get_raw_dataset(spark, data_dir).trips(YELLOW))


def card_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tip probability for card-paid yellow trips on held-out days."""
    dataset = get_raw_dataset(spark, data_dir)
    return trip_models.predict_tipping(dataset.trips(YELLOW), dataset.zones)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    trips = get_raw_dataset(spark, data_dir).stacked_trips(ALL_SERVICES)
    return demand_clusters.zone_demand_clusters(trips)
