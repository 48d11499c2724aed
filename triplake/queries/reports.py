"""Business reports computed from the raw trips, each selecting only the fact columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.analytics import fact_reports, market, mart_reports
from triplake.plans.revenue_mart import build_mart_from_raw
from triplake.plans.trip_fact import (
    TRIP_DEDUP_KEY,
    deduplicate_trips,
    union_trips,
    with_duration,
    with_payment_description,
    with_zones,
)
from triplake.queries.common import get_raw_dataset
from triplake.services import ALL_SERVICES, FHV, METERED
from triplake.sources.dataset import Dataset


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly trip count, revenue and duration for each borough pair."""
    dataset = get_raw_dataset(spark, data_dir)
    trips = _trips(dataset, "dropoff_datetime", "dropoff_location_id", "total_amount")
    return fact_reports.borough_flows(with_duration(with_zones(trips, dataset.zones)))


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for each month and service."""
    dataset = get_raw_dataset(spark, data_dir)
    return fact_reports.top_routes(
        _trips(dataset, "dropoff_location_id", "total_amount"), dataset.zones
    )


def monthly_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's trip share and tip rate by month and service."""
    dataset = get_raw_dataset(spark, data_dir)
    trips = _trips(dataset, "payment_type", "fare_amount", "tip_amount")
    return fact_reports.payment_mix(
        with_payment_description(trips, dataset.payment_descriptions)
    )


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and average speed by pickup borough, weekday and hour."""
    dataset = get_raw_dataset(spark, data_dir)
    trips = _trips(dataset, "dropoff_datetime", "trip_distance")
    return fact_reports.hourly_demand(with_zones(trips, dataset.zones, ["pickup"]))


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare meter vendors by yearly trip count, revenue and data quality issues."""
    required_columns = (
        "dropoff_datetime",
        "total_amount",
        "fare_amount",
        "store_and_fwd_flag",
    )
    return fact_reports.vendor_scorecard(
        _trips(get_raw_dataset(spark, data_dir), *required_columns)
    )


def zone_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's month-over-month and year-over-year revenue growth and YTD total."""
    dataset = get_raw_dataset(spark, data_dir)
    mart = build_mart_from_raw(
        dataset.trips_by_service(METERED), dataset.zones, ["total_amount"]
    )
    return mart_reports.zone_revenue_growth(mart)


def zone_service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow, green and for-hire pickups per zone and year."""
    dataset = get_raw_dataset(spark, data_dir)
    return market.zone_service_share(dataset.stacked_trips(ALL_SERVICES), dataset.zones)


def fhv_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly trips, shared rides, missing locations and zones served per for-hire base."""
    return market.base_activity(get_raw_dataset(spark, data_dir).trips(FHV))


def _trips(data: Dataset, *columns: str) -> DataFrame:
    return deduplicate_trips(
        union_trips(data.trips_by_service(METERED)), [*TRIP_DEDUP_KEY, *columns]
    )
