"""Ad hoc analytical queries over the raw trips or the monthly mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from triplake.analytics import mart_reports, questions
from triplake.analytics.plausible import MAX_MILES
from triplake.interval import Interval
from triplake.plans.revenue_mart import build_mart_from_raw
from triplake.queries.common import get_raw_dataset
from triplake.services import GREEN, METERED, YELLOW

NOVEMBER_2025 = Interval.of_month(date(2025, 11, 1))


def short_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green trips of at most one mile in November 2025, including 00:00 on 1 December."""
    trips = get_raw_dataset(spark, data_dir).trips(GREEN)
    return questions.short_trip_count(
        trips, NOVEMBER_2025.start, NOVEMBER_2025.end, miles=1
    )


def longest_trip_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's longest green trip under 100 miles and flag the overall longest."""
    return questions.longest_trip_per_day(
        get_raw_dataset(spark, data_dir).trips(GREEN), MAX_MILES
    )


def top_zone_by_distance_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup zone with the highest total green trip distance on 18 November 2025."""
    dataset = get_raw_dataset(spark, data_dir)
    return questions.top_zone_by_distance(
        dataset.trips(GREEN), dataset.zones, date(2025, 11, 18)
    )


def top_tip_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where November 2025's best-tipped green trip from Tallow Quay North ended."""
    dataset = get_raw_dataset(spark, data_dir)
    pickup_zone = "Tallow Quay North"
    return questions.best_tipped_trip(
        dataset.trips(GREEN), dataset.zones, pickup_zone, NOVEMBER_2025
    )


def rows_by_file_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow and green rows by the month and year in the source file name."""
    return questions.rows_by_file_period(
        get_raw_dataset(spark, data_dir).stacked_trips(METERED)
    )


def zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all yellow records and those with a fare of exactly zero."""
    return questions.zero_fare_count(get_raw_dataset(spark, data_dir).trips(YELLOW))


def pickup_zone_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by ascending yellow trip count."""
    dataset = get_raw_dataset(spark, data_dir)
    return questions.pickup_zone_frequency(dataset.trips(YELLOW), dataset.zones)


def annual_green_revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by green trip revenue in 2020."""
    dataset = get_raw_dataset(spark, data_dir)
    year = 2020
    green_trips = dataset.trips_by_service([GREEN])
    mart = build_mart_from_raw(
        green_trips, dataset.zones, ["total_amount"], Interval.of_year(year)
    )
    return mart_reports.annual_revenue_by_zone(mart, GREEN, year)


def green_trips_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green trips in October 2019."""
    dataset = get_raw_dataset(spark, data_dir)
    month = date(2019, 10, 1)
    mart = build_mart_from_raw(
        dataset.trips_by_service([GREEN]), dataset.zones, [], Interval.of_month(month)
    )
    return mart_reports.trips_in_month(mart, GREEN, month)
