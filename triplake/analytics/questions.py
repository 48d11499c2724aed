"""Common analytical queries over raw trips. Inputs must use the standard column names."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import casts
from triplake.functions.columns import ratio_if_positive
from triplake.functions.times import (
    truncate_to_day,
    reverse_time_sort_key,
    moment,
    whole_seconds_between,
)
from triplake.interval import Interval
from triplake.operators.joins import filter_by_lookup, join_lookup
from triplake.operators.ranking import with_row_number, deduplicate_by_key
from triplake.operators.schemas import union_by_name


def short_trip_count(
    trips: DataFrame, start: datetime, end: datetime, miles: float
) -> DataFrame:
    """Count trips of at most ``miles`` picked up between ``start`` and ``end``, inclusive."""
    in_range = F.col("pickup_datetime").between(moment(start), moment(end))
    short_trips = trips.filter(in_range & (F.col("trip_distance") <= miles))
    return short_trips.agg(F.count("*").alias("trip_count"))


def zero_fare_count(trips: DataFrame) -> DataFrame:
    num_zero_fares = F.count_if(F.col("fare_amount") == 0)
    return trips.agg(
        F.count("*").alias("row_count"), num_zero_fares.alias("zero_fare_count")
    )


def vendor_count(trips: DataFrame) -> DataFrame:
    return trips.agg(
        F.count_distinct("vendorid").alias("vendor_count"),
        F.count("*").alias("row_count"),
    )


def longest_trip_per_day(trips: DataFrame, outlier_miles: float) -> DataFrame:
    """Return each day's longest trip under ``outlier_miles`` and flag the longest overall."""
    valid_trips = trips.filter(F.col("trip_distance") < outlier_miles).select(
        truncate_to_day("pickup_datetime").alias("pickup_date"),
        "pickup_datetime",
        "trip_distance",
    )
    sort_keys = [F.col("trip_distance"), reverse_time_sort_key("pickup_datetime")]
    daily_longest = deduplicate_by_key(valid_trips, ["pickup_date"], sort_keys)
    ranked = with_row_number(
        daily_longest, [key.desc_nulls_last() for key in sort_keys], "place"
    )
    return ranked.select(
        *valid_trips.columns, (F.col("place") == 1).alias("is_overall_longest")
    )


def top_zone_by_distance(trips: DataFrame, zones: DataFrame, day: date) -> DataFrame:
    """Return the pickup zone with the highest total trip distance on ``day``."""
    day_trips = trips.filter(Interval.of_days(day, day).holds("pickup_datetime"))
    return (
        join_lookup(
            day_trips, "pulocationid", zones, "locationid", {"pickup_zone": "zone"}
        )
        .groupBy(truncate_to_day("pickup_datetime").alias("pickup_date"), "pickup_zone")
        .agg(F.sum(F.expr(casts.amount("trip_distance"))).alias("total_distance"))
        .orderBy(F.desc_nulls_last("total_distance"), F.asc_nulls_last("pickup_zone"))
        .limit(1)
    )


def best_tipped_trip(
    trips: DataFrame, zones: DataFrame, zone: str, interval: Interval
) -> DataFrame:
    """Return the pickup time, dropoff zone and tip of the highest-tipped trip from ``zone``."""
    with_tips = trips.filter(interval.holds("pickup_datetime")).filter(
        "tip_amount IS NOT NULL"
    )
    zone_trips = filter_by_lookup(
        with_tips, "pulocationid", zones.filter(F.col("zone") == zone), "locationid"
    )
    return (
        join_lookup(
            zone_trips, "dolocationid", zones, "locationid", {"dropoff_zone": "zone"}
        )
        .select("pickup_datetime", "dropoff_zone", "tip_amount")
        .orderBy(
            F.desc("tip_amount"), "pickup_datetime", F.asc_nulls_last("dropoff_zone")
        )
        .limit(1)
    )


def pickup_zone_frequency(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank zone names by ascending pickup count, excluding locations missing from ``zones``."""
    zone_counts = (
        trips.groupBy(F.col("pulocationid").alias("locationid"))
        .count()
        .join(zones, "locationid")
        .groupBy("zone")
        .agg(F.sum("count").alias("trip_count"))
    )
    return with_row_number(
        zone_counts, [F.asc("trip_count"), F.asc_nulls_last("zone")], "rarity_rank"
    )


def rows_by_file_period(trips: DataFrame) -> DataFrame:
    """Count rows by ``taxi_type`` and the month and year parsed from the source file name."""
    period = F.split_part("source_file", F.lit("_"), F.lit(3))
    year_window = Window.partitionBy("taxi_type", "file_year")
    return (
        trips.groupBy("taxi_type", "source_file")
        .count()
        .withColumn("file_month", F.substring_index(period, ".", 1))
        .withColumn("file_year", F.substring_index("file_month", "-", 1))
        .groupBy("taxi_type", "file_month", "file_year")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("year_row_count", F.sum("row_count").over(year_window))
    )


def trip_profile(trips: DataFrame, zones: DataFrame, day: date) -> DataFrame:
    """Return one row: total trips, pickups on ``day``, maximum duration and rarest pickup zone."""
    is_on_day = F.expr(Interval.of_days(day, day).holds("pickup_datetime"))
    duration_seconds = whole_seconds_between("pickup_datetime", "dropoff_datetime")
    totals = trips.agg(
        F.count("*").alias("row_count"),
        F.count_if(is_on_day).alias("trips_on_day"),
        (F.max(duration_seconds) / 3600).alias("longest_trip_hours"),
    )
    rarest_zone = (
        pickup_zone_frequency(trips, zones.filter("zone IS NOT NULL"))
        .filter("rarity_rank = 1")
        .selectExpr("zone AS rarest_zone", "trip_count AS rarest_zone_trips")
    )
    return _combine_summaries([totals, rarest_zone])


def listing_summary(api_trips: DataFrame) -> DataFrame:
    """Summarize the date range, credit card share and total tips of paginated API trips."""
    credit_count = F.count_if(F.col("payment_type") == "Credit")
    return api_trips.agg(
        F.count("*").alias("trip_count"),
        F.min("trip_pickup_date_time").alias("first_pickup"),
        F.max("trip_dropoff_date_time").alias("last_dropoff"),
        ratio_if_positive(credit_count, F.count("*")).alias("credit_share"),
        F.sum("tip_amt").alias("total_tips"),
    )


def _combine_summaries(summaries: Sequence[DataFrame]) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row with all their columns."""
    unioned = union_by_name(summaries)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))
