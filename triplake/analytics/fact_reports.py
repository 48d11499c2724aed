"""Reports over the trip fact table. Shares and ranks are computed after aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.analytics.plausible import (
    is_plausible_distance,
    is_plausible_duration,
    trip_seconds,
)
from triplake.functions.columns import (
    all_not_null,
    map_code_to_label,
    ratio_if_positive,
    share_of_total,
)
from triplake.functions.times import truncate_to_month
from triplake.operators.ranking import top_per_group
from triplake.plans.dimensions import VENDOR_NAMES
from triplake.plans.trip_fact import with_zones

_ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")


def borough_flows(fact: DataFrame) -> DataFrame:
    """Return yearly trips, revenue, average duration and share of origin trips per borough pair."""
    origin_keys = ("pickup_year", "service_type", "pickup_borough")
    return (
        fact.withColumn("pickup_year", F.year("pickup_datetime"))
        .groupBy(*origin_keys, "dropoff_borough")
        .agg(
            *_trip_and_revenue_aggs(),
            F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        )
        .withColumn("origin_share", share_of_total("trip_count", *origin_keys))
    )


def top_routes(fact: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the busiest routes per month and service, joining zone names only for those routes."""
    group_keys = ("pickup_month", "service_type")
    routes = (
        fact.filter(all_not_null("pickup_datetime", *_ROUTE_COLUMNS))
        .withColumn("pickup_month", truncate_to_month("pickup_datetime"))
        .groupBy(*group_keys, *_ROUTE_COLUMNS)
        .agg(*_trip_and_revenue_aggs())
    )
    order_by = [F.desc("trip_count"), *map(F.asc, _ROUTE_COLUMNS)]
    return with_zones(
        top_per_group(routes, group_keys, order_by, top_n, "route_rank"), zones
    ).select(
        *group_keys,
        "route_rank",
        *_ROUTE_COLUMNS,
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
        "total_amount",
    )


def payment_mix(fact: DataFrame) -> DataFrame:
    """Return each payment method's trip share and tip rate by month and service."""
    group_keys = ("pickup_month", "service_type")
    return (
        fact.withColumn("pickup_month", truncate_to_month("pickup_datetime"))
        .groupBy(*group_keys, "payment_type_description")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("tip_amount").alias("total_tips"),
            F.sum("fare_amount").alias("total_fares"),
        )
        .select(
            *group_keys,
            "payment_type_description",
            "trip_count",
            share_of_total("trip_count", *group_keys).alias("trip_share"),
            "total_tips",
            "total_fares",
            ratio_if_positive("total_tips", "total_fares").alias("tip_rate"),
        )
    )


def hourly_demand(fact: DataFrame) -> DataFrame:
    """Return trip counts and average speed by borough, weekday (Monday is 1) and hour.

    Speed is computed only from trips with a plausible distance and duration.
    """
    plausible_seconds = F.when(
        is_plausible_distance() & is_plausible_duration(), trip_seconds()
    )
    total_miles = F.sum(F.when(F.col("seconds").isNotNull(), F.col("trip_distance")))
    return (
        fact.filter(all_not_null("pickup_datetime"))
        .withColumn("seconds", plausible_seconds)
        .groupBy(
            "pickup_borough",
            (F.weekday("pickup_datetime") + 1).alias("weekday"),
            F.hour("pickup_datetime").alias("pickup_hour"),
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.count("seconds").alias("timed_trips"),
            ratio_if_positive(total_miles, F.sum("seconds") / 3600).alias(
                "miles_per_hour"
            ),
        )
    )


def vendor_scorecard(fact: DataFrame) -> DataFrame:
    """Return each vendor's yearly trips, market share, revenue and anomaly counts per service."""
    market_keys = ("service_type", "pickup_year")
    anomaly_conditions = {
        "stored_trips": F.col("store_and_fwd_flag") == "Y",
        "zero_fare_trips": F.col("fare_amount") == 0,
        "reversed_trips": F.col("dropoff_datetime") < F.col("pickup_datetime"),
    }
    return (
        fact.withColumn("pickup_year", F.year("pickup_datetime"))
        .groupBy("vendor_id", *market_keys)
        .agg(
            *_trip_and_revenue_aggs(),
            *(
                F.count_if(condition).alias(name)
                for name, condition in anomaly_conditions.items()
            ),
        )
        .select(
            "vendor_id",
            *market_keys,
            map_code_to_label("vendor_id", VENDOR_NAMES).alias("vendor_name"),
            "trip_count",
            share_of_total("trip_count", *market_keys).alias("trip_share"),
            "total_amount",
            *anomaly_conditions,
        )
    )


def _trip_and_revenue_aggs() -> list[Column]:
    return [
        F.count("*").alias("trip_count"),
        F.sum("total_amount").alias("total_amount"),
    ]
