"""Market share of the three services by zone, and for-hire vehicle (FHV) base activity."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.columns import all_not_null
from triplake.functions.times import truncate_to_month
from triplake.operators.joins import join_lookup
from triplake.services import ALL_SERVICES

_LOCATION_COLUMNS = ("pulocationid", "dolocationid")
_TIME_AND_LOCATION_COLUMNS = ("pickup_datetime", "dropoff_datetime", *_LOCATION_COLUMNS)


def zone_service_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each service's distinct trips per pickup zone and year from unioned raw trips."""
    count_columns = {service.name: f"{service.name}_trips" for service in ALL_SERVICES}
    counts_by_zone = (
        trips.filter(all_not_null("operator", "pickup_datetime", *_LOCATION_COLUMNS))
        .select("taxi_type", "operator", *_TIME_AND_LOCATION_COLUMNS)
        .distinct()
        .groupBy(
            F.year("pickup_datetime").alias("pickup_year"),
            F.col("pulocationid").alias("pickup_location_id"),
        )
        .agg(
            *(
                F.count_if(F.col("taxi_type") == name).alias(count_columns[name])
                for name in count_columns
            )
        )
    )
    max_count = F.greatest(*count_columns.values())
    leading_service = F.coalesce(
        *(
            F.when(F.col(column) == max_count, name)
            for name, column in count_columns.items()
        )
    )
    zone_columns = {"borough": "borough", "zone": "zone"}
    return join_lookup(
        counts_by_zone, "pickup_location_id", zones, "locationid", zone_columns
    ).select(
        "pickup_year",
        "pickup_location_id",
        *zone_columns,
        *count_columns.values(),
        (F.col("fhv_trips") / sum(map(F.col, count_columns.values()))).alias(
            "fhv_share"
        ),
        leading_service.alias("leading_service"),
    )


def base_activity(fhv_trips: DataFrame) -> DataFrame:
    """Count distinct monthly trips per dispatch base, trimming and uppercasing base numbers."""
    normalized_base = F.translate(
        F.trim("dispatching_base_num"), ascii_lowercase, ascii_uppercase
    )
    return (
        fhv_trips.filter(
            all_not_null("pickup_datetime") & (F.trim("dispatching_base_num") != "")
        )
        .groupBy(normalized_base.alias("base_num"), *_TIME_AND_LOCATION_COLUMNS)
        .agg(F.bool_or(all_not_null("sr_flag")).alias("shared"))
        .groupBy("base_num", truncate_to_month("pickup_datetime").alias("pickup_month"))
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if("shared").alias("shared_trips"),
            F.count_if(~all_not_null(*_LOCATION_COLUMNS)).alias("unlocated_trips"),
            F.count_distinct("pulocationid").alias("pickup_zone_count"),
        )
    )
