"""Least-squares estimates of each service's yearly tariff from trip data."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.analytics.plausible import (
    is_plausible_distance,
    is_plausible_duration,
    trip_seconds,
)

MAX_FARE = 500
MIN_TRIPS = 30

# Miles and minutes are treated as collinear if 1 - r^2 between them is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12


def yearly_tariffs(trips: DataFrame) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * miles + per_minute * minutes`` per service and year.

    The two-predictor fit has a closed form in means and covariances, so one aggregation solves all
    groups. The coefficients and ``rmse`` are null for groups without a unique solution.
    """
    is_valid_fare = (F.col("fare_amount") > 0) & (F.col("fare_amount") < MAX_FARE)
    variables = {
        "miles": F.col("trip_distance"),
        "minutes": trip_seconds() / 60,
        "fare": F.col("fare_amount"),
    }
    variable_pairs = combinations_with_replacement(variables, 2)
    moments = (
        trips.filter(is_valid_fare & is_plausible_distance() & is_plausible_duration())
        .withColumns(variables)
        .groupBy("taxi_type", F.year("pickup_datetime").alias("pickup_year"))
        .agg(
            F.count("*").alias("trip_count"),
            *(F.avg(name).alias(f"mean_{name}") for name in variables),
            *(F.covar_pop(x, y).alias(f"{x}_{y}") for x, y in variable_pairs),
        )
        .filter(F.col("trip_count") >= MIN_TRIPS)
    )
    variance_product = F.expr("miles_miles * minutes_minutes")
    determinant = variance_product - F.expr("miles_minutes * miles_minutes")
    denominator = F.when(
        determinant > _COLLINEARITY_TOLERANCE * variance_product, determinant
    )
    numerators = {
        "per_mile": "miles_fare * minutes_minutes - minutes_fare * miles_minutes",
        "per_minute": "minutes_fare * miles_miles - miles_fare * miles_minutes",
    }
    coefficients = {
        name: F.expr(numerator) / denominator for name, numerator in numerators.items()
    }
    return moments.withColumns(coefficients).selectExpr(
        "taxi_type",
        "pickup_year",
        "trip_count",
        "mean_fare - per_mile * mean_miles - per_minute * mean_minutes AS base_fare",
        *coefficients,
        "sqrt(abs(fare_fare - per_mile * miles_fare - per_minute * minutes_fare)) AS rmse",
    )
